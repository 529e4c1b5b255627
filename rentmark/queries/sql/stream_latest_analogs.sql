-- The newest version of each arriving analog.
SELECT b_offer_id, b_valid_from, b_price, b_valid_to,
    min(delivered_at) OVER (PARTITION BY b_offer_id) AS first_delivered,
    max(delivered_at) OVER (PARTITION BY b_offer_id) AS last_delivered
FROM pair_arrivals
QUALIFY row_number() OVER (PARTITION BY b_offer_id ORDER BY b_valid_from DESC, b_price DESC, b_valid_to DESC) = 1
