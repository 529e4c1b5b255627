-- The periods and prices of repriced analogs.
SELECT b_offer_id, b_valid_from, b_price, max(b_valid_to) AS b_valid_to, count(*) AS n_rows,
    b_valid_from IS NOT NULL AND count(*) OVER (PARTITION BY b_offer_id, b_valid_from) > 1 AS has_conflict
FROM analog_pairs
WHERE b_price IS NOT NULL
GROUP BY b_offer_id, b_valid_from, b_price
QUALIFY count(DISTINCT b_price) OVER (PARTITION BY b_offer_id) > 1
