-- The mean rent of all analogs of each object.
-- uses: loaded_pairs
SELECT a_offer_id, a_price, count(b_price) AS n_analogs, avg(b_price) AS target_price,
    100 * abs((a_price - target_price) / nullif(a_price, 0)) AS pct_error
FROM loaded_pairs
WHERE a_price IS NOT NULL
GROUP BY a_offer_id, a_price
