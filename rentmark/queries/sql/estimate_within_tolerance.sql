-- The mean rent of the analogs within six square metres.
-- uses: loaded_pairs
WITH kept AS (
    SELECT * FROM loaded_pairs
    WHERE area_total_diff <= 6
)
SELECT a_offer_id, a_price, count(b_price) AS n_analogs, avg(b_price) AS target_price,
    100 * abs((a_price - target_price) / nullif(a_price, 0)) AS pct_error
FROM kept
WHERE a_price IS NOT NULL
GROUP BY a_offer_id, a_price
