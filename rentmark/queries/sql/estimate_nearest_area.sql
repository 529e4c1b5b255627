-- The mean rent of the three analogs closest in area.
-- uses: loaded_pairs
WITH kept AS (
    SELECT * FROM loaded_pairs
    QUALIFY 3 >= row_number() OVER (
        PARTITION BY a_offer_id
        ORDER BY area_total_diff, b_offer_id, b_valid_from, b_price, a_price
    )
)
SELECT a_offer_id, a_price, count(b_price) AS n_analogs, avg(b_price) AS target_price,
    100 * abs((a_price - target_price) / nullif(a_price, 0)) AS pct_error
FROM kept
WHERE a_price IS NOT NULL
GROUP BY a_offer_id, a_price
