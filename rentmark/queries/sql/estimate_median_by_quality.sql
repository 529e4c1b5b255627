-- The median rent of the eight analogs closest in quality class and area.
-- uses: loaded_pairs
WITH kept AS (
    SELECT * FROM loaded_pairs
    QUALIFY 8 >= row_number() OVER (
        PARTITION BY a_offer_id
        ORDER BY quality_class_id_diff, area_total_diff, b_offer_id, b_valid_from, b_price, a_price
    )
)
SELECT a_offer_id, a_price, count(b_price) AS n_analogs, median(b_price) AS target_price,
    100 * abs((a_price - target_price) / nullif(a_price, 0)) AS pct_error
FROM kept
WHERE a_price IS NOT NULL
GROUP BY a_offer_id, a_price
