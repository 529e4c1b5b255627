-- Estimates from the extracts' three analogs closest in quality class and area.
-- uses: filled_pairs over extract_pairs
SELECT a_offer_id, a_price, split, count(b_price) AS n_analogs, avg(b_price) AS target_price,
    100 * abs((a_price - target_price) / nullif(a_price, 0)) AS pct_error
FROM (
    SELECT * FROM filled_pairs
    QUALIFY 3 >= row_number() OVER (
        PARTITION BY a_offer_id
        ORDER BY quality_class_id_diff, area_total_diff, b_offer_id, b_valid_from, b_price, a_price
    )
)
WHERE a_price IS NOT NULL
GROUP BY a_offer_id, a_price, split
