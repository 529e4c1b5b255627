-- The error of four baseline settings on each split.
-- uses: splits, split_pairs
WITH variants(variant_name, analogs_num) AS (
    VALUES ('all_mean', NULL), ('repair_mean_3', 3), ('quality_class_mean_3', 3), ('quality_class_median_8', 8)
), kept AS (
    SELECT * FROM variants, split_pairs
    QUALIFY analogs_num IS NULL OR analogs_num >= row_number() OVER (
        PARTITION BY variant_name, a_offer_id
        ORDER BY if(variant_name LIKE 'repair%', repair_class_id_diff, quality_class_id_diff), area_total_diff,
            b_offer_id, b_valid_from, b_price, a_price
    )
), errors AS (
    SELECT variant_name, split, if(variant_name LIKE '%median%', median(b_price), avg(b_price)) AS estimate,
        100 * abs((a_price - estimate) / nullif(a_price, 0)) AS error
    FROM kept
    GROUP BY variant_name, split, a_offer_id, a_price
)
SELECT variant_name, split, count(error) AS n_scored, avg(error) AS mape
FROM (SELECT * FROM variants, splits) LEFT JOIN errors USING (variant_name, split)
GROUP BY ALL
