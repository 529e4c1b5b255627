-- The estimates of the analysts' setting with the lowest train error.
-- uses: configs, filled_pairs
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY config_id, a_offer_id
        ORDER BY list_select([area_total_diff, repair_class_id_diff, quality_class_id_diff, quality_diff], key_numbers),
            b_offer_id, b_valid_from, b_price, a_price
    ) AS place
    FROM configs, filled_pairs
    WHERE is_valid
), estimates AS (
    SELECT a_offer_id, a_price, split, config_id, count(b_price) AS n_analogs,
        CASE agg_function WHEN 'median' THEN median(b_price) WHEN 'min' THEN min(b_price)
            WHEN 'max' THEN max(b_price) ELSE avg(b_price) END AS target_price,
        100 * abs((a_price - target_price) / nullif(a_price, 0)) AS pct_error
    FROM ranked
    WHERE if(max_area_total_diff IS NULL, coalesce(place <= analogs_num, true), area_total_diff <= max_area_total_diff)
        AND a_price IS NOT NULL
    GROUP BY config_id, agg_function, split, a_offer_id, a_price
)
SELECT * FROM estimates
WHERE config_id = (
    SELECT config_id FROM estimates
    WHERE split = 'train' AND pct_error IS NOT NULL
    GROUP BY config_id
    ORDER BY round(avg(pct_error), 6), config_id
    LIMIT 1
)
