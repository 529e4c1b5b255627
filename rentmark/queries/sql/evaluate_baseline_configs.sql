-- The validity of each of the analysts' settings, and its error on each split.
-- uses: configs, splits, split_pairs
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY config_id, a_offer_id
        ORDER BY list_select([area_total_diff, repair_class_id_diff, quality_class_id_diff, quality_diff], key_numbers),
            b_offer_id, b_valid_from, b_price, a_price
    ) AS place
    FROM configs, split_pairs
    WHERE is_valid
), errors AS (
    SELECT config_id, split,
        CASE agg_function WHEN 'median' THEN median(b_price) WHEN 'min' THEN min(b_price)
            WHEN 'max' THEN max(b_price) ELSE avg(b_price) END AS estimate,
        100 * abs((a_price - estimate) / nullif(a_price, 0)) AS error
    FROM ranked
    WHERE if(max_area_total_diff IS NULL, coalesce(place <= analogs_num, true), area_total_diff <= max_area_total_diff)
    GROUP BY config_id, agg_function, split, a_offer_id, a_price
)
SELECT config_id, split, is_valid, count(error) AS n_scored, avg(error) AS mape
FROM (SELECT * FROM configs, splits) LEFT JOIN errors USING (config_id, split)
GROUP BY ALL
