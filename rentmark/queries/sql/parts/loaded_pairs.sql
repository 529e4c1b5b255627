-- The pair table with the object price renamed and the differences of the unfilled values.
SELECT * RENAME (a_target AS a_price),
    abs(a_target - b_price) AS price_diff,
    abs(a_area_total - b_area_total) AS area_total_diff,
    abs(a_repair_class_id - b_repair_class_id) AS repair_class_id_diff,
    abs(a_quality_class_id - b_quality_class_id) AS quality_class_id_diff,
    abs(a_quality - b_quality) AS quality_diff
FROM analog_pairs
