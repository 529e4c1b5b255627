-- The analysts' baseline settings, with the numbers of their sort keys and their validity.
SELECT *, [
        list_position(['area_total_diff', 'repair_class_id_diff', 'quality_class_id_diff', 'quality_diff'], name)
        FOR name IN coalesce(sort_by, [])
    ] AS key_numbers,
    coalesce(agg_function, 'mean') IN ('mean', 'median', 'min', 'max')
        AND list_count(key_numbers) = len(key_numbers) AS is_valid
FROM baseline_configs
