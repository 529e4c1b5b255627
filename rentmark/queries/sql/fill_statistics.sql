-- The values with which the baseline policy fills.
-- uses: flat_attribute_report, fill_values, wall_means
SELECT attribute_name, NULL::DOUBLE AS wall_material, method, fill_value, n_null AS n_missing
FROM fill_values, LATERAL (VALUES
    ('repair_class_id', 'mean', repair_class_id),
    ('quality_class_id', 'mean', quality_class_id),
    ('quality', 'mean', quality),
    ('balconies', 'constant', 0),
    ('loggias', 'constant', 0),
    ('living_area', 'ratio', living_area),
    ('kitchen_area', 'ratio', kitchen_area),
    ('built_year_fillna_sim_low', 'median', built_year_fillna_sim_low),
    ('entrance_count', 'mode', entrance_count),
    ('elevators_count', 'mode', elevators_count),
    ('floors_fillna_own', 'mode', floors_fillna_own),
    ('wall_material_fillna_sim_low', 'mode', wall_material_fillna_sim_low),
    ('ceiling_height_fillna_own', 'mode', ceiling_height_fillna_own),
    ('flat_class_mean', 'mean', flat_class_mean),
    ('deposit', 'mean', deposit),
    ('haggle', 'constant', 1)
) fitted(attribute_name, method, fill_value)
JOIN flat_attribute_report USING (attribute_name)
UNION ALL
SELECT 'is_apartment_mean', wall_material, 'group', mean, n_missing FROM wall_means
