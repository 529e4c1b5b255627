-- Flats and objects per value of the coded attributes.
-- uses: flat_cells
SELECT attribute_name, number AS value_number, CASE WHEN kind = 'VARCHAR' THEN text END AS value_text,
    count(*) AS n_flats, count(*) FILTER (is_object) AS n_objects
FROM flat_cells
WHERE attribute_name IN (
    'repair_class_id', 'quality_class_id', 'rooms', 'wall_material_fillna_sim_low', 'ceiling_height_fillna_own',
    'communal_payments', 'haggle', 'amenities'
)
GROUP BY ALL
