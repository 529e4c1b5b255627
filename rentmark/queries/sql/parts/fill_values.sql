-- The baseline policy's statistics, in one row.
-- uses: canonical_flats, attribute_modes
SELECT
    avg(repair_class_id) AS repair_class_id,
    avg(quality_class_id) AS quality_class_id,
    avg(quality) AS quality,
    avg(flat_class_mean) AS flat_class_mean,
    avg(deposit) AS deposit,
    median(built_year_fillna_sim_low) AS built_year_fillna_sim_low,
    avg(living_area / nullif(area_total, 0)) AS living_area,
    avg(kitchen_area / nullif(area_total, 0)) AS kitchen_area,
    (SELECT number FROM attribute_modes WHERE attribute_name = 'entrance_count')
        AS entrance_count,
    (SELECT number FROM attribute_modes WHERE attribute_name = 'elevators_count')
        AS elevators_count,
    (SELECT number FROM attribute_modes WHERE attribute_name = 'floors_fillna_own')
        AS floors_fillna_own,
    (SELECT number FROM attribute_modes WHERE attribute_name = 'wall_material_fillna_sim_low')
        AS wall_material_fillna_sim_low,
    (SELECT number FROM attribute_modes WHERE attribute_name = 'ceiling_height_fillna_own')
        AS ceiling_height_fillna_own
FROM canonical_flats
