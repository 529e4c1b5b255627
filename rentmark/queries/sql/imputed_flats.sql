-- The unique flats, filled by the baseline policy.
-- uses: canonical_flats, fill_values, wall_means
SELECT filled.* REPLACE (coalesce(is_apartment_mean, mean) AS is_apartment_mean)
FROM (
    SELECT * EXCLUDE (origin, seen_at) REPLACE (
        coalesce(repair_class_id, (SELECT repair_class_id FROM fill_values)) AS repair_class_id,
        coalesce(quality_class_id, (SELECT quality_class_id FROM fill_values)) AS quality_class_id,
        coalesce(quality, (SELECT quality FROM fill_values)) AS quality,
        coalesce(balconies, 0) AS balconies,
        coalesce(loggias, 0) AS loggias,
        coalesce(living_area, area_total * (SELECT living_area FROM fill_values)) AS living_area,
        coalesce(kitchen_area, area_total * (SELECT kitchen_area FROM fill_values)) AS kitchen_area,
        coalesce(built_year_fillna_sim_low, (SELECT built_year_fillna_sim_low FROM fill_values))
            AS built_year_fillna_sim_low,
        coalesce(entrance_count, (SELECT entrance_count FROM fill_values)) AS entrance_count,
        coalesce(elevators_count, (SELECT elevators_count FROM fill_values)) AS elevators_count,
        coalesce(floors_fillna_own, (SELECT floors_fillna_own FROM fill_values)) AS floors_fillna_own,
        coalesce(wall_material_fillna_sim_low, (SELECT wall_material_fillna_sim_low FROM fill_values))
            AS wall_material_fillna_sim_low,
        coalesce(ceiling_height_fillna_own, (SELECT ceiling_height_fillna_own FROM fill_values))
            AS ceiling_height_fillna_own,
        coalesce(flat_class_mean, (SELECT flat_class_mean FROM fill_values)) AS flat_class_mean,
        coalesce(deposit, (SELECT deposit FROM fill_values)) AS deposit,
        coalesce(haggle, true) AS haggle
    )
    FROM canonical_flats
) filled
LEFT JOIN wall_means ON wall_material = wall_material_fillna_sim_low
