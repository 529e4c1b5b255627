-- Pairs filled with statistics of the train flats.
-- uses: split_pairs, fill_values over train_history, wall_means over train_history
SELECT a_offer_id, b_offer_id, split,
    coalesce(a_repair_class_id, (SELECT repair_class_id FROM fill_values)) AS a_repair_class_id,
    coalesce(a_quality_class_id, (SELECT quality_class_id FROM fill_values)) AS a_quality_class_id,
    coalesce(a_quality, (SELECT quality FROM fill_values)) AS a_quality,
    coalesce(a_balconies, 0) AS a_balconies,
    coalesce(a_loggias, 0) AS a_loggias,
    coalesce(a_living_area, a_area_total * (SELECT living_area FROM fill_values)) AS a_living_area,
    coalesce(a_kitchen_area, a_area_total * (SELECT kitchen_area FROM fill_values)) AS a_kitchen_area,
    coalesce(a_built_year_fillna_sim_low, (SELECT built_year_fillna_sim_low FROM fill_values))
        AS a_built_year_fillna_sim_low,
    coalesce(a_entrance_count, (SELECT entrance_count FROM fill_values)) AS a_entrance_count,
    coalesce(a_elevators_count, (SELECT elevators_count FROM fill_values)) AS a_elevators_count,
    coalesce(a_floors_fillna_own, (SELECT floors_fillna_own FROM fill_values)) AS a_floors_fillna_own,
    coalesce(a_wall_material_fillna_sim_low, (SELECT wall_material_fillna_sim_low FROM fill_values))
        AS a_wall_material_fillna_sim_low,
    coalesce(a_ceiling_height_fillna_own, (SELECT ceiling_height_fillna_own FROM fill_values))
        AS a_ceiling_height_fillna_own,
    coalesce(a_flat_class_mean, (SELECT flat_class_mean FROM fill_values)) AS a_flat_class_mean,
    coalesce(a_is_apartment_mean, a_walls.mean) AS a_is_apartment_mean,
    coalesce(a_deposit, (SELECT deposit FROM fill_values)) AS a_deposit,
    coalesce(a_haggle, true) AS a_haggle,
    coalesce(b_repair_class_id, (SELECT repair_class_id FROM fill_values)) AS b_repair_class_id,
    coalesce(b_quality_class_id, (SELECT quality_class_id FROM fill_values)) AS b_quality_class_id,
    coalesce(b_quality, (SELECT quality FROM fill_values)) AS b_quality,
    coalesce(b_balconies, 0) AS b_balconies,
    coalesce(b_loggias, 0) AS b_loggias,
    coalesce(b_living_area, b_area_total * (SELECT living_area FROM fill_values)) AS b_living_area,
    coalesce(b_kitchen_area, b_area_total * (SELECT kitchen_area FROM fill_values)) AS b_kitchen_area,
    coalesce(b_built_year_fillna_sim_low, (SELECT built_year_fillna_sim_low FROM fill_values))
        AS b_built_year_fillna_sim_low,
    coalesce(b_entrance_count, (SELECT entrance_count FROM fill_values)) AS b_entrance_count,
    coalesce(b_elevators_count, (SELECT elevators_count FROM fill_values)) AS b_elevators_count,
    coalesce(b_floors_fillna_own, (SELECT floors_fillna_own FROM fill_values)) AS b_floors_fillna_own,
    coalesce(b_wall_material_fillna_sim_low, (SELECT wall_material_fillna_sim_low FROM fill_values))
        AS b_wall_material_fillna_sim_low,
    coalesce(b_ceiling_height_fillna_own, (SELECT ceiling_height_fillna_own FROM fill_values))
        AS b_ceiling_height_fillna_own,
    coalesce(b_flat_class_mean, (SELECT flat_class_mean FROM fill_values)) AS b_flat_class_mean,
    coalesce(b_is_apartment_mean, b_walls.mean) AS b_is_apartment_mean,
    coalesce(b_deposit, (SELECT deposit FROM fill_values)) AS b_deposit,
    coalesce(b_haggle, true) AS b_haggle
FROM split_pairs
LEFT JOIN wall_means a_walls ON a_walls.wall_material
    = coalesce(split_pairs.a_wall_material_fillna_sim_low, (SELECT wall_material_fillna_sim_low FROM fill_values))
LEFT JOIN wall_means b_walls ON b_walls.wall_material
    = coalesce(split_pairs.b_wall_material_fillna_sim_low, (SELECT wall_material_fillna_sim_low FROM fill_values))
