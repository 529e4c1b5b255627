-- The accepted records as a raw pair table.
-- uses: extract_records
SELECT file_id, line_no,
    try_cast(cells['a_offer_id'] AS BIGINT) AS a_offer_id,
    try_cast(cells['a_target'] AS DOUBLE) AS a_target,
    try_cast(cells['a_n_photos'] AS INT) AS a_n_photos,
    try_cast(cells['a_source'] AS INT) AS a_source,
    try_cast(cells['a_house_guid'] AS VARCHAR) AS a_house_guid,
    try_cast(cells['a_house_lat'] AS DOUBLE) AS a_house_lat,
    try_cast(cells['a_house_lon'] AS DOUBLE) AS a_house_lon,
    try_cast(cells['a_floor'] AS INT) AS a_floor,
    try_cast(cells['a_rooms'] AS INT) AS a_rooms,
    try_cast(cells['a_renovation'] AS VARCHAR) AS a_renovation,
    try_cast(cells['a_repair_class_id'] AS DOUBLE) AS a_repair_class_id,
    try_cast(cells['a_quality_class_id'] AS DOUBLE) AS a_quality_class_id,
    try_cast(cells['a_quality'] AS DOUBLE) AS a_quality,
    try_cast(cells['a_balconies'] AS DOUBLE) AS a_balconies,
    try_cast(cells['a_loggias'] AS DOUBLE) AS a_loggias,
    try_cast(cells['a_area_total'] AS DOUBLE) AS a_area_total,
    try_cast(cells['a_living_area'] AS DOUBLE) AS a_living_area,
    try_cast(cells['a_kitchen_area'] AS DOUBLE) AS a_kitchen_area,
    try_cast(cells['a_built_year_fillna_own'] AS DOUBLE) AS a_built_year_fillna_own,
    try_cast(cells['a_built_year_fillna_sim_low'] AS DOUBLE) AS a_built_year_fillna_sim_low,
    try_cast(cells['a_entrance_count'] AS DOUBLE) AS a_entrance_count,
    try_cast(cells['a_elevators_count'] AS DOUBLE) AS a_elevators_count,
    try_cast(cells['a_floors_fillna_own'] AS DOUBLE) AS a_floors_fillna_own,
    try_cast(cells['a_wall_material_fillna_own'] AS DOUBLE) AS a_wall_material_fillna_own,
    try_cast(cells['a_wall_material_fillna_sim_low'] AS DOUBLE) AS a_wall_material_fillna_sim_low,
    try_cast(cells['a_ceiling_height_fillna_own'] AS DOUBLE) AS a_ceiling_height_fillna_own,
    try_cast(cells['a_flat_class_mean'] AS DOUBLE) AS a_flat_class_mean,
    try_cast(cells['a_is_apartment_mean'] AS DOUBLE) AS a_is_apartment_mean,
    try_cast(cells['a_region'] AS VARCHAR) AS a_region,
    try_cast(cells['a_amenities'] AS VARCHAR) AS a_amenities,
    try_cast(cells['a_infrastructure'] AS VARCHAR) AS a_infrastructure,
    try_cast(cells['a_commission'] AS DOUBLE) AS a_commission,
    try_cast(cells['a_deposit'] AS DOUBLE) AS a_deposit,
    try_cast(cells['a_haggle'] AS BOOLEAN) AS a_haggle,
    try_cast(cells['a_communal_payments'] AS DOUBLE) AS a_communal_payments,
    try_cast(cells['a_actual_dt'] AS TIMESTAMP) AS a_actual_dt,
    try_cast(cells['b_offer_id'] AS BIGINT) AS b_offer_id,
    try_cast(cells['b_price'] AS DOUBLE) AS b_price,
    try_cast(cells['b_n_photos'] AS INT) AS b_n_photos,
    try_cast(cells['b_source'] AS INT) AS b_source,
    try_cast(cells['b_house_guid'] AS VARCHAR) AS b_house_guid,
    try_cast(cells['b_house_lat'] AS DOUBLE) AS b_house_lat,
    try_cast(cells['b_house_lon'] AS DOUBLE) AS b_house_lon,
    try_cast(cells['b_floor'] AS INT) AS b_floor,
    try_cast(cells['b_rooms'] AS INT) AS b_rooms,
    try_cast(cells['b_renovation'] AS VARCHAR) AS b_renovation,
    try_cast(cells['b_repair_class_id'] AS DOUBLE) AS b_repair_class_id,
    try_cast(cells['b_quality_class_id'] AS DOUBLE) AS b_quality_class_id,
    try_cast(cells['b_quality'] AS DOUBLE) AS b_quality,
    try_cast(cells['b_balconies'] AS DOUBLE) AS b_balconies,
    try_cast(cells['b_loggias'] AS DOUBLE) AS b_loggias,
    try_cast(cells['b_area_total'] AS DOUBLE) AS b_area_total,
    try_cast(cells['b_living_area'] AS DOUBLE) AS b_living_area,
    try_cast(cells['b_kitchen_area'] AS DOUBLE) AS b_kitchen_area,
    try_cast(cells['b_built_year_fillna_own'] AS DOUBLE) AS b_built_year_fillna_own,
    try_cast(cells['b_built_year_fillna_sim_low'] AS DOUBLE) AS b_built_year_fillna_sim_low,
    try_cast(cells['b_entrance_count'] AS DOUBLE) AS b_entrance_count,
    try_cast(cells['b_elevators_count'] AS DOUBLE) AS b_elevators_count,
    try_cast(cells['b_floors_fillna_own'] AS DOUBLE) AS b_floors_fillna_own,
    try_cast(cells['b_wall_material_fillna_own'] AS DOUBLE) AS b_wall_material_fillna_own,
    try_cast(cells['b_wall_material_fillna_sim_low'] AS DOUBLE) AS b_wall_material_fillna_sim_low,
    try_cast(cells['b_ceiling_height_fillna_own'] AS DOUBLE) AS b_ceiling_height_fillna_own,
    try_cast(cells['b_flat_class_mean'] AS DOUBLE) AS b_flat_class_mean,
    try_cast(cells['b_is_apartment_mean'] AS DOUBLE) AS b_is_apartment_mean,
    try_cast(cells['b_region'] AS VARCHAR) AS b_region,
    try_cast(cells['b_amenities'] AS VARCHAR) AS b_amenities,
    try_cast(cells['b_infrastructure'] AS VARCHAR) AS b_infrastructure,
    try_cast(cells['b_commission'] AS DOUBLE) AS b_commission,
    try_cast(cells['b_deposit'] AS DOUBLE) AS b_deposit,
    try_cast(cells['b_haggle'] AS BOOLEAN) AS b_haggle,
    try_cast(cells['b_communal_payments'] AS DOUBLE) AS b_communal_payments,
    try_cast(cells['b_valid_from'] AS TIMESTAMP) AS b_valid_from,
    try_cast(cells['b_valid_to'] AS TIMESTAMP) AS b_valid_to
FROM extract_records
WHERE outcome = 'loaded'
