-- The pairs, with each null taken from its listing's filled flat.
-- uses: split_pairs, imputed_flats
SELECT *,
    abs(a_price - b_price) AS price_diff,
    abs(a_area_total - b_area_total) AS area_total_diff,
    abs(a_repair_class_id - b_repair_class_id) AS repair_class_id_diff,
    abs(a_quality_class_id - b_quality_class_id) AS quality_class_id_diff,
    abs(a_quality - b_quality) AS quality_diff
FROM (
    SELECT split, a_actual_dt, b_valid_from, b_valid_to, a_offer_id, b_offer_id,
        coalesce(a_price, a.price) AS a_price,
        coalesce(a_n_photos, a.n_photos) AS a_n_photos,
        coalesce(a_source, a.source) AS a_source,
        coalesce(a_house_guid, a.house_guid) AS a_house_guid,
        coalesce(a_house_lat, a.house_lat) AS a_house_lat,
        coalesce(a_house_lon, a.house_lon) AS a_house_lon,
        coalesce(a_floor, a.floor) AS a_floor,
        coalesce(a_rooms, a.rooms) AS a_rooms,
        coalesce(a_repair_class_id, a.repair_class_id) AS a_repair_class_id,
        coalesce(a_quality_class_id, a.quality_class_id) AS a_quality_class_id,
        coalesce(a_quality, a.quality) AS a_quality,
        coalesce(a_balconies, a.balconies) AS a_balconies,
        coalesce(a_loggias, a.loggias) AS a_loggias,
        coalesce(a_area_total, a.area_total) AS a_area_total,
        coalesce(a_living_area, a.living_area) AS a_living_area,
        coalesce(a_kitchen_area, a.kitchen_area) AS a_kitchen_area,
        coalesce(a_built_year_fillna_sim_low, a.built_year_fillna_sim_low) AS a_built_year_fillna_sim_low,
        coalesce(a_entrance_count, a.entrance_count) AS a_entrance_count,
        coalesce(a_elevators_count, a.elevators_count) AS a_elevators_count,
        coalesce(a_floors_fillna_own, a.floors_fillna_own) AS a_floors_fillna_own,
        coalesce(a_wall_material_fillna_sim_low, a.wall_material_fillna_sim_low) AS a_wall_material_fillna_sim_low,
        coalesce(a_ceiling_height_fillna_own, a.ceiling_height_fillna_own) AS a_ceiling_height_fillna_own,
        coalesce(a_flat_class_mean, a.flat_class_mean) AS a_flat_class_mean,
        coalesce(a_is_apartment_mean, a.is_apartment_mean) AS a_is_apartment_mean,
        coalesce(a_region, a.region) AS a_region,
        coalesce(a_amenities, a.amenities) AS a_amenities,
        coalesce(a_infrastructure, a.infrastructure) AS a_infrastructure,
        coalesce(a_deposit, a.deposit) AS a_deposit,
        coalesce(a_haggle, a.haggle) AS a_haggle,
        coalesce(b_price, b.price) AS b_price,
        coalesce(b_n_photos, b.n_photos) AS b_n_photos,
        coalesce(b_source, b.source) AS b_source,
        coalesce(b_house_guid, b.house_guid) AS b_house_guid,
        coalesce(b_house_lat, b.house_lat) AS b_house_lat,
        coalesce(b_house_lon, b.house_lon) AS b_house_lon,
        coalesce(b_floor, b.floor) AS b_floor,
        coalesce(b_rooms, b.rooms) AS b_rooms,
        coalesce(b_repair_class_id, b.repair_class_id) AS b_repair_class_id,
        coalesce(b_quality_class_id, b.quality_class_id) AS b_quality_class_id,
        coalesce(b_quality, b.quality) AS b_quality,
        coalesce(b_balconies, b.balconies) AS b_balconies,
        coalesce(b_loggias, b.loggias) AS b_loggias,
        coalesce(b_area_total, b.area_total) AS b_area_total,
        coalesce(b_living_area, b.living_area) AS b_living_area,
        coalesce(b_kitchen_area, b.kitchen_area) AS b_kitchen_area,
        coalesce(b_built_year_fillna_sim_low, b.built_year_fillna_sim_low) AS b_built_year_fillna_sim_low,
        coalesce(b_entrance_count, b.entrance_count) AS b_entrance_count,
        coalesce(b_elevators_count, b.elevators_count) AS b_elevators_count,
        coalesce(b_floors_fillna_own, b.floors_fillna_own) AS b_floors_fillna_own,
        coalesce(b_wall_material_fillna_sim_low, b.wall_material_fillna_sim_low) AS b_wall_material_fillna_sim_low,
        coalesce(b_ceiling_height_fillna_own, b.ceiling_height_fillna_own) AS b_ceiling_height_fillna_own,
        coalesce(b_flat_class_mean, b.flat_class_mean) AS b_flat_class_mean,
        coalesce(b_is_apartment_mean, b.is_apartment_mean) AS b_is_apartment_mean,
        coalesce(b_region, b.region) AS b_region,
        coalesce(b_amenities, b.amenities) AS b_amenities,
        coalesce(b_infrastructure, b.infrastructure) AS b_infrastructure,
        coalesce(b_deposit, b.deposit) AS b_deposit,
        coalesce(b_haggle, b.haggle) AS b_haggle
    FROM split_pairs
    JOIN imputed_flats a ON a.offer_id = a_offer_id
    JOIN imputed_flats b ON b.offer_id = b_offer_id
)
