-- The main columns of the baseline's input.
-- uses: filled_pairs
SELECT a_actual_dt, b_valid_from, b_valid_to,
    a_offer_id, a_price, a_repair_class_id, a_quality_class_id, a_quality, a_area_total, a_living_area,
    a_built_year_fillna_sim_low, a_wall_material_fillna_sim_low, a_is_apartment_mean, a_haggle,
    coalesce(regexp_matches(a_amenities, 'Мебель на кухне|Мебельнакухне')::INT, 0) AS a_kitchen_furniture,
    coalesce(regexp_matches(a_infrastructure, 'Парк')::INT, 0) AS a_park,
    coalesce(regexp_matches(a_amenities, 'Фитнес')::INT, 0) AS a_fitness,
    b_offer_id, b_price, b_repair_class_id, b_quality_class_id, b_quality, b_area_total, b_living_area,
    b_built_year_fillna_sim_low, b_wall_material_fillna_sim_low, b_is_apartment_mean, b_haggle,
    coalesce(regexp_matches(b_amenities, 'Мебель на кухне|Мебельнакухне')::INT, 0) AS b_kitchen_furniture,
    coalesce(regexp_matches(b_infrastructure, 'Парк')::INT, 0) AS b_park,
    coalesce(regexp_matches(b_amenities, 'Фитнес')::INT, 0) AS b_fitness,
    price_diff, area_total_diff, repair_class_id_diff, quality_class_id_diff, quality_diff, split
FROM filled_pairs
