-- The main columns of the model's training table.
-- uses: filled_pairs
SELECT
    a_offer_id, a_price, a_house_guid, a_rooms, a_quality, a_balconies, a_area_total, a_kitchen_area,
    a_built_year_fillna_sim_low, a_ceiling_height_fillna_own, a_is_apartment_mean, a_region, a_deposit, a_haggle,
    coalesce(regexp_matches(a_amenities, 'Стиральная машина|Стиральнаямашина')::INT, 0) AS a_washing_machine,
    coalesce(regexp_matches(a_infrastructure, 'Школа')::INT, 0) AS a_school,
    coalesce(regexp_matches(a_amenities, 'Фитнес')::INT, 0) AS a_fitness,
    b_offer_id, b_price, b_house_guid, b_rooms, b_quality, b_balconies, b_area_total, b_kitchen_area,
    b_built_year_fillna_sim_low, b_ceiling_height_fillna_own, b_is_apartment_mean, b_region, b_deposit, b_haggle,
    coalesce(regexp_matches(b_amenities, 'Стиральная машина|Стиральнаямашина')::INT, 0) AS b_washing_machine,
    coalesce(regexp_matches(b_infrastructure, 'Школа')::INT, 0) AS b_school,
    coalesce(regexp_matches(b_amenities, 'Фитнес')::INT, 0) AS b_fitness,
    a_price / nullif(b_price, 0) AS label, split
FROM filled_pairs
