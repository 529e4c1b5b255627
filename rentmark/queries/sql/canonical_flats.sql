-- One row per listing: objects before analogs, then the latest, then the greatest attributes.
-- uses: sightings
SELECT * EXCLUDE (valid_to)
FROM sightings
QUALIFY 1 = row_number() OVER (
    PARTITION BY offer_id
    ORDER BY origin = 'object' DESC, seen_at DESC,
    price DESC, n_photos DESC, source DESC, house_guid DESC, house_lat DESC, house_lon DESC, floor DESC, rooms DESC,
    renovation DESC, repair_class_id DESC, quality_class_id DESC, quality DESC, balconies DESC, loggias DESC,
    area_total DESC, living_area DESC, kitchen_area DESC, built_year_fillna_own DESC,
    built_year_fillna_sim_low DESC, entrance_count DESC, elevators_count DESC, floors_fillna_own DESC,
    wall_material_fillna_own DESC, wall_material_fillna_sim_low DESC, ceiling_height_fillna_own DESC,
    flat_class_mean DESC, is_apartment_mean DESC, region DESC, amenities DESC, infrastructure DESC, commission DESC,
    deposit DESC, haggle DESC, communal_payments DESC
)
