-- The caps that each pair fails.
-- uses: loaded_pairs
SELECT a_offer_id, a_actual_dt, b_offer_id, b_valid_from,
    (a_price <= 172500) IS NOT TRUE AS fails_object_price,
    (b_price <= 232000) IS NOT TRUE AS fails_analog_price,
    (price_diff <= 220100) IS NOT TRUE AS fails_price_gap,
    (a_rooms <= 10 AND b_rooms <= 10) IS NOT TRUE AS fails_rooms,
    (a_ceiling_height_fillna_own <= 7 AND b_ceiling_height_fillna_own <= 7) IS NOT TRUE AS fails_ceiling
FROM loaded_pairs
