-- The main columns of the accepted records.
-- uses: extract_pairs
SELECT
    file_id, line_no, a_offer_id, a_target AS a_price, a_n_photos, a_house_guid, a_house_lat, a_rooms, a_renovation,
    a_quality_class_id, a_area_total, a_region, a_amenities, a_infrastructure, a_deposit, a_haggle,
    a_communal_payments, a_actual_dt, b_offer_id, b_price, b_n_photos, b_house_guid, b_house_lat, b_rooms,
    b_renovation, b_quality_class_id, b_area_total, b_region, b_amenities, b_infrastructure, b_deposit, b_haggle,
    b_communal_payments, b_valid_from, b_valid_to, a_target / nullif(b_price, 0) AS price_coeff
FROM extract_pairs
