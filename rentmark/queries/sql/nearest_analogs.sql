-- Each object's eight analogs closest in area.
-- uses: loaded_pairs
SELECT a_offer_id,
    row_number()
        OVER (PARTITION BY a_offer_id ORDER BY area_total_diff, b_offer_id, b_valid_from, b_price, a_price)::INT
        AS b_offer_id_num,
    a_price, b_offer_id, b_valid_from, b_price, area_total_diff
FROM loaded_pairs
QUALIFY b_offer_id_num <= 8
