-- The plausibility checks that each flat fails.
-- uses: canonical_flats
SELECT offer_id, 'negative_price' AS check_name, price AS found_value, price FROM canonical_flats WHERE price < 0
UNION ALL
SELECT offer_id, 'too_many_rooms', rooms, price FROM canonical_flats WHERE rooms > 10
UNION ALL
SELECT offer_id, 'high_ceiling', ceiling_height_fillna_own AS height, price FROM canonical_flats WHERE height > 9
UNION ALL
SELECT offer_id, 'commission_over_100', commission, price FROM canonical_flats WHERE commission > 100
UNION ALL
SELECT offer_id, 'large_deposit', deposit, price FROM canonical_flats WHERE deposit >= 300000
