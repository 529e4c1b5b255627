-- Flats per combination of two codes.
-- uses: canonical_flats
SELECT 'loggias_balconies' AS crossing, loggias AS first_code, balconies AS second_code, count(*) AS n_flats
FROM canonical_flats
GROUP BY ALL
UNION ALL
SELECT 'wall_apartment', wall_material_fillna_sim_low, round_even(is_apartment_mean * 10, 0) / 10, count(*)
FROM canonical_flats
GROUP BY ALL
