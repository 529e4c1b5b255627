-- The mean apartment share per filled wall code.
-- uses: canonical_flats, fill_values
SELECT coalesce(flats.wall_material_fillna_sim_low, usual.wall_material_fillna_sim_low) AS wall_material,
    avg(is_apartment_mean) AS mean, count(*) - count(is_apartment_mean) AS n_missing
FROM canonical_flats flats, fill_values usual
WHERE wall_material IS NOT NULL
GROUP BY wall_material
