-- The non-null measures of each flat, one per row.
-- uses: canonical_flats, flat_cells, flat_keyword_flags
SELECT flat_id AS offer_id, attribute_name AS measure, number AS value
FROM flat_cells
WHERE number IS NOT NULL AND attribute_name <> 'offer_id'
UNION ALL
FROM flat_keyword_flags UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (offer_id))))
UNION ALL
FROM (
    SELECT offer_id,
        round_even(living_area / nullif(area_total, 0) * 100, 0) / 100 AS living_by_total_area,
        round_even(kitchen_area / nullif(area_total, 0) * 100, 0) / 100 AS kitchen_by_total_area,
        round_even(is_apartment_mean * 10, 0) / 10 AS is_apartment_mean_round
    FROM canonical_flats
) UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (offer_id))))
