-- Where the values of the prepared pairs come from.
-- uses: sightings, flat_cells, imputed_flats
WITH own AS (
    UNPIVOT (
        SELECT origin AS side, offer_id AS flat_id, COLUMNS(* EXCLUDE (
            offer_id, origin, seen_at, valid_to, renovation, built_year_fillna_own, wall_material_fillna_own,
            commission, communal_payments
        )) IS NOT NULL
        FROM sightings
    ) ON COLUMNS(* EXCLUDE (side, flat_id)) INTO NAME attribute_name VALUE in_row
), filled AS (
    UNPIVOT (SELECT offer_id AS flat_id, COLUMNS(* EXCLUDE (offer_id)) IS NOT NULL FROM imputed_flats)
    ON COLUMNS(* EXCLUDE (flat_id)) INTO NAME attribute_name VALUE in_policy
)
SELECT side, attribute_name,
    count(*) FILTER (in_row) AS n_present,
    count(*) FILTER (NOT in_row AND text IS NOT NULL) AS n_from_listing,
    count(*) FILTER (NOT in_row AND text IS NULL AND in_policy) AS n_from_policy,
    count(*) FILTER (NOT in_row AND NOT in_policy) AS n_still_null
FROM own
JOIN flat_cells USING (flat_id, attribute_name)
JOIN filled USING (flat_id, attribute_name)
GROUP BY ALL
