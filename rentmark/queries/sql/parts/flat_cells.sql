-- One row per flat and attribute, with its type and its value as text and, if it is one, as a number.
-- uses: canonical_flats
SELECT flat_id, is_object, attribute_name, cell.kind, cell.text,
    CASE cell.kind WHEN 'VARCHAR' THEN NULL WHEN 'BOOLEAN' THEN (cell.text = 'true')::DOUBLE
        ELSE try_cast(cell.text AS DOUBLE) END AS number
FROM (
    SELECT offer_id AS flat_id, origin = 'object' AS is_object,
        {'kind': typeof(COLUMNS(* EXCLUDE (origin, seen_at))), 'text': COLUMNS(* EXCLUDE (origin, seen_at))::VARCHAR}
    FROM canonical_flats
) UNPIVOT (cell FOR attribute_name IN (COLUMNS(* EXCLUDE (flat_id, is_object))))
