-- Both sides of every pair row, as rows of unprefixed attributes.
-- uses: loaded_pairs
SELECT COLUMNS('^a_(.*)') AS '\1', 'object' AS origin, seen_at, NULL::TIMESTAMP AS valid_to
FROM (SELECT * RENAME (a_actual_dt AS seen_at) FROM loaded_pairs)
UNION ALL
SELECT COLUMNS('^b_(.*)') AS '\1', 'analog', seen_at, valid_to
FROM (SELECT * RENAME (b_valid_from AS seen_at, b_valid_to AS valid_to) FROM loaded_pairs)
