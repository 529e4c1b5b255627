-- The flats that have each keyword flag.
-- uses: flat_keyword_flags
SELECT flag, count(*) FILTER (is_set = 1) AS n_flats, 100 * n_flats / count(*) AS flat_pct
FROM flat_keyword_flags UNPIVOT (is_set FOR flag IN (COLUMNS(* EXCLUDE (offer_id))))
GROUP BY flag
