-- The pieces of the list texts, with the number of flats that have each.
-- uses: canonical_flats
SELECT text_column, piece, count(DISTINCT offer_id) AS n_flats
FROM (
    SELECT offer_id, 'amenities' AS text_column, unnest(string_split(amenities, '''')) AS piece FROM canonical_flats
    UNION ALL
    SELECT offer_id, 'infrastructure', unnest(string_split(infrastructure, '''')) FROM canonical_flats
)
GROUP BY ALL
