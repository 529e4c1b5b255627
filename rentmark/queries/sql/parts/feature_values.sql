-- Every numeric cell of the pair table, nulls included, with its split.
-- uses: chronological_split, pair_columns
SELECT split, feature, try_cast(text AS DOUBLE) AS value
FROM (SELECT split, COLUMNS('^[ab]_')::VARCHAR FROM analog_pairs JOIN chronological_split USING (a_offer_id))
UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS('^[ab]_')))
WHERE feature IN (SELECT column_name FROM pair_columns WHERE column_type IN ('INTEGER', 'DOUBLE'))
