-- Each file's record outcomes and header departures.
-- uses: extract_records, extract_fields, pair_columns
WITH files AS (
    SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
        (SELECT list(column_name) FROM pair_columns) AS known
    FROM extract_fields
    GROUP BY file_id
)
SELECT file_id, count(outcome) AS n_records,
    count(*) FILTER (outcome = 'malformed') AS n_malformed,
    count(*) FILTER (outcome = 'bad_value') AS n_bad_value,
    count(*) FILTER (outcome = 'missing_id') AS n_missing_id,
    count(*) FILTER (outcome = 'loaded') AS n_loaded,
    list_sort([name FOR name IN known IF NOT list_contains(header, name)]) AS absent_columns,
    list_sort(list_distinct([name FOR name IN header IF NOT list_contains(known, name)])) AS unknown_columns
FROM files
LEFT JOIN extract_records USING (file_id)
GROUP BY file_id, header, known
