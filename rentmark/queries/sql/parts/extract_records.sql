-- Each record with its cells by column name, and whether it is loaded or why not.
-- uses: extract_fields, pair_columns
WITH records AS (
    SELECT line.*, head.fields AS header, coalesce(len(line.fields) = len(head.fields), false) AS is_whole
    FROM extract_fields line
    LEFT JOIN extract_fields head ON head.file_id = line.file_id AND head.line_no = 1
    WHERE line.line_no <> 1 AND line.line_text <> ''
), read AS (
    SELECT file_id, line_no, map(list(column_name), list(cell)) AS cells, bool_and(CASE column_type
        WHEN 'VARCHAR' THEN true
        WHEN 'BOOLEAN' THEN cell IN ('True', 'False')
        WHEN 'DOUBLE' THEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
        WHEN 'INTEGER' THEN regexp_full_match(cell, '[+-]?\d+(\.0)?') AND try_cast(cell AS INTEGER) IS NOT NULL
        WHEN 'BIGINT' THEN regexp_full_match(cell, '[+-]?\d+(\.0)?') AND try_cast(cell AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND try_cast(cell AS TIMESTAMP) IS NOT NULL
    END) AS is_readable
    FROM (SELECT file_id, line_no, unnest(header) AS column_name, unnest(fields) AS cell FROM records WHERE is_whole)
    JOIN pair_columns USING (column_name)
    WHERE cell NOT IN ('', 'NaN', 'nan', 'NULL')
    GROUP BY file_id, line_no
)
SELECT extract_name, file_id, line_no, cells, CASE
    WHEN NOT is_whole THEN 'malformed'
    WHEN NOT is_readable THEN 'bad_value'
    WHEN cells['a_offer_id'] IS NULL OR cells['b_offer_id'] IS NULL THEN 'missing_id'
    ELSE 'loaded'
END AS outcome
FROM records
LEFT JOIN read USING (file_id, line_no)
