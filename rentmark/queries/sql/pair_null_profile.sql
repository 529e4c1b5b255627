-- Type and nulls of every raw pair column.
-- uses: pair_columns
SELECT column_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS data_type,
    n_present, n_rows - n_present AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM analog_pairs)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
JOIN pair_columns USING (column_name)
