-- The totals of each extract once all its files have arrived.
-- uses: extract_records, extract_pairs
SELECT lines.extract_name, count(DISTINCT file_id) AS n_files,
    count(*) FILTER (outcome = 'loaded') AS n_loaded, count(*) FILTER (outcome <> 'loaded') AS n_rejected,
    min(a_actual_dt) AS first_valued, max(a_actual_dt) AS last_valued,
    avg(a_target / nullif(b_price, 0)) AS mean_price_coeff
FROM extract_lines lines
LEFT JOIN extract_records USING (file_id, line_no)
LEFT JOIN extract_pairs USING (file_id, line_no)
GROUP BY ALL
