-- Gaps, distinct values and statistics of every attribute.
-- uses: flat_cells, attribute_modes
SELECT attribute_name, count(cells.text) AS n_present, count(*) - n_present AS n_null,
    100 * n_null / count(*) AS null_pct, count(DISTINCT cells.text) AS n_distinct,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value,
    max(modes.number) FILTER (x IS NOT NULL) AS mode_value, stddev_samp(x) AS stddev
FROM (SELECT *, CASE WHEN kind IN ('INTEGER', 'DOUBLE') THEN number END AS x FROM flat_cells) cells
LEFT JOIN attribute_modes modes USING (attribute_name)
GROUP BY attribute_name
