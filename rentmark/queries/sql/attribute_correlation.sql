-- The correlation of every two measures over the flats that have both.
-- uses: flat_measures, flat_cells
WITH names AS (
    SELECT measure FROM flat_measures
    UNION SELECT attribute_name FROM flat_cells WHERE kind IN ('INTEGER', 'DOUBLE')
    UNION SELECT unnest(['living_by_total_area', 'kitchen_by_total_area', 'is_apartment_mean_round'])
    EXCEPT SELECT unnest(['haggle', 'communal_payments'])
), found AS (
    SELECT x.measure AS measure_x, y.measure AS measure_y, count(*) AS n,
        CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value) THEN corr(x.value, y.value) END AS r
    FROM flat_measures x JOIN flat_measures y USING (offer_id)
    GROUP BY x.measure, y.measure
)
SELECT measure_x, measure_y, coalesce(n, 0) AS n_flats, if(abs(r) < 1e-9, 0, r) AS pearson_r
FROM (SELECT * FROM names x(measure_x), names y(measure_y))
LEFT JOIN found USING (measure_x, measure_y)
