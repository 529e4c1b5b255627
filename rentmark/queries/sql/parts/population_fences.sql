-- The exact quartiles and fences of each population.
-- uses: price_populations
SELECT population, quantile_cont(value, 0.25) AS q1, median(value) AS median_value, quantile_cont(value, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM (SELECT unnest(['objects', 'analogs', 'all', 'gap', 'error']) AS population)
LEFT JOIN price_populations USING (population)
GROUP BY population
