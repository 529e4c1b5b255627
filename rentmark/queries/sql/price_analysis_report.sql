-- Centre, spread, fences and outliers of each population.
-- uses: price_populations, population_fences
SELECT population, count(value) AS n_values, count(*) FILTER (value < 0) AS n_negative,
    avg(value) AS mean_value, stddev_samp(value) AS stddev, q1, median_value, q3, low_fence, high_fence,
    count(*) FILTER (value NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM population_fences
LEFT JOIN price_populations USING (population)
GROUP BY ALL
