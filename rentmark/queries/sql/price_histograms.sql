-- Prices and price gaps in 50 equal bins.
-- uses: price_populations
WITH bins AS (
    SELECT population, range::INT AS bin_no,
        low + range * (high - low) / 50 AS bin_low, low + (range + 1) * (high - low) / 50 AS bin_high
    FROM range(50), (VALUES ('objects', 0, 8e5), ('analogs', 0, 8e5), ('all', 0, 8e5), ('gap', -10, 7e5))
        spans(population, low, high)
)
SELECT bins.*, count(value) AS n_values
FROM bins
LEFT JOIN price_populations prices ON prices.population = bins.population
    AND value >= bin_low AND (value < bin_high OR bin_no = 49 AND value = bin_high)
GROUP BY ALL
