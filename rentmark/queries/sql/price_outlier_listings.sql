-- Listing prices outside their fences.
-- uses: price_populations, population_fences
SELECT population, offer_id, value AS price, if(value < low_fence, 'low', 'high') AS direction,
    if(value < low_fence, low_fence, high_fence) AS fence
FROM price_populations
JOIN population_fences USING (population)
WHERE population IN ('objects', 'analogs', 'all') AND value NOT BETWEEN low_fence AND high_fence
