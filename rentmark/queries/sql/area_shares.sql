-- Flats per rounded living and kitchen share.
-- uses: flat_measures
SELECT measure, value AS area_share, count(*) AS n_flats, mean_share
FROM (SELECT *, avg(value) OVER (PARTITION BY measure) AS mean_share FROM flat_measures)
WHERE measure IN ('living_by_total_area', 'kitchen_by_total_area')
GROUP BY ALL
