-- The Gaussian kernel density of each measure on 200 points.
-- uses: flat_measures
WITH points AS (
    SELECT measure, range::INT AS point_no, lo + range * ((hi - lo) / 199) AS x, bandwidth
    FROM range(200), (
        SELECT measure, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
        FROM flat_measures
        WHERE measure NOT IN ('house_lat', 'house_lon')
        GROUP BY measure
        HAVING lo < hi
    )
)
SELECT * REPLACE (if(density < 1e-30, 0, density) AS density)
FROM (
    SELECT points.*, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM points JOIN flat_measures USING (measure)
    GROUP BY ALL
)
