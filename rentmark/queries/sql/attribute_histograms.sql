-- Each measure in 50 bins over its own range.
-- uses: flat_measures
WITH spans AS (
    SELECT measure, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi
    FROM flat_measures
    WHERE measure NOT IN ('house_lat', 'house_lon')
    GROUP BY measure
), bins AS (
    SELECT measure, range::INT AS bin_no, lo + range * ((hi - lo) / 50) AS bin_low,
        if(range = 49, hi, lo + (range + 1) * ((hi - lo) / 50)) AS bin_high
    FROM spans, range(50)
)
SELECT bins.*, count(value) AS n_flats
FROM bins
LEFT JOIN flat_measures ON flat_measures.measure = bins.measure
    AND value >= bin_low AND (value < bin_high OR bin_no = 49)
GROUP BY ALL
