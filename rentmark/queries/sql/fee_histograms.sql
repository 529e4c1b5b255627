-- Ordinary and huge commissions and deposits, each in 50 bins over its own range.
-- uses: canonical_flats
WITH fees AS (
    SELECT if(commission > 100, 'commission_sum', 'commission_percent') AS measure, commission AS value
    FROM canonical_flats
    UNION ALL
    SELECT if(deposit < 300000, 'ordinary_deposit', 'large_deposit'), deposit FROM canonical_flats
), spans AS (
    SELECT measure, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi
    FROM fees
    WHERE value IS NOT NULL
    GROUP BY measure
), bins AS (
    SELECT measure, range::INT AS bin_no, lo + range * ((hi - lo) / 50) AS bin_low,
        if(range = 49, hi, lo + (range + 1) * ((hi - lo) / 50)) AS bin_high
    FROM spans, range(50)
)
SELECT bins.*, count(value) AS n_flats
FROM bins
LEFT JOIN fees ON fees.measure = bins.measure AND value >= bin_low AND (value < bin_high OR bin_no = 49)
GROUP BY ALL
