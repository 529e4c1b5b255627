-- Flats per quality bin and renovation or class.
-- uses: canonical_flats
WITH edges AS (
    SELECT range::INT AS quality_bin, lo + range * ((hi - lo) / 50) AS bin_low
    FROM range(50), (
        SELECT if(min(quality) = max(quality), 0.5, 0) AS pad, min(quality) - pad AS lo, max(quality) + pad AS hi
        FROM canonical_flats
    )
), binned AS (
    SELECT * FROM canonical_flats ASOF JOIN edges ON quality >= bin_low
)
SELECT *, count(*) AS n_flats
FROM (
    SELECT 'renovation' AS compared_with, renovation, NULL::DOUBLE AS class_id, quality_bin, bin_low FROM binned
    UNION ALL
    SELECT 'repair_class_id', NULL, repair_class_id, quality_bin, bin_low FROM binned
    UNION ALL
    SELECT 'quality_class_id', NULL, quality_class_id, quality_bin, bin_low FROM binned
)
WHERE renovation IS NOT NULL OR class_id IS NOT NULL
GROUP BY ALL
