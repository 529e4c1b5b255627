-- Each split's coverage at the tightest tolerance that covers 99 percent of train.
-- uses: area_coverage
SELECT split, max_area_diff, n_objects, n_covered, coverage
FROM (SELECT DISTINCT split, n_objects FROM area_coverage)
LEFT JOIN (
    SELECT * FROM area_coverage
    WHERE max_area_diff = (SELECT min(max_area_diff) FROM area_coverage WHERE split = 'train' AND coverage >= 99)
) USING (split, n_objects)
