-- The train-to-test stability index over the deciles of train and a bin for nulls.
-- uses: feature_values
WITH deciles AS (
    SELECT feature, list_distinct([sorted[(step * len(sorted) + 9) // 10] FOR step IN range(1, 10)]) AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) FILTER (split = 'train' AND value IS NOT NULL) AS sorted
        FROM feature_values
        GROUP BY feature
    )
), bins AS (
    SELECT feature, unnest(range(-1, len(cuts) + 1)) AS bin_no FROM deciles
), binned AS (
    SELECT feature, split, if(value IS NULL, -1, len([cut FOR cut IN cuts IF cut < value])) AS own_bin
    FROM feature_values JOIN deciles USING (feature)
), shares AS (
    SELECT feature,
        greatest(count(*) FILTER (split = 'train' AND own_bin = bin_no), 1e-4)
            / nullif(count(*) FILTER (split = 'train'), 0) AS e,
        greatest(count(*) FILTER (split = 'test' AND own_bin = bin_no), 1e-4)
            / nullif(count(*) FILTER (split = 'test'), 0) AS a
    FROM bins JOIN binned USING (feature)
    GROUP BY feature, bin_no
)
SELECT feature, count(*)::INT AS n_bins, sum((a - e) * ln(a / e)) AS psi, psi < 0.2 AS is_stable
FROM shares
GROUP BY feature
