-- Each delivery's stability index over the deciles of the history.
-- uses: feature_values
WITH deciles AS (
    SELECT feature, list_distinct([sorted[(step * len(sorted) + 9) // 10] FOR step IN range(1, 10)]) AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) FILTER (value IS NOT NULL) AS sorted
        FROM feature_values
        WHERE feature IN ['a_n_photos', 'a_source', 'a_floor', 'a_rooms']
        GROUP BY feature
    )
), bins AS (
    SELECT feature, unnest(range(-1, len(cuts) + 1)) AS bin_no FROM deciles
), binned AS (
    SELECT delivered_at, feature, if(value IS NULL, -1, len([cut FOR cut IN cuts IF cut < value])) AS own_bin
    FROM (
        SELECT delivered_at, feature, value
        FROM pair_arrivals UNPIVOT INCLUDE NULLS (value FOR feature IN (a_n_photos, a_source, a_floor, a_rooms))
        UNION ALL
        SELECT NULL, feature, value FROM feature_values
    )
    JOIN deciles USING (feature)
), shares AS (
    SELECT delivered_at, feature, bin_no, count(*) AS n_rows,
        greatest(count(*) FILTER (own_bin = bin_no), 1e-4) / n_rows AS part
    FROM bins JOIN binned USING (feature)
    GROUP BY delivered_at, feature, bin_no
)
SELECT a.delivered_at, feature, a.n_rows, sum((a.part - e.part) * ln(a.part / e.part)) AS psi, psi < 0.2 AS is_stable
FROM shares a JOIN shares e USING (feature, bin_no)
WHERE a.delivered_at IS NOT NULL AND e.delivered_at IS NULL
GROUP BY a.delivered_at, feature, a.n_rows
