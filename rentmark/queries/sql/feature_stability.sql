-- The train-to-test stability index over ten bins from 0 to 1.
-- uses: feature_values
WITH counts AS (
    SELECT feature, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
        greatest(count(*) FILTER (split = 'train' AND is_inside), 1e-4) / nullif(n_train, 0) AS e,
        greatest(count(*) FILTER (split = 'test' AND is_inside), 1e-4) / nullif(n_test, 0) AS a
    FROM (
        SELECT *, value >= range * 1e-1 AND (value < (range + 1) * 1e-1 OR range = 9 AND value = 1) AS is_inside
        FROM feature_values, range(10)
        WHERE feature IN ['a_n_photos', 'a_source', 'a_floor', 'a_rooms']
    )
    GROUP BY feature, range
)
SELECT feature, n_train, n_test, sum((a - e) * ln(a / e)) AS psi, psi < 0.2 AS is_stable
FROM counts
GROUP BY feature, n_train, n_test
