-- Rounds of removing outlying gaps, up to the first that removes none.
-- uses: loaded_pairs
WITH RECURSIVE remaining AS (
    SELECT 1 AS round_no, a_offer_id, price_diff AS gap FROM loaded_pairs WHERE price_diff IS NOT NULL
    UNION ALL
    SELECT round_no + 1, a_offer_id, gap
    FROM (
        SELECT *, gap BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1]) AS stays
        FROM (SELECT *, quantile_cont(gap, [0.25, 0.75]) OVER () AS q FROM remaining)
    )
    QUALIFY stays AND NOT bool_and(stays) OVER ()
)
SELECT round_no, n_rows, n_objects, q[1] - 1.5 * (q[2] - q[1]) AS low_fence, q[2] + 1.5 * (q[2] - q[1]) AS high_fence,
    n_rows - lead(n_rows, 1, n_rows) OVER (ORDER BY round_no) AS n_removed
FROM (
    SELECT round_no, count(*) AS n_rows, count(DISTINCT a_offer_id) AS n_objects, quantile_cont(gap, [0.25, 0.75]) AS q
    FROM remaining
    GROUP BY round_no
)
