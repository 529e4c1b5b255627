-- Rows in 30 equal date bins.
WITH days AS (
    SELECT a_actual_dt::DATE AS day, day - min(day) OVER () AS elapsed, max(day) OVER () - min(day) OVER () AS span
    FROM analog_pairs
    WHERE a_actual_dt IS NOT NULL
)
SELECT range::INT AS bin_no, min(day) AS first_day, max(day) AS last_day, count(day) AS n_rows
FROM range(30)
LEFT JOIN days ON range = if(elapsed = span, 29, 30 * elapsed // nullif(span, 0))
GROUP BY ALL
