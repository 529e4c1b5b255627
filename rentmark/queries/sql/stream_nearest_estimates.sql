-- The mean rent of each arriving object's three analogs closest in area.
WITH kept AS (
    SELECT *, abs(a_area_total - b_area_total) AS area_diff, count(*) OVER (PARTITION BY a_offer_id) AS n_seen
    FROM pair_arrivals
    WHERE b_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a_offer_id ORDER BY area_diff, b_offer_id, b_valid_from, b_price) <= 3
)
SELECT a_offer_id, n_seen, count(*) AS n_analogs, avg(b_price) AS target_price, max(area_diff) AS max_area_diff
FROM kept
GROUP BY ALL
