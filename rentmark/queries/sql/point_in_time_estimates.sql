-- Each valuation's estimate from the analog prices known at its moment.
WITH versions AS (
    SELECT b_offer_id, b_valid_from, max(b_price) AS known_price
    FROM analog_pairs
    WHERE b_valid_from IS NOT NULL AND b_price IS NOT NULL
    GROUP BY ALL
), matches AS (
    SELECT DISTINCT a_offer_id, a_actual_dt, b_offer_id FROM analog_pairs WHERE a_offer_id != b_offer_id
), replayed AS (
    SELECT a_offer_id, a_actual_dt, count(*) AS n_matched, count(known_price) AS n_analogs,
        avg(known_price) AS target_price
    FROM matches ASOF LEFT JOIN versions ON matches.b_offer_id = versions.b_offer_id AND a_actual_dt >= b_valid_from
    GROUP BY ALL
), paired AS (
    SELECT a_offer_id, a_actual_dt, max(a_target) AS a_price, avg(b_price) AS paired_price
    FROM analog_pairs
    WHERE a_actual_dt IS NOT NULL
    GROUP BY ALL
)
SELECT paired.*, coalesce(n_matched, 0) AS n_matched, coalesce(n_analogs, 0) AS n_analogs, target_price,
    100 * abs((a_price - target_price) / nullif(a_price, 0)) AS pct_error
FROM paired LEFT JOIN replayed USING (a_offer_id, a_actual_dt)
