-- Size and baseline error of the pairs within each cap.
-- uses: loaded_pairs
WITH names AS (
    SELECT unnest(['none', 'object_price', 'analog_price', 'price_gap', 'rooms', 'ceiling', 'all']) AS cap_name
), kept AS (
    SELECT cap_name, loaded_pairs.*
    FROM names, loaded_pairs
    WHERE (cap_name NOT IN ('object_price', 'all') OR a_price <= 172500)
        AND (cap_name NOT IN ('analog_price', 'all') OR b_price <= 232000)
        AND (cap_name NOT IN ('price_gap', 'all') OR price_diff <= 220100)
        AND (cap_name NOT IN ('rooms', 'all') OR a_rooms <= 10 AND b_rooms <= 10)
        AND (cap_name NOT IN ('ceiling', 'all')
            OR a_ceiling_height_fillna_own <= 7 AND b_ceiling_height_fillna_own <= 7)
), errors AS (
    SELECT cap_name, 100 * abs((a_price - avg(b_price)) / nullif(a_price, 0)) AS error
    FROM kept
    GROUP BY cap_name, a_offer_id, a_price
), scores AS (
    SELECT cap_name, count(error) AS n_scored, avg(error) AS mape
    FROM names LEFT JOIN errors USING (cap_name)
    GROUP BY cap_name
)
SELECT cap_name, count(a_offer_id) AS n_rows, count(DISTINCT a_offer_id) AS n_objects,
    100 * n_objects / nullif(max(n_objects) OVER (), 0) AS coverage, n_scored, mape
FROM scores LEFT JOIN kept USING (cap_name)
GROUP BY cap_name, n_scored, mape
