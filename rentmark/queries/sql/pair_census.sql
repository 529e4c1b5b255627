-- Counts of rows, pairs and listings, and the dates covered.
-- uses: sightings
SELECT count(*) AS n_rows, count(DISTINCT (a_offer_id, b_offer_id)) AS n_pairs,
    count(DISTINCT a_offer_id) AS n_objects, count(DISTINCT b_offer_id) AS n_analogs,
    (SELECT count(DISTINCT offer_id) FROM sightings) AS n_flats,
    (SELECT count(*) FROM (SELECT b_offer_id FROM analog_pairs EXCEPT SELECT a_offer_id FROM analog_pairs))
        AS n_analog_only,
    min(a_actual_dt)::DATE AS first_day, max(a_actual_dt)::DATE AS last_day
FROM analog_pairs
