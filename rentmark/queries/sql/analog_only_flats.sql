-- Analogs that are never an object.
SELECT b_offer_id AS offer_id, count(*) AS n_rows, max(b_valid_from) AS last_valid_from
FROM analog_pairs
WHERE b_offer_id NOT IN (SELECT a_offer_id FROM analog_pairs)
GROUP BY b_offer_id
