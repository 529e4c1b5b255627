-- Rows and distinct analogs of each object.
SELECT a_offer_id, count(*) AS n_rows, count(DISTINCT b_offer_id) AS n_analogs, avg(n_analogs) OVER () AS mean_analogs
FROM analog_pairs
GROUP BY a_offer_id
