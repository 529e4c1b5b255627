-- Rows and objects per combination of the object's classes and rounded quality.
SELECT a_repair_class_id, a_quality_class_id, round_even(a_quality, 0) AS a_quality_round,
    count(*) AS n_rows, count(DISTINCT a_offer_id) AS n_objects
FROM analog_pairs
GROUP BY ALL
