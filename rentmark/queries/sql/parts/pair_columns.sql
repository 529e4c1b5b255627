-- The name and type of every raw pair column.
SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM analog_pairs)
