-- The most frequent value of each attribute, the smallest on ties.
-- uses: flat_cells
SELECT attribute_name, number, text
FROM flat_cells
WHERE text IS NOT NULL
GROUP BY attribute_name, number, text
QUALIFY row_number() OVER (PARTITION BY attribute_name ORDER BY count(*) DESC, number, text) = 1
