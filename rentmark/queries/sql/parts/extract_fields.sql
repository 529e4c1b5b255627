-- The unquoted fields of each extract line; null if its quoting is broken.
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"][^,]*|),)*') THEN [
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"][^,]*|),', 1)
] END AS fields
FROM extract_lines
