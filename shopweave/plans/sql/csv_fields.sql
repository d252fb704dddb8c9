-- Each delivered line as a list of unquoted fields, in which an empty field is null.
SELECT line_no, feed,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
       ) AS f
FROM csv_lines
