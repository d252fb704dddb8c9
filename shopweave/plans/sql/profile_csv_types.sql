-- The kinds of value in each CSV column. Each feed's first line is its header.
-- uses: csv_fields
WITH headers AS (SELECT feed, arg_min(f, line_no) AS header FROM csv_fields GROUP BY feed),
cells AS (
    SELECT feed, unnest(header) AS column_name, unnest(f) AS cell
    FROM csv_fields JOIN headers USING (feed)
    WHERE len(f) = len(header) AND f IS DISTINCT FROM header
),
totals AS (
    SELECT feed, column_name,
           CASE WHEN cell IS NULL THEN 'empty'
                WHEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN regexp_full_match(cell, '-?\d+(\.\d+)?') THEN 'decimal'
                WHEN lower(cell) IN ('t', 'f', 'true', 'false') THEN 'boolean'
                WHEN length(cell) = 10 AND cell = try_cast(cell AS DATE)::VARCHAR THEN 'date'
                WHEN regexp_full_match(cell, '.{19}(\.\d{1,6})?( UTC)?')
                     AND cell[:19] = try_cast(cell[:19] AS TIMESTAMP)::VARCHAR THEN 'timestamp'
                ELSE 'text' END AS kind,
           count(*) AS total
    FROM cells GROUP BY ALL
)
SELECT *, kind <> 'empty' AND 1 = row_number() OVER (
    PARTITION BY feed, column_name ORDER BY kind = 'empty', total DESC, kind) AS inferred
FROM totals
