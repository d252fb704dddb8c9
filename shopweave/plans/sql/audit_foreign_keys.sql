-- Orphans and childless parents under each foreign key.
-- uses: foreign_key_values
WITH child AS (SELECT child_table, child_column, unnest(children) AS id FROM foreign_key_values),
parent AS (SELECT child_table, child_column, unnest(parents) AS id FROM foreign_key_values),
orphans AS (
    SELECT child_table, child_column, count(*) AS total
    FROM child ANTI JOIN parent USING (child_table, child_column, id) GROUP BY ALL
),
childless AS (
    SELECT child_table, child_column, count(*) AS total
    FROM parent ANTI JOIN child USING (child_table, child_column, id) GROUP BY ALL
)
SELECT child_table, child_column, parent_table, len(children) AS child_rows,
       coalesce(orphans.total, 0) AS orphan_rows, coalesce(childless.total, 0) AS childless_parents
FROM foreign_key_values
LEFT JOIN orphans USING (child_table, child_column)
LEFT JOIN childless USING (child_table, child_column)
