"""Test corpus jobs that have a SQL equivalent against that query's results in DuckDB."""

import duckdb
import pytest

from shopweave.llm import jobs, statements
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.best_inner_products, statements.BEST_INNER_PRODUCTS_SQL),
        (jobs.line_dedup_digests, statements.LINE_DEDUP_DIGESTS_SQL),
        (jobs.substring_dedup_digests, statements.SUBSTRING_DEDUP_DIGESTS_SQL),
    ],
    ids=["inner products", "lines", "substrings"],
)
def test_job_matches_reference_sql(spark, corpus, job, sql):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
    expected = connection.sql(sql)
    actual_df = job(spark, corpus)
    assert actual_df.columns == expected.columns
    assert_same_rows(rows(actual_df), expected.fetchall())
