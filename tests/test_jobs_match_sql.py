"""Test that each job with a SQL query of the same name returns the same rows as that query."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest

from shopweave import cli
from shopweave.plans import sql
from shopweave.sources.formats import FileFormat
from tests.support import (
    assert_matches_sql,
    bind_season_close,
    get_physical_plan,
    run_ahead,
)

SQL_STATEMENT_NAMES = {path.stem for path in Path(sql.__file__).parent.glob("*.sql")}
JOBS = {
    job.__name__: job
    for job in cli.discover_jobs().values()
    if job.__name__ in SQL_STATEMENT_NAMES
}

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture(scope="module")
def sql_comparisons(request, spark, data_dir, awkward_dir):
    input_dirs = {"sample": str(data_dir / "sf0.001"), "awkward": awkward_dir}
    original_writer = FileFormat.writer

    def checked_writer(file_format: FileFormat, df):
        """Check the physical plan of every write too, since a job's result may be just a scan."""
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(df))
        return original_writer(file_format, df)

    def compare_with_sql(name: str, dataset: str) -> None:
        result_df = bind_season_close(JOBS[name])(spark, input_dirs[dataset])
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))
        assert_matches_sql(result_df, sql.build_query(name), input_dirs[dataset])

    with patch.object(FileFormat, "writer", checked_writer), run_ahead(
        request, compare_with_sql
    ) as futures:
        yield futures


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(name, dataset, sql_comparisons, request):
    sql_comparisons[request.node.nodeid].result()
