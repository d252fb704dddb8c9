"""Helpers for building test inputs and comparing results. All ids and names are synthetic."""

import inspect
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path
from uuid import UUID

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopweave.plans import season
from shopweave.sources.schemas import FEEDS, TRIAL_AUDIENCES_SCHEMA, TRIAL_ORDERS_SCHEMA

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TABLES = {
    name: (f"raw_{name}", {"line_no": "bigint", **feed.columns})
    for name, feed in FEEDS.items()
} | {
    "csv_lines": (
        "csv_lines",
        {"line_no": "bigint", "feed": "string", "line_text": "string"},
    ),
    "json_docs": (
        "json_docs",
        {"line_no": "bigint", "collection_name": "string", "doc_text": "string"},
    ),
    "search_queries": ("search_queries", {"query_id": "bigint", "keywords": "string"}),
    "search_expressions": (
        "search_expressions",
        {"query_id": "bigint", "keywords": "string"},
    ),
    "stop_words": ("stop_words", {"word_id": "bigint", "word": "string"}),
    "trial_audiences": (
        "trial_audiences",
        dict(map(str.split, TRIAL_AUDIENCES_SCHEMA.split(","))),
    ),
    "trial_orders": (
        "trial_orders",
        dict(map(str.split, TRIAL_ORDERS_SCHEMA.split(","))),
    ),
}


def parse_timestamp(text: str) -> datetime:
    """Parse a string such as ``01-31`` or ``01-31 08:15:00`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_uuid(number: int) -> str:
    return str(UUID(int=number))


def make_client_id(user_id: int, device: int = 1) -> int:
    return 10**18 + user_id * 10 + device


def make_message(row_id: int, user_id: int = 1, device: int = 1, **values) -> dict:
    """Build a raw message row. A keyword such as ``opened=<time>`` sets the flag and timestamp."""
    row = {
        "id": row_id,
        "message_id": make_uuid(row_id),
        "campaign_id": 1,
        "message_type": "transactional",
        "client_id": make_client_id(user_id, device),
        "channel": "email",
        "date": parse_timestamp("01-02").date(),
        **dict.fromkeys(
            ["sent_at", "created_at", "updated_at"], parse_timestamp("01-02")
        ),
        "user_id": user_id,
        "user_device_id": device,
    }
    for name, value in values.items():
        if f"is_{name}" in FEEDS["messages"].columns:
            row |= {
                f"is_{name}": True,
                f"{name}_at": value,
                f"{name}_first_time_at": value,
            }
        else:
            row[name] = value
    return row


def make_campaign(
    campaign_id: int = 1, campaign_type: str = "transactional", **values
) -> dict:
    return {
        "id": campaign_id,
        "campaign_type": campaign_type,
        "channel": "email",
    } | values


def make_event(
    user_id: int = 1,
    product_id: int = 1,
    time: str = "01-05",
    kind: str = "view",
    **values,
) -> dict:
    return {
        "event_time": parse_timestamp(time),
        "event_type": kind,
        "product_id": product_id,
        "category_id": 2 * 10**18 + 1,
        "price": 1.5,
        "user_id": user_id,
        "user_session": make_uuid(user_id),
    } | values


def make_friendships(*pairs: tuple[int, int]) -> list[dict]:
    return [{"friend1": user_id, "friend2": friend_id} for user_id, friend_id in pairs]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Assign ``line_no`` in input order, then write the rows to Parquet in reverse order."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in _TABLES[name][1].items()}
    )
    numbered_rows = [{"line_no": 3 * index + 2} | row for index, row in enumerate(rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows[::-1], schema), path)


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    assert set(tables) <= set(_TABLES)
    for name, (file_stem, _) in _TABLES.items():
        write_table(input_dir / f"{file_stem}.parquet", name, tables.get(name, []))
    return str(input_dir)


def create_df(spark: SparkSession, schema: str, values: list[tuple]) -> DataFrame:
    """Create a DataFrame from flat rows and a DDL schema such as ``"id bigint, name string"``."""
    columns = dict(column.split() for column in schema.split(","))
    records = [dict(zip(columns, row, strict=True)) for row in values]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(values) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        )

    return sorted(values, key=sort_key)


def connect_duckdb(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    for table_path in Path(input_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def bind_season_close(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Bind the job's ``as_of`` parameter, if any, to the season end assumed by the SQL queries."""
    return (
        partial(job, as_of=season.SEASON_END)
        if "as_of" in inspect.signature(job).parameters
        else job
    )


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: Path | str) -> None:
    expected = connect_duckdb(input_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(rows(result_df), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=False
    ):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_doubles = isinstance(left, float) and isinstance(right, float)
            assert math.isclose(left, right) if both_doubles else left == right, (
                actual_row,
                expected_row,
            )
    assert len(actual) == len(expected)


@contextmanager
def run_ahead(request, check: Callable[..., None]) -> Iterator[dict[str, Future]]:
    """Submit ``check`` to a thread pool for each selected test that uses the requesting fixture.

    Query planning dominates on small inputs, so running jobs concurrently saves most of the time.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            item.nodeid: pool.submit(check, **item.callspec.params) for item in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
