"""Shared helpers for reading the ``doc_id`` and ``text`` columns of a document table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize_with_count
from shopweave.operators.ranking import SortOrder, keep_first

ROW_KEY = ["doc_id", "text_hash"]
# Maximum number of duplicates of a row that may be sent to one task. Does not affect results.
HOT_KEY_THRESHOLD = 100

_MAX_ID = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def doc_id_sort_key() -> Column:
    """Return a sort key that orders documents by id, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct, with ``doc_id`` and ``text_hash`` as join keys.

    The struct prevents name collisions between input columns and an operator's own columns. The
    hash distinguishes rows that share an id.
    """
    return documents.select(
        doc_id_sort_key().alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
        F.struct("*").alias("row"),
    )


def deduplicate_hot_keys(
    keyed: DataFrame, key_counts: DataFrame, order: SortOrder
) -> DataFrame:
    """Keep only the first row by ``order`` for each hot key, leaving other rows unchanged.

    ``key_counts`` holds the row ``count`` per ``ROW_KEY``. Each task emits one row per hot key, so
    no hot keys remain afterwards.
    """
    hot_keys, hot_key_count = materialize_with_count(
        key_counts.filter(F.col("count") > HOT_KEY_THRESHOLD).select(*ROW_KEY)
    )
    if not hot_key_count:
        return keyed
    hot_rows, other_rows = (
        skew_join(keyed, hot_keys, ROW_KEY, how) for how in ("left_semi", "left_anti")
    )
    return other_rows.union(keep_first(hot_rows, ROW_KEY, order))


def with_struct_fields(
    documents: DataFrame, struct_col: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as columns, replacing existing columns with the same names."""
    return documents.withColumns({name: struct_col[name] for name in fields})


def from_keyed_rows(
    keyed: DataFrame, struct_col: Column, fields: Sequence[str]
) -> DataFrame:
    """Unwrap the output of ``to_keyed_rows`` and add ``fields`` as ``with_struct_fields`` does."""
    names = keyed.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return keyed.select(
        *(columns | {name: struct_col[name].alias(name) for name in fields}).values()
    )
