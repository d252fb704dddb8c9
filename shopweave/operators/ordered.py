"""Row numbers and running aggregates that avoid moving all rows to a single partition.

Rows are range-partitioned into sorted blocks of similar size, which spreads a hot key over many
blocks, and are materialized to fix their positions. Each block is then processed independently and
adjusted using a summary of one or two rows per block. Rows with equal sort keys share a block, so
the sort order should end with a unique tiebreaker column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.operators.joins import join_null_safe
from shopweave.operators.lineage import materialize_with_count
from shopweave.operators.ranking import SortOrder, keep_first

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def add_row_numbers(
    frame: DataFrame, order: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given sort order."""
    blocks, has_multiple_blocks = _sort_into_blocks(frame, order)
    block_offset = F.lit(start)
    if has_multiple_blocks:
        # Collect only one count per shuffle partition, and embed the offsets as a single literal.
        block_sizes = dict(blocks.groupBy("_block").count().collect())
        offsets = [start]
        for block in range(max(block_sizes, default=0)):
            offsets.append(offsets[-1] + block_sizes.get(block, 0))
        block_offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[
            F.col("_block")
        ]
    return blocks.select((block_offset + F.col("_index")).alias(name), *frame.columns)


def assign_keys_by_position(frame: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Assign sequential surrogate keys in source order."""
    return add_row_numbers(frame, ["line_no"], name, start)


def assign_keys_by_first_occurrence(
    frame: DataFrame, keys: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Keep the first row per key and assign surrogate keys in order of first occurrence."""
    return assign_keys_by_position(keep_first(frame, keys), name, start)


def running_sum(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the running sum of ``value`` per key, including the current row."""

    def add_null_safe(carry: Column, local_sum: Column) -> Column:
        return F.coalesce(carry + local_sum, carry, local_sum)

    return _with_running_aggregate(
        frame, keys, order, F.sum, add_null_safe, value, name
    )


def running_max(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` per key, including the current row."""
    return _with_running_aggregate(frame, keys, order, F.max, F.greatest, value, name)


def add_row_numbers_per_key(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add 1-based row numbers within each key. Safe for skewed keys."""
    return running_sum(frame, keys, order, F.lit(1), name)


def _with_running_aggregate(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    agg_func: Callable[[Column | str], Column],
    merge_func: Callable[[Column, Column], Column],
    value: Column,
    name: str,
) -> DataFrame:
    blocks, has_multiple_blocks = _sort_into_blocks(frame, [*keys, *order])
    partition_cols = ["_block", *keys]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = blocks.withColumn(name, agg_func(value).over(running_window))
    if has_multiple_blocks:
        # Only a block's first and last keys can span other blocks, so both broadcast
        # tables hold at most two rows per block.
        key = F.struct(*keys)
        boundaries = blocks.groupBy("_block").agg(
            F.array(F.min(key), F.max(key)).alias("_ends")
        )
        boundaries = boundaries.select("_block", F.inline(F.array_distinct("_ends")))
        grouped = join_null_safe(
            blocks, F.broadcast(boundaries), partition_cols, "left_semi"
        ).groupBy(*partition_cols)
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_totals = grouped.agg(agg_func(value).alias("_total")).select(
            *partition_cols, agg_func("_total").over(preceding_window).alias("_carried")
        )
        result = join_null_safe(
            result, F.broadcast(carry_totals), partition_cols, "left"
        )
        result = result.withColumn(name, merge_func(F.col("_carried"), F.col(name)))
    return result.select(*frame.columns, name)


def _sort_into_blocks(frame: DataFrame, order: SortOrder) -> tuple[DataFrame, bool]:
    """Return sorted rows with ``_block`` and ``_index``, and whether any lie beyond block 0."""
    position_cols = {
        "_block": F.spark_partition_id(),
        "_index": F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
    }
    blocks, rows_after_first_block = materialize_with_count(
        frame.orderBy(*order).withColumns(position_cols), F.col("_block") > 0
    )
    return blocks, rows_after_first_block > 0
