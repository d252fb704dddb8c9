"""Top-k ranking and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_k(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, k: int, name: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, ranked from 1. Null keys compare equal.

    Spark plans a filtered ``row_number`` as a window group limit that also runs before the shuffle.
    Each task emits at most ``k`` rows per key, so a hot key does not overload one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn(name, row_number).filter(F.col(name) <= k)


def keep_first(
    frame: DataFrame, keys: Sequence[str], order: SortOrder = ("line_no",)
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order`` (source order by default)."""
    return top_k(frame, keys, order, 1, "_place").drop("_place")
