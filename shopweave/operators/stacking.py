"""Helpers for unioning multiple DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows_per_frame(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the row count of each DataFrame (0 if empty), counting all of them in one stage."""
    spark = next(iter(dfs.values())).sparkSession
    labels = F.explode(F.lit(list(dfs))).alias(label_col)
    zeros = spark.range(1, numPartitions=1).select(labels, F.lit(0).alias(count_col))
    ones = (
        df.select(F.lit(name).alias(label_col), F.lit(1).alias(count_col))
        for name, df in dfs.items()
    )
    return (
        union_all([zeros, *ones])
        .groupBy(label_col)
        .agg(F.sum(count_col).alias(count_col))
    )
