"""Read text files as numbered lines and reassemble multiline records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.operators.lineage import (
    materialize,
    materialize_with_count,
    materialize_compressed,
)
from shopweave.operators.ordered import running_sum


def read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Read text files into rows of (line_no, file, opens_file, line_text).

    Lines are numbered from 1 across all files in path order. Input splits are read in parallel,
    and each split's offset is derived from the line counts of the preceding splits, so the text
    itself is never sorted.
    """
    split_key = ["file", "split_start"]
    lines = materialize_compressed(
        spark.read.text(list(paths), lineSep=separator).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy(*split_key).agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    split_stats = materialize(
        running_sum(split_stats, [], split_key, F.col("size"), "last_line")
    )
    return lines.join(F.broadcast(split_stats), split_key).selectExpr(
        "last_line - size + serial - first + 1 AS line_no",
        "file",
        "split_start = 0 AND serial = first AS opens_file",
        "line_text",
    )


def merge_line_spans(
    lines: DataFrame, spans: DataFrame, separator: str = "\n"
) -> DataFrame:
    """Concatenate lines ``first`` through ``last`` of each span into one row numbered ``first``."""
    spans, span_count = materialize_with_count(spans.select("first", "last"))
    if not span_count:
        return lines
    span_lines = spans.selectExpr("first", "explode(sequence(first, last)) AS line_no")
    ordered_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged_lines = (
        lines.join(span_lines, "line_no")
        .groupBy("file", "first")
        .agg(
            F.max("opens_file").alias("opens_file"),
            F.array_join(ordered_texts, separator).alias("line_text"),
        )
    )
    standalone_lines = lines.join(span_lines, "line_no", "left_anti")
    return standalone_lines.unionByName(
        merged_lines.withColumnRenamed("first", "line_no")
    )
