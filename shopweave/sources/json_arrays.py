"""Parallel reader for the elements of JSON array files of any size.

Files are read as fragments delimited by closing braces, so even a single-line file is splittable.
The first pass counts the quotes and brackets in each input split to determine the parser state at
the start of the next. The second pass extracts the elements locally within each split. Only
elements at split boundaries are shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.operators.lineage import materialize, materialize_compressed
from shopweave.operators.ordered import running_sum
from shopweave.sources import json_pieces

# Pickle the helpers by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(json_pieces)


def array_elements(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each array element as (line_no, doc_text), numbered from 1 across all files.

    Raises ``ValueError`` if a file is not a single complete array.
    """
    text, is_whole = F.col("text"), F.col("is_whole")
    contents = F.when(is_whole, _extract_elements(text)).otherwise(F.array(text))
    exploded = _explode_chunks(_read_chunks(spark, paths), contents)
    ordered_parts = F.sort_array(F.collect_list(F.struct("split_start", "doc_text")))[
        "doc_text"
    ]
    boundary_chunks = (
        exploded.filter(~is_whole)
        .groupBy("run")
        .agg(F.array_join(ordered_parts, "}").alias("text"))
    )
    reassembled = _explode_chunks(boundary_chunks, _extract_elements(text))
    elements = reassembled.unionByName(
        exploded.filter(is_whole).select(*reassembled.columns)
    )

    # There are two runs per split, and the rows of a run have consecutive ``serial`` values.
    runs = elements.groupBy("run").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    runs = materialize(running_sum(runs, [], ["run"], F.col("size"), "last_line"))
    return elements.join(F.broadcast(runs), "run").selectExpr(
        "last_line - size + serial - first + 1 AS line_no", "doc_text"
    )


def _read_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the ``text`` between element-closing braces. Chunks at split boundaries are partial."""
    # Use an RDD: a DataFrame recomputes its splits per action, but both passes need the same ones.
    fragments = (
        spark.read.text(list(paths), lineSep="}")
        .selectExpr(
            "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
        )
        .rdd
    )
    start_states = _compute_split_start_states(
        fragments.mapPartitions(json_pieces.split_effects).collectAsMap()
    )
    batches = spark.createDataFrame(
        fragments.mapPartitions(partial(json_pieces.cut_chunks, starts=start_states)),
        "run bigint, split_start bigint, is_whole boolean, text array<binary>",
        verifySchema=False,
    )
    return batches.withColumn("text", F.explode(F.col("text").cast("array<string>")))


def _compute_split_start_states(
    transitions: Mapping[tuple, list],
) -> dict[tuple, tuple]:
    """Return the run id, quote state and nesting depth at the start of each split."""
    start_states, run_id = {}, 0
    for file, splits in groupby(sorted(transitions), itemgetter(0)):
        run_id, in_string, depth = run_id + 1, 0, 0
        for split in splits:
            start_states[split] = run_id, in_string, depth
            in_string, depth_delta, min_depth = transitions[split][in_string]
            run_id += 2 * (depth + min_depth <= 1)
            depth += depth_delta
        # The last fragment closes the array and is counted with an extra closing brace, hence -1.
        if depth != -1:
            raise ValueError(f"{file} is not one complete JSON array")
    return start_states


def _extract_elements(chunk: Column) -> Column:
    """Extract all elements from a chunk, which ends with an object or at the end of the array."""
    body = F.regexp_replace(chunk, r"\A\s*+[\[,]", "")
    elements = F.from_json(F.concat(F.lit("["), body, F.lit("}]")), "array<string>")
    return F.coalesce(elements, F.array(F.concat(body, F.lit("}"))))


def _explode_chunks(chunks: DataFrame, contents: Column) -> DataFrame:
    """Explode ``contents`` and materialize the rows with a ``serial`` that records their order."""
    rows = chunks.withColumn("doc_text", F.explode(contents)).drop("text")
    return materialize_compressed(
        rows.withColumn("serial", F.monotonically_increasing_id())
    )
