"""Import JSON documents into six nested tables.

Only a collection's unique key is enforced. A document with a value that does not fit its declared
schema is loaded without that value, and its raw text is kept in ``partly_stored``, so no data is
lost.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.concurrency import run_concurrently
from shopweave.functions.json_values import (
    as_integer,
    as_string,
    json_type,
    parse_object,
)
from shopweave.loading.document_values import is_stored_losslessly, to_storage_columns
from shopweave.loading.export import find_datasets
from shopweave.model.shapes import (
    DEVICE_OVERFLOW_SCHEMA,
    DEVICE_OVERFLOW_COLLECTION,
    COLLECTION_SCHEMAS,
    UNIQUE_KEYS,
)
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize, materialize_compressed
from shopweave.operators.sieve import find_duplicate_hashes, split_by_bloom_filter
from shopweave.operators.stacking import union_with_label, union_all
from shopweave.sources.json_arrays import array_elements
from shopweave.sources.store import Snapshot, TableStore
from shopweave.sources.text_files import read_numbered_lines

OUTCOMES = "import_outcomes"
QUARANTINE = "quarantine"
PARTLY_STORED = "partly_stored"


def load_documents(
    spark: SparkSession,
    export_folder: str,
    location: str | None = None,
    json_array: bool = False,
) -> Snapshot:
    """Overwrite the stored collections from a folder of JSON files named by collection.

    Files are read as JSON Lines, or as one JSON array each if ``json_array`` is set. Both formats
    support files of any size. Documents are numbered per collection.
    """
    datasets = find_datasets(spark, export_folder)
    if not datasets.keys() - {DEVICE_OVERFLOW_COLLECTION}:
        raise FileNotFoundError(f"{export_folder} holds no documents")
    read = array_elements if json_array else _read_non_blank_lines
    raw_dfs = run_concurrently(
        spark, datasets, lambda name: read(spark, datasets[name])
    )
    overflow_df = raw_dfs.pop(DEVICE_OVERFLOW_COLLECTION, None)
    return import_documents(
        union_with_label(raw_dfs, "collection_name"), location, overflow_df
    )


def import_documents(
    documents: DataFrame,
    location: str | None = None,
    overflow_df: DataFrame | None = None,
) -> Snapshot:
    """Store the six collections, every line's outcome, and the rejected lines with their raw text.

    An outcome is 'malformed' (not a single JSON object, or an unknown collection), 'bad_key',
    'duplicate' (an earlier line has the same key) or 'loaded'. ``overflow_df`` holds the overflow
    of very long device lists and is stored alongside the users. ``documents`` is scanned several
    times, so it should be backed by a table.
    """
    suspect_df, valid_df = _split_suspect_documents(
        documents.select("line_no", "collection_name", "doc_text")
    )
    outcomes = _with_load_outcome(suspect_df).unionByName(
        valid_df.withColumn("outcome", F.lit("loaded"))
    )
    document = F.col("document")

    def parse_loaded(name: str) -> DataFrame:
        return _parse_documents(
            outcomes.filter(f"collection_name = '{name}' AND outcome = 'loaded'")
        )

    def build_collection(name: str) -> DataFrame:
        return parse_loaded(name).select(
            *to_storage_columns(document, COLLECTION_SCHEMAS[name])
        )

    def find_partly_stored() -> DataFrame:
        lossy_dfs = (
            parse_loaded(name).filter(
                ~is_stored_losslessly(document, COLLECTION_SCHEMAS[name])
            )
            for name in COLLECTION_SCHEMAS
        )
        return union_all(lossy_dfs).select("line_no", "collection_name", "doc_text")

    tables = {name: partial(build_collection, name) for name in COLLECTION_SCHEMAS} | {
        OUTCOMES: outcomes.drop("doc_text"),
        QUARANTINE: outcomes.filter("outcome <> 'loaded'"),
        PARTLY_STORED: find_partly_stored,
    }
    if overflow_df is not None:
        tables[DEVICE_OVERFLOW_COLLECTION] = _parse_documents(overflow_df).select(
            *to_storage_columns(document, DEVICE_OVERFLOW_SCHEMA)
        )
    return TableStore(documents.sparkSession, location).publish(tables)


def _split_suspect_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that may be invalid or duplicated and those known to be valid.

    To make the split, only a hash of each key is materialised and shuffled.
    """
    line_id_cols = ["collection_name", "line_no"]
    hash_col = F.col("hash")
    key_hash = F.when(
        F.col("readable") & F.isnotnull("key"), F.xxhash64("collection_name", "key")
    )
    hashes = materialize_compressed(
        _with_unique_key(documents).select(*line_id_cols, key_hash.alias("hash"))
    )
    valid_hashes = hashes.filter(hash_col.isNotNull())
    duplicate_candidates, _ = split_by_bloom_filter(
        valid_hashes, hash_col, find_duplicate_hashes(valid_hashes, hash_col)
    )
    suspect_df = hashes.filter(hash_col.isNull()).unionByName(duplicate_candidates)
    return split_by_bloom_filter(
        documents,
        F.xxhash64(*line_id_cols),
        suspect_df.select(F.xxhash64(*line_id_cols)),
    )


def _with_load_outcome(documents: DataFrame) -> DataFrame:
    """Add ``outcome``. For each duplicate key, the input must include all documents with it."""
    keyed_df = materialize_compressed(_with_unique_key(documents))
    join_keys = ["collection_name", "key"]
    duplicate_keys = materialize(
        keyed_df.filter("key IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    outcome = F.expr(
        """CASE WHEN NOT readable THEN 'malformed' WHEN key IS NULL THEN 'bad_key'
                WHEN line_no > first_line_no THEN 'duplicate' ELSE 'loaded' END"""
    )
    classified_df = skew_join(keyed_df, duplicate_keys, join_keys, "left").withColumn(
        "outcome", outcome
    )
    return classified_df.select("line_no", "collection_name", "outcome", "doc_text")


def _read_non_blank_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    non_blank_df = read_numbered_lines(spark, paths).filter(
        F.col("line_text").rlike(r"\S")
    )
    return non_blank_df.select("line_no", F.col("line_text").alias("doc_text"))


def _parse_documents(raw_df: DataFrame) -> DataFrame:
    """Add the parsed ``document``. The explode stops Spark from re-parsing it on each reference."""
    return raw_df.withColumn(
        "document", F.explode(F.array(F.try_parse_json("doc_text")))
    )


def _with_unique_key(documents: DataFrame) -> DataFrame:
    """Add ``readable`` and ``key``, the unique key as a canonical string (null if invalid)."""
    collection = F.col("collection_name")
    parsed_df = documents.withColumn("fields", parse_object(F.col("doc_text")))
    return parsed_df.select(
        "line_no",
        "collection_name",
        "doc_text",
        (F.isnotnull("fields") & collection.isin(*COLLECTION_SCHEMAS)).alias(
            "readable"
        ),
        F.coalesce(
            *(
                F.when(collection == name, _canonical_key_expr(name))
                for name in COLLECTION_SCHEMAS
            )
        ).alias("key"),
    )


def _canonical_key_expr(collection: str) -> Column:
    schema = COLLECTION_SCHEMAS[collection]
    parts = []
    for name in UNIQUE_KEYS[collection]:
        value = F.col("fields")[name]
        if schema.fields[name] in ("int", "long"):
            part = as_integer(value).cast("string")
        else:
            part = F.when(as_string(value).isNotNull(), F.to_json(value))
        if name not in schema.required:
            part = F.when(
                value.isNull() | (json_type(value) == "VOID"), "null"
            ).otherwise(part)
        parts += [part, F.lit(",")]
    return F.concat(*parts)
