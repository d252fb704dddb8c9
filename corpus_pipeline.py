"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Every stage except the last preserves the input columns,
regardless of their names, and keeps ``n_chars`` up to date. Texts are never truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.llm.jobs import build_training_pieces
from shopweave.llm.language import fit_language_model, filter_known_languages
from shopweave.llm.line_dedup import drop_repeated_lines
from shopweave.llm.runtime import shuffle_cleanup
from shopweave.llm.simhash import drop_near_duplicates
from shopweave.llm.substring_dedup import drop_repeated_passages
from shopweave.operators.lineage import IterationCheckpointer
from shopweave.sources.scratch import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are unlikely to be in any labelled language.

    Null and empty texts are dropped. Documents with a null ``lang`` are scored like any other.
    Duplicate rows are either all kept or all dropped.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it.

    All rows are retained, even if their text ends up empty. Null texts become empty strings, null
    ids sort last, and rows with the same id are not deduplicated against each other.
    """
    return _unwrap_with_updated_text(drop_repeated_lines(_wrap_documents(docs)))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates.

    Null, empty and blank texts form a single cluster. At most one copy of a duplicate row is kept,
    and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 13 or more words, keeping each in the first document containing it.

    Nulls, duplicate ids and other edge cases are handled as in ``remove_repeated_lines``.
    """
    return _unwrap_with_updated_text(
        drop_repeated_passages(_wrap_documents(docs), window=13)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack all tokens into sequences that match the corpus's source mix.

    A null or empty text yields only the end-of-document token. Every row is packed, including
    duplicates and rows with a null id or source.
    """
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces with their ids.

    Each cleaning stage's output is checkpointed to the shared directory as Parquet, so that the
    stage's scratch tables and the previous checkpoint can be released.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checkpointer = IterationCheckpointer(spark)
    *cleaning_stages, (_, packing_stage) = STAGES
    for _, stage in cleaning_stages:
        with shuffle_cleanup(spark), scratch_scope(spark):
            docs, _ = checkpointer.save(stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the row in a struct to avoid clashes with added count columns."""
    original_row = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", original_row.alias("original"))


def _unwrap_with_updated_text(wrapped_docs: DataFrame) -> DataFrame:
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    column_names = wrapped_docs.schema["original"].dataType.names
    columns = (
        updated_columns.get(name, F.col("original")[name]).alias(name)
        for name in column_names
    )
    return wrapped_docs.select(*columns)
