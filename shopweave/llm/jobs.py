"""Jobs that run the corpus operators on a corpus directory with production settings.

A corpus directory contains ``documents.parquet`` (doc_id, text, lang, source) and, for jobs that
need them, ``labels.parquet`` (doc_id, toxic) and ``embeddings.parquet`` (vec_id, embedding). Jobs
output digests instead of texts and token ids, so results are cheap to store and compare. Tokenizer
files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.llm.byte_bpe import ByteBpe, encode_documents
from shopweave.llm.curve_search import nearest_neighbours
from shopweave.llm.impact_search import quantise, top_inner_products
from shopweave.llm.language import fit_language_model, identify_language
from shopweave.llm.line_dedup import drop_repeated_lines
from shopweave.llm.packing import DocumentTokenizer, pack_documents
from shopweave.llm.simhash import near_duplicate_groups
from shopweave.llm.substring_dedup import drop_repeated_passages
from shopweave.llm.toxicity import fit_toxicity, score_toxicity
from shopweave.llm.unigram_counts import UnigramVocabulary, count_tokens

END_OF_DOCUMENT = 1


def toxicity_scores(
    spark: SparkSession, corpus: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, holding out 25% from training for evaluation."""
    documents = _table(spark, corpus, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(documents, _table(spark, corpus, "labels").filter(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def best_inner_products(spark: SparkSession, corpus: str, k: int = 10) -> DataFrame:
    """For every hundredth vector, the exact top inner products among all, in units of 1/1024."""
    embeddings = _table(spark, corpus, "embeddings")
    vectors = embeddings.withColumn("embedding", quantise("embedding", 1024))
    return top_inner_products(vectors, _sample_query_vectors(vectors), k)


def approximate_neighbours(spark: SparkSession, corpus: str, k: int = 10) -> DataFrame:
    """Find approximate nearest neighbours for every 100th vector using Hilbert curves."""
    vectors = _table(spark, corpus, "embeddings")
    return nearest_neighbours(vectors, _sample_query_vectors(vectors), k)


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict every document's language, holding out 20% from training for evaluation."""
    documents = _table(spark, corpus, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_language_model(documents.filter(~held_out))
    return identify_language(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def byte_bpe_digests(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip documents through byte-level BPE and return digests of the ids and decoded text."""
    bpe = ByteBpe.from_file(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    return encode_documents(
        _table(spark, corpus, "documents"), bpe, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _table(spark, corpus, "documents"), shingle_words=4, radius=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences that each match the corpus's source mix."""
    return build_training_pieces(
        _table(spark, corpus, "documents"), tokenizer_dir
    ).drop("ids")


def line_dedup_digests(spark: SparkSession, corpus: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and remaining-text digests."""
    return drop_repeated_lines(
        _table(spark, corpus, "documents").select("doc_id", "text")
    ).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def unigram_token_counts(
    spark: SparkSession,
    corpus: str,
    tokenizer_dir: str | None = None,
    model_file: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Count tokens per document, using a SentencePiece vocabulary as a unigram model."""
    vocabulary = UnigramVocabulary.from_file(
        _resolve_tokenizer_path(tokenizer_dir, model_file)
    )
    return count_tokens(_table(spark, corpus, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


def substring_dedup_digests(
    spark: SparkSession, corpus: str, window: int = 13
) -> DataFrame:
    """Deduplicate passages across documents and return word counts and remaining-text digests."""
    documents = _table(spark, corpus, "documents").select("doc_id", "text")
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return drop_repeated_passages(documents, window).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` as in ``packed_pieces``, returning both token ids and their checksum."""
    path = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    pieces = pack_documents(
        documents, DocumentTokenizer(path, END_OF_DOCUMENT, by_word=True), 2048
    )
    doc_columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(*doc_columns, "sequence_id", "offset", "source", "ids")


def _table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sample_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % 100 == 0)
