"""Bloom filter operators that isolate the rows needing a shuffle, so the rest can skip it.

Hashes only select candidates for exact comparison. Collisions cost time but never change results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.operators.lineage import materialize_with_count, materialize_compressed
from shopweave.operators.ranking import keep_first

# Maximum number of 64-bit words in a Bloom filter, which also caps the number of broadcast rows.
_WORDS = 1 << 18


def find_duplicate_hashes(frame: DataFrame, hash_expr: Column) -> DataFrame:
    """Return the 64-bit hash values that occur in more than one row, in a ``hash`` column."""
    return (
        frame.groupBy(hash_expr.alias("hash"))
        .count()
        .filter("count > 1")
        .select("hash")
    )


def split_by_bloom_filter(
    frame: DataFrame, hash_expr: Column, target_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of ``target_hashes``.

    ``target_hashes`` must have a single column. It is turned into a Bloom filter of bounded size,
    so ``frame`` is not shuffled. The false positive rate grows with the number of hashes.
    """
    word_index = F.pmod("_hash", F.lit(_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (40, 46, 52)
        )
    )
    bloom_filter, word_count = materialize_with_count(
        target_hashes.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    if not word_count:
        return frame.limit(0), frame
    probed = frame.withColumn("_hash", hash_expr).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed.filter(may_match).select(*frame.columns), probed.filter(
        ~may_match
    ).select(*frame.columns)


def keep_first_sieved(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``keep_first``, optimized for wide tables whose result is read repeatedly.

    Possible duplicates are eagerly deduplicated and materialized. All other rows are re-read from
    the source table on each use, so they are neither shuffled nor copied.
    """
    key_hash = F.xxhash64(*keys)
    candidates, unique_rows = split_by_bloom_filter(
        frame, key_hash, find_duplicate_hashes(frame, key_hash)
    )
    return unique_rows.unionByName(materialize_compressed(keep_first(candidates, keys)))
