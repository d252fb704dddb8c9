"""Small test corpora. All texts, including the insults, are synthetic."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

MAX_DOC_ID = 2**63 - 1
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 345 !!!",
    "ÄÖÜ İstanbul ΟΔΟΣ straße 東京タワー 🙂🙂 é",
    "no break space \x1c\x85 nul\x00byte",
    "it's  <|endoftext|>  they'LL\n\n\n  end  ",
]
# Column names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row key text_hash original shard copy copies count draw size label queue part tokens spans lines
    bounds start fingerprint first high low n_lines n_words n_tokens removed ids toxicity lang_pred
    place page role curve score rank query_id
""".split()


def create_documents_df(
    spark: SparkSession, rows: list[Document], **extra_columns: list
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with optional string columns such as ``lang``."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array(values, pa.string())
                for name, values in extra_columns.items()
            },
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    )


def create_vectors_df(
    spark: SparkSession, rows: list[tuple], element_type: pa.DataType
) -> DataFrame:
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    embeddings = pa.array([vector for _, vector in rows], pa.list_(element_type))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embeddings})
    ).coalesce(3)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def generate_corpus_with_duplicates(seed: int, size: int = 90) -> list[Document]:
    """Generate exact and near duplicates, shared lines, skew, edge cases, and duplicate and null IDs."""
    rng = random.Random(seed)
    shared_lines = [
        generate_text(rng, rng.choice([2, 6, 12, 13, 14, 60])) for _ in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 150)] * (size // 3),
        "la " * 400,
        "la " * 20,
    ]
    while len(texts) < size:
        lines = [
            (
                rng.choice(shared_lines)
                if rng.random() < 0.3
                else generate_text(rng, rng.randint(0, 70))
            )
            for _ in range(rng.randint(1, 8))
        ]
        texts.append(rng.choice(["\n", "\r\n", " \n\t"]).join(lines))
        if rng.random() < 0.4:
            words = texts[-1].split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(rng.choice([str, str, str.upper])(" ".join(words)))
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[-1],
        (rows[-2][0], texts[-5]),
        (None, texts[-3]),
        (None, generate_text(rng, 30)),
    ]


def generate_long_text(num_words: int) -> str:
    rng = random.Random(1)
    return "\n".join(generate_text(rng, 50) for _ in range(num_words // 50))


def sample(data_dir: Path, table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(data_dir / scale / f"{table}.parquet").to_pylist()


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
