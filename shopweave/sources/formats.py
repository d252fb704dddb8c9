"""File formats, with read and write options chosen so that every value round-trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.sources.files import FileSystem

ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def gzipped(self) -> "FileFormat":
        """Return this text format with gzip. Files are kept small as gzip is not splittable."""
        gzip_options = {"compression": "gzip", "maxRecordsPerFile": 250_000}
        return replace(self, write_options={**self.write_options, **gzip_options})

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.read_options)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Read files with an explicit schema. Return an empty DataFrame if there are no paths."""
        if paths:
            return self.reader(spark).schema(schema).load(list(paths))
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            spark.range(0)
            .select(F.lit(None).cast(struct_type).alias("row"))
            .select("row.*")
        )

    def write_split(
        self,
        df: DataFrame,
        condition: Column,
        folder: str,
        sort_cols: Sequence[str] = (),
    ) -> tuple[list[str], list[str]]:
        """Write matching and non-matching rows to separate partitions in a single pass.

        Each file is sorted by ``sort_cols``. Returns the matching and non-matching path lists; an
        empty partition has no paths.
        """
        tagged = df.withColumn("part", F.when(condition, "chosen").otherwise("other"))
        self.writer(tagged.sortWithinPartitions("part", *sort_cols)).partitionBy(
            "part"
        ).save(folder)
        written_partitions = FileSystem(df.sparkSession, folder).children(folder)
        matched_paths, unmatched_paths = (
            [f"{folder}/{partition}"] if partition in written_partitions else []
            for partition in ("part=chosen", "part=other")
        )
        return matched_paths, unmatched_paths


PARQUET = FileFormat("parquet")

# Snappy, the default codec, cannot compress the hex ids that make up most of a shop's data.
DENSE_PARQUET = FileFormat("parquet", {"compression": "zstd"})

# JSON Lines: unlike one large array, it can be written and read in parallel.
JSON = FileFormat(
    "json", {"timestampNTZFormat": ISO_MICROSECONDS, "ignoreNullFields": True}
)

_CSV_DIALECT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n"}

CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "timestampNTZFormat": ISO_MICROSECONDS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Values may contain line breaks, so files are not splittable. Keep them small.
        "maxRecordsPerFile": 2_000_000,
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        # An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes
        # them only if nullValue is non-empty, so use Unicode noncharacters as a sentinel.
        "nullValue": "\ufdd0\ufdd1\ufdd2",
    },
)

FORMATS = {file_format.name: file_format for file_format in (PARQUET, JSON, CSV)}
