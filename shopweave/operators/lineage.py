"""Truncate lineage by materializing DataFrames in the shared scratch folder.

A materialized table survives executor loss, supports column pruning, and has an accurate size
that Spark uses to decide whether to broadcast it.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopweave.sources.files import FileSystem, OwnFolder
from shopweave.sources.formats import DENSE_PARQUET, PARQUET, FileFormat
from shopweave.sources.scratch import get_scratch_folder, new_scratch_path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch and read it back, so that reuse does not recompute it."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "frame"))


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame using less storage, at a small extra CPU cost."""
    return _write_and_reload(
        df, new_scratch_path(df.sparkSession, "frame"), DENSE_PARQUET
    )


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or those matching ``condition``, in one pass."""
    return _write_and_reload_with_count(
        df, condition, new_scratch_path(df.sparkSession, "frame")
    )


def materialize_split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Materialize the rows matching ``condition`` and the rest separately, in one pass."""
    spark = df.sparkSession
    matched_paths, other_paths = PARQUET.write_split(
        df, condition, new_scratch_path(spark, "split")
    )
    return PARQUET.read(spark, matched_paths, df.schema), PARQUET.read(
        spark, other_paths, df.schema
    )


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self._parent = get_scratch_folder(spark)
        self._files = FileSystem(spark, self._parent)
        self._latest: OwnFolder | None = None

    def save(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Checkpoint the next state and count its rows, or those matching ``condition``."""
        folder = self._files.new_folder(self._parent, "state")
        result = _write_and_reload_with_count(df, condition, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return result


class IncrementalCheckpointer:
    """Checkpoints the state of an iterative algorithm, writing each converged row only once.

    Each save deletes the previous checkpoint's active (not yet converged) rows.
    """

    def __init__(self, spark: SparkSession):
        parent = get_scratch_folder(spark)
        self._folder = FileSystem(spark, parent).new_folder(parent, "settling")
        self._saves = 0
        self._settled: list[str] = []
        self._unsettled: list[str] = []

    def save(
        self, df: DataFrame, is_converged: Column, *metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Checkpoint the next state and return its active rows and named metrics over all rows."""
        observation = Observation()
        previous_paths = self._unsettled
        self._saves += 1
        converged_paths, self._unsettled = PARQUET.write_split(
            df.observe(observation, *metrics),
            is_converged,
            f"{self._folder.path}/{self._saves}",
        )
        self._settled += converged_paths
        for path in previous_paths:
            self._folder.remove(path.removeprefix(f"{self._folder.path}/"))
        return (
            PARQUET.read(df.sparkSession, self._unsettled, df.schema),
            observation.get,
        )

    def with_settled(self, df: DataFrame) -> DataFrame:
        """Union rows from the latest state with the same columns of all converged rows."""
        return df.union(PARQUET.read(df.sparkSession, self._settled, df.schema))


def _write_and_reload(
    df: DataFrame, path: str, file_format: FileFormat = PARQUET
) -> DataFrame:
    file_format.writer(df).save(path)
    return file_format.read(df.sparkSession, [path], df.schema)


def _write_and_reload_with_count(
    df: DataFrame, condition: Column | None, path: str
) -> tuple[DataFrame, int]:
    observation = Observation()
    count = F.count("*") if condition is None else F.count_if(condition)
    return (
        _write_and_reload(df.observe(observation, count.alias("rows")), path),
        observation.get["rows"],
    )
