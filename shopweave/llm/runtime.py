"""Helpers for running this package's Python code in Spark tasks with bounded memory and disk."""

import io
import zipfile
from collections.abc import Callable
from contextlib import AbstractContextManager
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shopweave.session import settings
from shopweave.sources.files import FileSystem
from shopweave.sources.scratch import new_process_scoped_path

Model = TypeVar("Model")

# Spark's default limit of 10,000 rows per batch does not bound how much text a task holds at once.
_MAX_BATCH_BYTES = 4 << 20

_contexts_with_package: WeakSet = WeakSet()
_lock = Lock()


def configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes and make this package importable on executors."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _MAX_BATCH_BYTES)
    with _lock:
        if spark.sparkContext not in _contexts_with_package:
            path = f"{new_process_scoped_path(spark, 'package')}.zip"
            FileSystem(spark, path).create(path, _zip_package())
            spark.sparkContext.addPyFile(path)
            _contexts_with_package.add(spark.sparkContext)


def apply_batch_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
) -> Column:
    """Apply ``func(*arrays)`` to batches of the given columns as an Arrow UDF."""
    configure_session(spark)
    return F.arrow_udf(func, return_type)(*columns)


def apply_model_udf(
    spark: SparkSession,
    model: Model,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
) -> Column:
    """Apply ``func(model, *arrays)`` to batches of the given columns as an Arrow UDF.

    The model must have a bounded size. It is broadcast, so each Python worker deserializes it once
    and reuses its cached state across tasks.
    """
    broadcast_model = spark.sparkContext.broadcast(model)

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(broadcast_model.value, *arrays)

    apply.__name__ = func.__name__
    return apply_batch_udf(spark, apply, return_type, *columns)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each table write cleans up its upstream shuffle files."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _zip_package() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
