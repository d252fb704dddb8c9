"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Each process makes one folder of its own there, which is removed when the process ends.
"""

import inspect
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopweave.session import is_local
from shopweave.sources.files import FileSystem

_run_folders: dict[str, str] = {}
_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the innermost scope's scratch folder, falling back to this process's folder."""
    return _scope_folder.get() or _get_or_create_run_folder(spark)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch folder."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid4().hex}"


def new_process_scoped_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that outlives all scratch scopes and lasts until the process exits."""
    return f"{_get_or_create_run_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running processes do not accumulate them.

    DataFrames built inside the block must not be used after it exits.
    """
    parent = get_scratch_folder(spark)
    folder = FileSystem(spark, parent).new_folder(parent, "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in its own scratch scope.

    The job's result must read only from tables it stored at ``location``. If no location is given,
    those tables are stored in the caller's scratch folder.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        bound_args = inspect.signature(job).bind(spark, *args, **kwargs).arguments
        bound_args["location"] = bound_args.get("location") or new_scratch_path(
            spark, "tables"
        )
        with scratch_scope(spark):
            return job(**bound_args)

    return wrapper


def _get_or_create_run_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    with _lock:
        if parent not in _run_folders:
            folder = FileSystem(spark, parent).new_folder(parent, "shopweave")
            folder.remove_on_exit()
            _run_folders[parent] = folder.path
        return _run_folders[parent]
