"""A versioned store of named tables that are replaced or updated atomically.

Each write saves its tables to a new directory and then adds a small commit file that lists them.
Readers use the latest commit, so they never see a partial load, a failed load can be restarted
without cleanup, and no table is ever overwritten. For external tools, a manifest at a fixed path
also lists the current files::

    location/manifest.json
    location/_commits/00000002.json
    location/v00000002-3f9c01ab/users/part-*.parquet
"""

import json
import logging
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from time import monotonic

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.concurrency import run_concurrently
from shopweave.operators.merging import MergeRule
from shopweave.sources.files import FileSystem, OwnFolder
from shopweave.sources.formats import DENSE_PARQUET, FORMATS, FileFormat
from shopweave.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

REASON_COLUMN = "reason"
MANIFEST_FILE = "manifest.json"

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


def get_quarantine_table_name(name: str) -> str:
    """Return the name of the table that holds the rows rejected from table ``name``."""
    return f"{name}_quarantine"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. ``segments`` maps store-relative directories to row counts, oldest first.

    For tables that support upserts, ``merge`` holds the ``MergeRule`` fields used to merge segments.
    """

    file_format: str
    schema: dict
    segments: dict[str, int]
    merge: dict | None = None

    @property
    def needs_merging(self) -> bool:
        return self.merge is not None and len(self.segments) > 1


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames at one version, isolated from later commits."""

    def __init__(self, store: "TableStore", version: int, tables: dict, notes: dict):
        self.store = store
        self.version = version
        self.tables: dict[str, StoredTable] = tables
        self.notes = notes

    def __getitem__(self, name: str) -> DataFrame:
        table = self._table(name)
        df = self.read_segments(name)
        return MergeRule(**table.merge).apply(df) if table.needs_merging else df

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.tables))

    def __len__(self) -> int:
        return len(self.tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's segment directories, for tools that read the files directly."""
        if self._table(name).needs_merging:
            raise ValueError(
                f"the files of {name!r} hold several rows per key; compact it first"
            )
        return [self.store.path(segment) for segment in self._table(name).segments]

    def row_count(self, name: str) -> int:
        """Return a table's row count, using write-time counts unless its segments need merging."""
        table = self._table(name)
        return (
            self[name].count() if table.needs_merging else sum(table.segments.values())
        )

    def artifact(self, name: str) -> str:
        """Return the path of an artifact registered with ``Draft.new_artifact``."""
        return self.store.path(self.notes["artifacts"][name])

    def read_segments(
        self, name: str, segments: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given segments (all by default) without merging them."""
        table = self._table(name)
        paths = [self.store.path(segment) for segment in segments or table.segments]
        schema = StructType.fromJson(table.schema)
        return FORMATS[table.file_format].read(self.store.spark, paths, schema)

    def register_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view for use in ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(f"`{prefix}{name}`")

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise KeyError(f"no table {name!r} is stored in {self.store.location}")
        return self.tables[name]


class Draft(Snapshot):
    """The uncommitted next version, visible only to its writer."""

    def __init__(self, store: "TableStore", version: int, tables: dict, notes: dict):
        super().__init__(store, version, dict(tables), dict(notes))
        fs = FileSystem(store.spark, store.location)
        self.home = fs.new_folder(store.location, f"v{version:08d}", digits=8)
        self._folder = self.home.path.removeprefix(store.path(""))

    def new_segments(self) -> list[str]:
        """Return the segments written by this version, excluding inherited ones."""
        segments = (
            segment for table in self.tables.values() for segment in table.segments
        )
        return [
            segment for segment in segments if segment.startswith(f"{self._folder}/")
        ]

    def write(self, name: str, df: DataFrame) -> None:
        """Replace a table's contents with ``df``."""
        replaced_segments = list(self.tables[name].segments) if name in self else []
        self.append(name, df, replacing=replaced_segments)

    def append(
        self,
        name: str,
        df: DataFrame,
        replacing: Sequence[str] = (),
        merge_rule: MergeRule | None = None,
    ) -> None:
        """Append ``df`` to a table as a new segment that supersedes those in ``replacing``.

        ``merge_rule`` is applied across segments on read. ``df`` must already satisfy it.
        """
        segment = f"{self._folder}/{name}"
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        self.store.file_format.writer(observed_df).save(self.store.path(segment))
        existing = self.tables[name].segments if name in self else {}
        retained = {
            path: count
            for path, count in existing.items()
            if count and path not in replacing
        }
        self._record(
            name, df.schema, retained | {segment: observation.get["rows"]}, merge_rule
        )

    def write_checked(
        self, name: str, df: DataFrame, columns: list[str], sort_by: Sequence[str] = ()
    ) -> None:
        """Write rows with a null ``reason`` to the table and the rest to its quarantine table.

        The table exposes only ``columns``; the quarantine keeps all columns. ``df`` is scanned once.
        """
        is_valid = F.col(REASON_COLUMN).isNull()
        observation = Observation()
        observed_df = df.observe(
            observation,
            F.count("*").alias("all"),
            F.count(REASON_COLUMN).alias("refused"),
        )
        table_dir = self.store.path(f"{self._folder}/{name}")
        valid_paths, rejected_paths = self.store.file_format.write_split(
            observed_df, is_valid, table_dir, sort_by
        )
        counts = observation.get
        for table_name, schema, paths, row_count in (
            (
                name,
                df.select(columns).schema,
                valid_paths,
                counts["all"] - counts["refused"],
            ),
            (
                get_quarantine_table_name(name),
                df.schema,
                rejected_paths,
                counts["refused"],
            ),
        ):
            segments = {
                path.removeprefix(self.store.path("")): row_count for path in paths
            }
            self._record(table_name, schema, segments)

    def new_artifact(self, name: str) -> str:
        """Register a non-table artifact, such as a fitted model, and return its versioned path."""
        self.notes["artifacts"] = self.notes.get("artifacts", {}) | {
            name: f"{self._folder}/{name}"
        }
        return self.artifact(name)

    def _record(
        self,
        name: str,
        schema: StructType,
        row_counts: dict[str, int],
        merge_rule: MergeRule | None = None,
    ) -> None:
        file_format = self.store.file_format.name
        rule_fields = merge_rule and asdict(merge_rule)
        self.tables[name] = StoredTable(
            file_format, schema.jsonValue(), row_counts, rule_fields
        )
        log.info(
            "%s: %s holds %d rows", self.store.location, name, sum(row_counts.values())
        )


class TableStore:
    """A versioned table store at ``location``, or in a new scratch directory if none is given.

    Each location supports one writer at a time. If another writer has committed since a write
    began, that write fails instead of overwriting the other commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        file_format: FileFormat = DENSE_PARQUET,
    ):
        self.spark = spark
        self.location = str(location or new_scratch_path(spark, "tables")).rstrip("/")
        self.file_format = file_format
        self._files = FileSystem(spark, self.location)

    def path(self, relative_path: str) -> str:
        return f"{self.location}/{relative_path}"

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version. Version 0 has no tables."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {})
        commit = json.loads(self._files.read_text(self._commit_path(version)))
        tables = {
            name: StoredTable(**table) for name, table in commit["tables"].items()
        }
        return Snapshot(self, version, tables, commit["notes"])

    @contextmanager
    def replace(self) -> Iterator[Draft]:
        """Yield an empty draft and commit it if the block exits without an error."""
        draft = Draft(self, self._newest_version() + 1, {}, {})
        yield draft
        self._commit(draft)

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Like ``replace``, but preserve the tables that the block does not write."""
        current = self.snapshot()
        draft = Draft(self, current.version + 1, current.tables, current.notes)
        yield draft
        if (draft.tables, draft.notes) != (current.tables, current.notes):
            self._commit(draft)

    def publish(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame | None]],
        only: Iterable[str] | None = None,
    ) -> Snapshot:
        """Replace all tables with the given ones, building and writing them concurrently.

        If ``only`` is set, write just those tables and preserve the others. If a builder returns
        ``None``, its table is omitted from the new version.
        """
        with self.replace() if only is None else self.update() as draft:

            def write_table(name: str) -> None:
                df = (
                    tables[name]
                    if isinstance(tables[name], DataFrame)
                    else tables[name]()
                )
                if df is None:
                    draft.tables.pop(name, None)
                else:
                    draft.write(name, df)

            run_concurrently(self.spark, tables if only is None else only, write_table)
        return Snapshot(self, draft.version, draft.tables, draft.notes)

    def superseded_folders(self) -> list[str]:
        """List table directories of older or aborted versions that the latest does not reference.

        Loads do not delete them, since a reader may still hold an older snapshot.
        """
        current = self.snapshot()
        referenced_paths = {
            *current.notes.get("artifacts", {}).values(),
            *(
                segment
                for table in current.tables.values()
                for segment in table.segments
            ),
        }
        referenced_paths |= {segment.rpartition("/")[0] for segment in referenced_paths}
        version_dirs = self._files.children(self.location) if current.version else []
        return [
            self.path(f"{version_dir}/{name}")
            for version_dir in version_dirs
            if (match := _VERSION_FOLDER_PATTERN.fullmatch(version_dir))
            and int(match[1]) <= current.version
            for name in self._files.children(self.path(version_dir))
            if f"{version_dir}/{name}" not in referenced_paths
        ]

    def _commit(self, draft: Draft) -> None:
        tables = {name: asdict(table) for name, table in draft.tables.items()}
        commit = json.dumps({"tables": tables, "notes": draft.notes})
        self._files.create_text(self._commit_path(draft.version), commit)
        manifest = {
            name: [f"{segment}/part-*" for segment in table.segments]
            for name, table in sorted(draft.tables.items())
            if not table.needs_merging
        }
        self._files.rewrite_text(
            self.path(MANIFEST_FILE), json.dumps(manifest, indent=2)
        )

    def _commit_path(self, version: int) -> str:
        return self.path(f"_commits/{version:08d}.json")

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids a full listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


class SegmentExpiry:
    """Deletes segments that a single long-running writer wrote and later superseded.

    Superseded segments are retained for ``keep_seconds`` for readers of older snapshots. Segments
    written by earlier runs are never deleted.
    """

    def __init__(self, keep_seconds: float):
        self._keep_seconds = keep_seconds
        self._current: dict[str, OwnFolder] = {}
        self._replaced: deque[tuple[float, OwnFolder, str]] = deque()

    def committed(self, draft: Draft) -> None:
        """Track the segments of a newly committed version and delete expired segments."""
        self._current |= dict.fromkeys(draft.new_segments(), draft.home)
        active_segments = {
            segment for table in draft.tables.values() for segment in table.segments
        }
        for segment in self._current.keys() - active_segments:
            expires_at = monotonic() + self._keep_seconds
            self._replaced.append(
                (expires_at, self._current.pop(segment), segment.partition("/")[2])
            )
        while self._replaced and self._replaced[0][0] <= monotonic():
            _, version_dir, name = self._replaced.popleft()
            version_dir.remove(name)
