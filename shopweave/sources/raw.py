"""Access to the raw datasets in a job's input folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.concurrency import computed_once
from shopweave.operators.lineage import materialize_split
from shopweave.sources import csv_feeds, schemas
from shopweave.sources.files import FileSystem
from shopweave.sources.formats import PARQUET
from shopweave.sources.schemas import Feed
from shopweave.sources.store import REASON_COLUMN

log = logging.getLogger(__name__)

_MAX_STOP_WORDS = 100_000


class RawInputs:
    """The raw exports in a folder, each loaded lazily with its declared schema.

    A feed is read from ``raw_<feed>.parquet`` if it exists and from its CSV file otherwise; set
    ``from_csv`` to always read the CSV. Keyword arguments named after feeds supply DataFrames that
    override the files. Lines rejected during CSV parsing are stored in ``refused``, keyed by feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        from_csv: bool = False,
        **overrides: DataFrame,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.refused: dict[str, DataFrame] = {}
        self._from_csv = from_csv
        self._given = overrides
        self._files = FileSystem(spark, self.folder)

    @computed_once
    def messages(self) -> DataFrame:
        return self._feed(schemas.MESSAGES)

    @computed_once
    def campaigns(self) -> DataFrame:
        return self._feed(schemas.CAMPAIGNS)

    @computed_once
    def events(self) -> DataFrame:
        return self._feed(schemas.EVENTS)

    @computed_once
    def first_purchases(self) -> DataFrame:
        return self._feed(schemas.FIRST_PURCHASES)

    @computed_once
    def friends(self) -> DataFrame:
        return self._feed(schemas.FRIENDS)

    @computed_once
    def csv_lines(self) -> DataFrame:
        return self._table("csv_lines.parquet", schemas.CSV_LINES_SCHEMA)

    @computed_once
    def json_docs(self) -> DataFrame:
        return self._table("json_docs.parquet", schemas.JSON_DOCS_SCHEMA)

    @computed_once
    def search_queries(self) -> DataFrame:
        return self._table("search_queries.parquet", schemas.SEARCH_QUERIES_SCHEMA)

    @computed_once
    def search_expressions(self) -> DataFrame:
        return self._table("search_expressions.parquet", schemas.SEARCH_QUERIES_SCHEMA)

    @computed_once
    def stop_words(self) -> list[str]:
        """The shop's custom stop words. They become a literal, so an oversized list is an error."""
        df = self._table("stop_words.parquet", schemas.STOP_WORDS_SCHEMA)
        words = [row.word for row in df.select("word").take(_MAX_STOP_WORDS + 1)]
        if len(words) > _MAX_STOP_WORDS:
            raise ValueError(f"{self.folder} lists over {_MAX_STOP_WORDS} stop words")
        return words

    @computed_once
    def trial_audiences(self) -> DataFrame:
        return self._table("trial_audiences.parquet", schemas.TRIAL_AUDIENCES_SCHEMA)

    @computed_once
    def trial_orders(self) -> DataFrame:
        return self._table("trial_orders.parquet", schemas.TRIAL_ORDERS_SCHEMA)

    def holds(self, name: str) -> bool:
        return self._files.exists(f"{self.folder}/{name}")

    def csv_fields(self, feed: Feed) -> DataFrame:
        """Return a feed's untyped fields from its CSV file, falling back to ``csv_lines``."""
        if self.holds(feed.csv_file):
            return csv_feeds.parse_csv_files(
                self.spark, f"{self.folder}/{feed.csv_file}", feed
            )
        return csv_feeds.parse_csv_lines(
            self.csv_lines.filter(F.col("feed") == feed.name), feed
        )

    def _feed(self, feed: Feed) -> DataFrame:
        if feed.name in self._given:
            return self._given[feed.name]
        if not self._from_csv and self.holds(feed.table_file):
            return self._table(feed.table_file, feed.schema)
        if not self.holds(feed.csv_file):
            raise FileNotFoundError(f"{self.folder} holds no {feed.csv_file}")
        rows = csv_feeds.cast_and_validate_rows(self.csv_fields(feed), feed)
        accepted, rejected = materialize_split(rows, F.isnull(REASON_COLUMN))
        self.refused[feed.name] = rejected.select("line_no", REASON_COLUMN, "line_text")
        if count := rejected.count():
            log.warning(
                "%d lines of %s were refused and are left out", count, feed.csv_file
            )
        return accepted.select("line_no", *feed.columns)

    def _table(self, name: str, schema: str) -> DataFrame:
        return PARQUET.read(self.spark, [f"{self.folder}/{name}"], schema)
