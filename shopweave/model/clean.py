"""The cleaned data from which the relational, document and graph models are all projected."""

from pyspark.sql import DataFrame, SparkSession

from shopweave.concurrency import computed_once
from shopweave.model import campaigns, messages, people, products
from shopweave.operators.lineage import materialize, materialize_compressed
from shopweave.sources.raw import RawInputs


class CleanData:
    """Cleaned DataFrames, built lazily so that a job reads only the inputs it needs.

    With ``shared``, expensive intermediate results are materialized to scratch space on first use.
    Enable it for jobs that write many tables, so that messages and events are deduplicated once.
    If such a job writes no relational event table, disable ``event_ids`` to avoid a sort.
    """

    # About 9 MB of JSON, which keeps a user document within document store size limits.
    devices_per_document = 100_000

    def __init__(self, raw: RawInputs, shared: bool = False, event_ids: bool = True):
        self.raw = raw
        self._shared = shared
        self._event_ids = event_ids

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        shared: bool = False,
        event_ids: bool = True,
    ) -> "CleanData":
        return cls(RawInputs(spark, folder), shared, event_ids)

    @computed_once
    def sends(self) -> DataFrame:
        raw_messages = self.raw.messages.drop("id", "category", "stream", "date")
        return messages.sends(raw_messages, sieved=self._shared)

    @computed_once
    def templates(self) -> DataFrame:
        return messages.build_message_templates(self.raw.messages)

    @computed_once
    def campaigns(self) -> DataFrame:
        """Valid campaigns with their surrogate keys and all detail columns."""
        return campaigns.build_keyed_campaigns(self.raw.campaigns)

    @computed_once
    def campaign_sends(self) -> DataFrame:
        return campaigns.join_valid_campaigns(self.sends, self.raw.campaigns)

    @computed_once
    def listings(self) -> DataFrame:
        return self._keep(products.listings(self.raw.events))

    @computed_once
    def cards(self) -> DataFrame:
        return products.build_keyed_cards(self.listings)

    @computed_once
    def products(self) -> DataFrame:
        return products.products(self.listings)

    @computed_once
    def distinct_events(self) -> DataFrame:
        """Deduplicated events, for jobs that need no surrogate key."""
        return products.distinct_events(self.raw.events, sieved=self._shared)

    @computed_once
    def purchases(self) -> DataFrame:
        """Deduplicated purchase events, materialized for jobs that read them twice."""
        return materialize(self.distinct_events.filter("event_type = 'purchase'"))

    @computed_once
    def card_events(self) -> DataFrame:
        """Deduplicated events with ``product_card_pk``, for jobs that need no ``event_id``."""
        return products.with_card_key(self.distinct_events, self.cards)

    @computed_once
    def event_facts(self) -> DataFrame:
        return products.event_facts(self.card_events)

    @property
    def events(self) -> DataFrame:
        """Whichever of ``card_events`` and ``event_facts`` is cheaper for this job."""
        return (
            self.event_facts if self._shared and self._event_ids else self.card_events
        )

    @computed_once
    def clients(self) -> DataFrame:
        return self._keep(people.clients(self.raw.messages, self.raw.first_purchases))

    @computed_once
    def surplus_clients(self) -> DataFrame | None:
        """Clients beyond the device limit of their user's document, or None if there are none."""
        return people.get_overflow_clients(self.clients, self.devices_per_document)

    @computed_once
    def users(self) -> DataFrame:
        raw = self.raw
        return self._keep(
            people.users(raw.messages, raw.events, raw.first_purchases, raw.friends)
        )

    @computed_once
    def friends(self) -> DataFrame:
        return self._keep(people.canonical_friends(self.raw.friends))

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize_compressed(df) if self._shared else df
