"""The catalog and event facts. The shop exports no product table, so both derive from events.

A *product* is a product id in a category. A *card* is a product and brand combination, with a null
brand treated as a distinct value. The document and graph models call a card a product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import join_null_safe
from shopweave.operators.lineage import materialize_compressed
from shopweave.operators.ordered import (
    assign_keys_by_first_occurrence,
    add_row_numbers,
    assign_keys_by_position,
)
from shopweave.operators.ranking import keep_first
from shopweave.operators.sieve import keep_first_sieved

PRODUCT_KEY = ["product_id", "category_id"]
CARD_KEY = [*PRODUCT_KEY, "brand"]

# The event type is deliberately excluded from the deduplication key.
EVENT_KEY = ["event_time", "user_id", *CARD_KEY]
EVENT_DETAILS = ["event_time", "event_type", "user_session", "price"]


def listings(events: DataFrame) -> DataFrame:
    """Return the first line number and row count for each card and category code combination.

    This is the only scan of the events needed to build the catalog.
    """
    return events.groupBy(*CARD_KEY, "category_code").agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("mentions")
    )


def build_keyed_cards(listings: DataFrame) -> DataFrame:
    """Assign card keys by first occurrence, keeping the first category code even if it is null."""
    cards = assign_keys_by_first_occurrence(
        listings.drop("mentions"), CARD_KEY, "product_card_pk"
    )
    return cards.drop("line_no")


def get_most_frequent_codes(listings: DataFrame) -> DataFrame:
    """Return each product's most frequent category code (lowest on ties), or null if none."""
    code_counts = listings.groupBy(*PRODUCT_KEY, "category_code").agg(
        F.sum("mentions").alias("mentions")
    )
    order_by = [F.isnull("category_code"), F.desc("mentions"), "category_code"]
    return keep_first(code_counts, PRODUCT_KEY, order_by).drop("mentions")


def products(listings: DataFrame) -> DataFrame:
    """Build the product table, with surrogate keys ordered by product id and category id."""
    return add_row_numbers(get_most_frequent_codes(listings), PRODUCT_KEY, "product_pk")


def product_cards(cards: DataFrame, products: DataFrame) -> DataFrame:
    """Build the card table, with a foreign key to the product table."""
    product_keys = products.select("product_pk", *PRODUCT_KEY)
    return cards.join(product_keys, PRODUCT_KEY).select(
        "product_card_pk", "product_pk", "brand"
    )


def distinct_events(events: DataFrame, sieved: bool = False) -> DataFrame:
    """Deduplicate events, keeping the first raw row per user, card and event time."""
    deduplicate = keep_first_sieved if sieved else keep_first
    return deduplicate(events, EVENT_KEY)


def with_card_key(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Add ``product_card_pk`` with a null-safe join on product id, category id and brand."""
    return join_null_safe(events, cards.select("product_card_pk", *CARD_KEY), CARD_KEY)


def event_facts(events: DataFrame, first_id: int = 1) -> DataFrame:
    """Build the fact table from deduplicated events with card keys, with ids in source order."""
    # A range sort samples its input, so materialize to avoid deduplicating and joining twice.
    facts = events.select("line_no", "product_card_pk", "user_id", *EVENT_DETAILS)
    return assign_keys_by_position(
        materialize_compressed(facts), "event_id", first_id
    ).drop("line_no")
