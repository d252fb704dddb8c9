"""Raw data profiling to validate the assumptions behind the data models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.functions.csv_fields import infer_field_type
from shopweave.model.messages import get_behavior_types
from shopweave.operators.stacking import union_with_label
from shopweave.sources.schemas import FEEDS

# These look like client-level attributes, but can vary between sends to the same client.
SEND_ATTRIBUTES = ("email_provider", "stream", "platform")


def value_counts(df: DataFrame, checks: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Return value frequencies, including nulls, as (check_name, label, total) in a single pass.

    ``checks`` maps each check name to a (column, filter condition) pair.
    """
    stack_args = ", ".join(
        f"'{name}', {column}, {condition}"
        for name, (column, condition) in checks.items()
    )
    values = df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, label, counts)"
    )
    return (
        values.filter("counts")
        .groupBy("check_name", "label")
        .agg(F.count("*").alias("total"))
    )


def count_matching_rows(df: DataFrame, checks: Mapping[str, Column | str]) -> DataFrame:
    """Count the rows matching each named condition in a single pass, as (check_name, total)."""
    conditions = {
        name: F.expr(check) if isinstance(check, str) else check
        for name, check in checks.items()
    }
    totals = df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return totals.unpivot([], list(checks), "check_name", "total")


def behavior_count(messages: DataFrame) -> Column:
    """Count the behaviour flags that are true on a raw message row."""
    return F.expr(
        " + ".join(
            f"IF(is_{behavior}, 1, 0)" for behavior in get_behavior_types(messages)
        )
    )


def find_multi_behavior_messages(messages: DataFrame) -> DataFrame:
    """Return raw messages with multiple behaviours. These require a separate behaviour table."""
    behavior_labels = (
        F.expr(f"IF(is_{behavior}, '{behavior}', NULL)")
        for behavior in sorted(get_behavior_types(messages))
    )
    return messages.select(
        "line_no",
        "message_id",
        behavior_count(messages).alias("behavior_count"),
        F.concat_ws(",", *behavior_labels).alias("behaviors"),
    ).filter("behavior_count > 1")


def find_inconsistent_attributes(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return (key, attribute) pairs with multiple distinct non-null values, and their range."""
    values = (
        df.unpivot(key, list(columns), "attribute", "value")
        .dropna(subset="value")
        .distinct()
    )
    ranges = values.groupBy(key, "attribute").agg(
        F.count("*").alias("distinct_values"),
        F.min("value").alias("lowest_value"),
        F.max("value").alias("highest_value"),
    )
    return ranges.filter("distinct_values > 1")


def profile_raw_data(campaigns: DataFrame, messages: DataFrame) -> DataFrame:
    """Check all campaign and message modelling assumptions, as (check_name, label, total) rows."""
    # Check name -> (column to count by value, campaign filter).
    frequency_checks = {
        "channel": ("channel", "channel IS NOT NULL"),
        "campaign_type": ("campaign_type", "true"),
        "channel_with_topic": ("channel", "topic IS NOT NULL AND channel IS NOT NULL"),
        "campaign_type_with_topic": ("campaign_type", "topic IS NOT NULL"),
        "channel_with_subject": ("channel", "subject_length IS NOT NULL"),
    }
    unexpected_field_checks = {
        "finished_at_not_bulk": "finished_at IS NOT NULL AND campaign_type <> 'bulk'",
        "total_count_not_bulk": "total_count IS NOT NULL AND campaign_type <> 'bulk'",
        "is_test_transactional": "is_test IS NOT NULL AND campaign_type = 'transactional'",
        "position_not_trigger": "position IS NOT NULL AND campaign_type <> 'trigger'",
        "subject_length_multichannel": "subject_length IS NOT NULL AND channel = 'multichannel'",
    }
    totals = count_matching_rows(campaigns, unexpected_field_checks).union(
        _profile_messages(messages)
    )
    frequencies = value_counts(campaigns, frequency_checks)
    return frequencies.unionByName(totals.withColumn("label", F.lit("all")))


def _profile_messages(messages: DataFrame) -> DataFrame:
    """Run the row-level and client-level checks in a single scan, returning (check_name, total)."""
    row_checks = {
        "category_filled": F.isnotnull("category"),
        "multi_behavior": behavior_count(messages) > 1,
    }
    client_checks = {
        f"mixed_{name}": F.min(name) != F.max(name) for name in SEND_ATTRIBUTES
    }
    client_stats = (
        messages.groupBy("client_id", *SEND_ATTRIBUTES)
        .agg(*(F.count_if(check).alias(name) for name, check in row_checks.items()))
        .groupBy("client_id")
        .agg(
            *(F.sum(name).alias(name) for name in row_checks),
            *(
                check.cast("bigint").alias(name)
                for name, check in client_checks.items()
            ),
        )
    )
    names = [*row_checks, *client_checks]
    totals = client_stats.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names)
    )
    return totals.unpivot([], names, "check_name", "total")


def infer_column_types(fields_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count each CSV column's values by data type and flag the ``inferred`` type.

    The inferred type is the most frequent one other than 'empty'. Header lines and lines with the
    wrong number of fields are skipped.
    """

    def explode_fields(feed: str) -> DataFrame:
        column_names = F.lit(list(FEEDS[feed].columns))
        fields = F.when(F.col("fields") != column_names, F.col("fields"))
        exploded = fields_by_feed[feed].select(
            F.posexplode_outer(fields).alias("place", "text")
        )
        return exploded.filter("place IS NOT NULL").select(
            column_names[F.col("place")].alias("column_name"), "text"
        )

    totals = (
        union_with_label(
            {feed: explode_fields(feed) for feed in fields_by_feed}, "feed"
        )
        .groupBy("feed", "column_name", infer_field_type(F.col("text")).alias("kind"))
        .agg(F.count("*").alias("total"))
    )
    is_empty = F.col("kind") == "empty"
    frequency_window = Window.partitionBy("feed", "column_name").orderBy(
        is_empty, F.desc("total"), "kind"
    )
    return totals.withColumn(
        "inferred", (F.row_number().over(frequency_window) == 1) & ~is_empty
    )
