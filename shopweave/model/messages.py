"""Messages: id repair, sends, templates and behaviors.

The mailer exports one wide row per message and exports it again when its state changes. A *send*
is the first exported row of a message. A *template* holds the attributes shared by all sends of
one campaign on one channel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.ids import repair_message_id
from shopweave.operators.joins import skew_join
from shopweave.operators.ordered import assign_keys_by_position
from shopweave.operators.ranking import keep_first
from shopweave.operators.sieve import keep_first_sieved

TEMPLATE_KEY = ["campaign_id", "message_type", "channel"]

# The behavior types that count as a campaign response and as message engagement.
RESPONSE_TYPES = ("opened", "clicked", "purchased")
ENGAGEMENT_TYPES = ("opened", "clicked")

_NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"


def repair_message_ids(messages: DataFrame) -> DataFrame:
    """Normalize misgrouped message ids so that both formats identify the same message."""
    return messages.withColumn("message_id", repair_message_id("message_id"))


def sends(messages: DataFrame, sieved: bool = False) -> DataFrame:
    """Deduplicate messages, keeping the first raw row of each. Later exports are ignored."""
    deduplicate = keep_first_sieved if sieved else keep_first
    return deduplicate(repair_message_ids(messages), ["message_id"])


def deduplicate_sends_with_counts(messages: DataFrame) -> DataFrame:
    """Return the first raw row of each message, with its raw row count as ``copies``."""
    value_columns = [name for name in messages.columns if name != "message_id"]
    first_value_exprs = (
        F.expr(f"min_by(`{name}`, line_no) AS `{name}`") for name in value_columns
    )
    return (
        repair_message_ids(messages)
        .groupBy("message_id")
        .agg(F.count("*").alias("copies"), *first_value_exprs)
    )


def build_message_templates(messages: DataFrame) -> DataFrame:
    """Build one row per campaign and channel, with an ``id`` and its first raw row's timestamps."""
    templates = messages.groupBy(*TEMPLATE_KEY).agg(
        F.min_by("created_at", "line_no").alias("created_at"),
        F.min_by("updated_at", "line_no").alias("updated_at"),
        F.min("line_no").alias("line_no"),
    )
    return assign_keys_by_position(templates, "id").drop("line_no")


def message_sent(sends: DataFrame, templates: DataFrame) -> DataFrame:
    """Build the send fact table, with per-send attributes and the template ``id``."""
    joined_df = skew_join(
        sends.drop("id"), templates.select("id", *TEMPLATE_KEY), TEMPLATE_KEY
    )
    return joined_df.select(
        "message_id", "id", "client_id", "email_provider", "platform", "sent_at"
    )


def get_behavior_types(messages: DataFrame) -> list[str]:
    """Return the behavior types in the wide schema, one for each ``is_<type>`` column."""
    return [
        name.removeprefix("is_") for name in messages.columns if name.startswith("is_")
    ]


def get_behavior_time_exprs(messages: DataFrame, behavior_type: str) -> tuple[str, str]:
    """Return SQL for a behavior's first and last timestamps. Most behaviors record only one."""

    def resolve_time_column(*candidates: str) -> str:
        return next(
            (name for name in candidates if name in messages.columns), _NULL_TIMESTAMP
        )

    return (
        resolve_time_column(f"{behavior_type}_first_time_at", f"{behavior_type}_at"),
        resolve_time_column(f"{behavior_type}_last_time_at"),
    )


def with_behaviors(
    messages: DataFrame,
    behavior_types: Sequence[str] | None = None,
    keep_silent: bool = False,
) -> DataFrame:
    """Unpivot to one row per true behavior flag, adding the behavior's type and timestamps.

    This takes one scan and no shuffle. With ``keep_silent``, rows with none of the selected
    behaviors are retained with a null type.
    """
    behavior_types = behavior_types or get_behavior_types(messages)
    stack_rows = [
        (
            f"is_{behavior_type}",
            f"'{behavior_type}'",
            *get_behavior_time_exprs(messages, behavior_type),
        )
        for behavior_type in behavior_types
    ]
    if keep_silent:
        no_behavior_sql = " AND ".join(
            f"(is_{behavior_type} IS NOT TRUE)" for behavior_type in behavior_types
        )
        stack_rows.append((no_behavior_sql, "NULL", _NULL_TIMESTAMP, _NULL_TIMESTAMP))
    stack_args = ", ".join(expr for row in stack_rows for expr in row)
    unpivot_sql = f"stack({len(stack_rows)}, {stack_args}) AS (_shown, type, happened_first_time, happened_last_time)"
    return messages.selectExpr("*", unpivot_sql).filter("_shown").drop("_shown")


def message_behaviors(sends: DataFrame) -> DataFrame:
    """Build one row per send and behavior, including behaviors whose timestamp is null."""
    return with_behaviors(sends).select(
        "message_id", "type", "happened_first_time", "happened_last_time"
    )
