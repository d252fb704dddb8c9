"""Parse and cast raw CSV feeds. Invalid lines get a rejection reason instead of failing the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.csv_fields import (
    can_continue_quoted_field,
    has_unclosed_quote,
    parse_field,
    split_fields,
)
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize, materialize_with_count
from shopweave.operators.ordered import running_max, running_sum
from shopweave.sources.schemas import Feed
from shopweave.sources.store import REASON_COLUMN
from shopweave.sources.text_files import merge_line_spans, read_numbered_lines


def parse_csv_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Split lines in the feed's column order into ``fields``; null if the field count is wrong."""
    parsed = lines.select(
        "line_no", "line_text", split_fields(F.col("line_text")).alias("fields")
    )
    return parsed.withColumn(
        "fields", F.when(F.size("fields") == len(feed.columns), F.col("fields"))
    )


def parse_csv_files(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Parse a CSV file, or a folder of them, into the same schema as ``parse_csv_lines``.

    Column positions come from each file's header, which may include extra columns. Raises
    ``ValueError`` if a header is missing a column needed for cleaning.
    """
    lines = _merge_multiline_records(read_numbered_lines(spark, [path]))
    # A carriage return is part of the line terminator only at the end of a record.
    lines = lines.withColumn("line_text", F.rtrim("line_text", F.lit("\r")))
    lines = lines.withColumn("given", split_fields(F.col("line_text")))
    headers = materialize(
        lines.filter("opens_file").select("file", F.col("given").alias("header"))
    )
    missing_cols = F.array_except(F.lit(feed.checked), "header")
    invalid_header = (
        headers.filter(F.size(missing_cols) > 0).select("file", missing_cols).first()
    )
    if invalid_header:
        raise ValueError(
            f"the header of {invalid_header[0]} lacks {', '.join(invalid_header[1])}"
        )

    def get_header_index(name: Column) -> Column:
        return F.array_position("header", name).cast("int") - 1

    layouts = headers.select(
        "file",
        F.transform(F.lit(list(feed.columns)), get_header_index).alias("places"),
        F.size("header").alias("width"),
    )
    ordered_fields = F.transform("places", lambda index: F.get("given", index))
    fields = F.when(F.size("given") == F.col("width"), ordered_fields)
    records = skew_join(lines.filter("NOT opens_file"), layouts, "file")
    return records.select("line_no", "line_text", fields.alias("fields"))


def cast_and_validate_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Cast each line's fields to the feed's column types and set ``reason`` on rejected lines.

    Rejected lines also keep their ``line_text``. The reason names the first invalid column.
    """
    fields = F.col("fields")
    raw_values = {name: fields[index] for index, name in enumerate(feed.columns)}
    typed = parsed.withColumns(
        {
            name: parse_field(raw_values[name], sql_type, feed.notation)
            for name, sql_type in feed.columns.items()
        }
    )
    field_errors = (
        _field_rejection_reason(feed, name, raw_values[name]) for name in feed.checked
    )
    reason = F.coalesce(F.when(fields.isNull(), "wrong field count"), *field_errors)
    return typed.withColumn(REASON_COLUMN, reason).select(
        "line_no",
        *feed.columns,
        REASON_COLUMN,
        F.when(F.col(REASON_COLUMN).isNotNull(), F.col("line_text")).alias("line_text"),
    )


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV file with a header using schema inference, for data exploration."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records whose quoted fields span any number of lines.

    Whether a line ends inside quotes depends on whether it starts inside them. Both cases are
    computed for each line containing a quote, and the actual state is propagated through the file.
    A quote that never closes, or closes in the middle of a field, is treated as malformed: its
    lines are not merged and are validated individually.
    """
    text = F.col("line_text")
    opens_quote = has_unclosed_quote(text)
    can_continue = can_continue_quoted_field(text)
    stays_open = F.when(
        can_continue, has_unclosed_quote(F.concat(F.lit('"'), text))
    ).otherwise(opens_quote)
    quote_lines = lines.filter(text.contains('"')).select(
        "file",
        "line_no",
        opens_quote.alias("opens"),
        stays_open.alias("stays_open"),
        (~can_continue).cast("int").alias("restarts"),
    )
    quote_lines, unclosed_count = materialize_with_count(quote_lines, F.col("opens"))
    if not unclosed_count:
        return lines

    # Each transition either sets the quote state unconditionally or toggles it.
    window_cols = (["file"], ["line_no"])
    transitions = quote_lines.filter("opens OR NOT stays_open")
    toggle_counts = running_sum(
        transitions, *window_cols, F.expr("int(opens <> stays_open)"), "flips"
    )
    state_reset = F.expr(
        "IF(opens = stays_open, struct(line_no, int(opens) + flips AS parity), NULL)"
    )
    states = running_max(
        toggle_counts, *window_cols, state_reset, "setting"
    ).withColumn("closed", F.expr("int((nvl(setting.parity, 0) + flips) % 2 = 0)"))
    spans = (
        running_sum(states, *window_cols, F.expr("restarts + closed"), "breaks")
        .groupBy("file", F.expr("breaks - closed"))
        .agg(F.expr("min(line_no) AS first"), F.expr("max(line_no * closed) AS last"))
    )
    return merge_line_spans(lines, spans.filter("last > first"))


def _field_rejection_reason(feed: Feed, name: str, text: Column) -> Column:
    missing_reason = f"missing {name}" if name in feed.required else None
    return F.when(
        F.isnull(name),
        F.when(text != "", f"unreadable {name}").otherwise(missing_reason),
    )
