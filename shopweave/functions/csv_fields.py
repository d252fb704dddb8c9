"""Strict CSV field parsing.

Spark's CSV reader binds columns by position, trims numbers, and cannot parse ``t``/``f`` as
booleans or ``12.0`` as an integer. The raw feeds need different handling in each case, so lines are
split into string fields here and each field is validated against its format before it is cast.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = f'"{_QUOTED_CONTENT}"'
_DATE = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_SECONDS = _DATE + r" \d\d:\d\d:\d\d"
_FRACTION = r"(?:\.\d{1,6})?"
_DECIMAL = r"-?\d+(?:\.\d+)?"


@dataclass(frozen=True)
class FieldFormat:
    """A feed's regex for each data type. The first capture group is the text to cast."""

    boolean: str = "((?i:true|false))"
    timestamp_ntz: str = f"({_TIMESTAMP_SECONDS}{_FRACTION})"
    date: str = f"({_DATE})"
    double: str = f"({_DECIMAL})"
    integer: str = r"(-?\d+)(?:\.0)?"

    def pattern(self, sql_type: str) -> str:
        return self.integer if sql_type.endswith("int") else getattr(self, sql_type)


LETTER_BOOLEAN_FORMAT = FieldFormat(boolean="([tf])")
UTC_SECONDS_FORMAT = FieldFormat(timestamp_ntz=f"({_TIMESTAMP_SECONDS}) UTC")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Backslashes are not escape characters."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside an unterminated quoted field.

    Only a leading quote starts a quoted field. Quotes elsewhere in an unquoted field are literal.
    """
    unclosed_pattern = rf'"{_QUOTED_CONTENT}\z'
    return line.rlike(
        rf"\A(?:(?:{_QUOTED}|(?!{unclosed_pattern})[^,]*+),)*+{unclosed_pattern}"
    )


def can_continue_quoted_field(line: Column) -> Column:
    """Check whether a line can continue a quoted field. Any closing quote must end the field."""
    return line.rlike(rf'\A{_QUOTED_CONTENT}(?:\z|"(?:,|\r?\z))')


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def parse_field(text: Column, sql_type: str, field_format: FieldFormat) -> Column:
    """Parse a field as ``sql_type``, returning null if it is empty or does not match the format."""
    if sql_type == "string":
        return F.nullif(text, F.lit(""))
    return _cast_if_matches(text, field_format.pattern(sql_type), sql_type)


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return F.nullif(F.regexp_extract(text, rf"\A{pattern}\z", 1), F.lit("")).try_cast(
        sql_type
    )


def infer_field_type(text: Column) -> Column:
    """Infer the narrowest type that the entire field can be parsed as."""
    timestamp_pattern = f"({_TIMESTAMP_SECONDS}{_FRACTION})(?: UTC)?"
    return (
        F.when(text == "", "empty")
        .when(_cast_if_matches(text, r"(-?\d+)", "bigint").isNotNull(), "integer")
        .when(text.rlike(rf"\A{_DECIMAL}\z"), "decimal")
        .when(text.rlike(r"\A(?i:t|f|true|false)\z"), "boolean")
        .when(_cast_if_matches(text, f"({_DATE})", "date").isNotNull(), "date")
        .when(
            _cast_if_matches(text, timestamp_pattern, "timestamp_ntz").isNotNull(),
            "timestamp",
        )
        .otherwise("text")
    )
