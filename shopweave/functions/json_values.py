"""Strict JSON accessors without type coercion, built on Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopweave.functions.binding import bind


def parse_object(text: Column) -> Column:
    """Parse a string into a map of fields, or return null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a checksum, which is the second element only if there is no trailing content.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )

    def unwrap_object(values: Column) -> Column:
        return F.when(
            as_integer(F.get(values, 1)) == checksum, as_object(F.get(values, 0))
        )

    return bind(as_list(F.try_parse_json(wrapped)), unwrap_object)


def json_type(value: Column) -> Column:
    """Return the type: OBJECT, ARRAY, STRING, BOOLEAN, BIGINT, DECIMAL, DOUBLE or VOID (JSON null).

    BIGINT means an integer literal that fits in 64 bits. A missing value returns null.
    """
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def as_object(value: Column) -> Column:
    """Return a JSON object as a map with case-sensitive keys, or null for any other value."""
    return value.try_cast("map<string, variant>")


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast("array<variant>")


def as_integer(value: Column) -> Column:
    """Return an unquoted integer literal that fits in 64 bits, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_string(value: Column) -> Column:
    """Return the unescaped text of a JSON string, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
