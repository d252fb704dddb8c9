"""Convert a parsed JSON document to its declared schema, value by value.

A type mismatch affects only that value: it is stored as null, or dropped from its array. Integers
are stored in 64 bits, so one that overflows its declared type is preserved. Timestamps and dates
keep their original strings, and a sibling ``<field>_parsed`` holds the typed value, in UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopweave.functions.json_values import (
    as_integer,
    as_list,
    as_object,
    as_string,
    json_type,
)
from shopweave.functions.measures import to_utc_ntz
from shopweave.model.shapes import Shape

PARSED_COLUMN = "_parsed"

_TIMEZONE_SUFFIX_PATTERN = r":\d\d(?:\.\d+)? ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?)\z"
# JSON has no literal for these doubles, so writers quote them.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")


def to_storage_columns(document: Column, schema: Shape) -> list[Column]:
    """Convert a variant object to the typed storage columns for ``schema``."""
    columns = []
    for name, field_type in schema.fields.items():
        value = _to_storage_value(_get_field(document, name), field_type)
        columns.append(value.alias(name))
        if field_type == "time":
            utc_timestamp = F.when(
                value.rlike(_TIMEZONE_SUFFIX_PATTERN),
                to_utc_ntz(value.try_cast("timestamp_ltz")),
            )
            columns.append(
                utc_timestamp.otherwise(value.try_cast("timestamp_ntz")).alias(
                    name + PARSED_COLUMN
                )
            )
        elif field_type == "date":
            columns.append(value.try_cast("date").alias(name + PARSED_COLUMN))
    return columns


def is_stored_losslessly(document: Column, schema: Shape) -> Column:
    """Check whether ``to_storage_columns`` preserves every value of the variant, at any depth."""
    is_lossless = (
        F.size(
            F.array_except(F.map_keys(as_object(document)), F.lit(list(schema.fields)))
        )
        == 0
    )
    for name, field_type in schema.fields.items():
        value = _get_field(document, name)
        is_lossless &= (
            value.isNull()
            | F.is_variant_null(value)
            | _is_value_preserved(value, field_type)
        )
    return F.coalesce(is_lossless, F.lit(False))


def _get_field(document: Column, name: str) -> Column:
    return F.variant_get(document, f"$.{name}", "variant")


def _is_value_preserved(value: Column, field_type: str | Shape) -> Column:
    if not isinstance(field_type, Shape):
        return _to_storage_value(value, field_type).isNotNull()
    if field_type.listed:
        return F.forall(
            as_list(value), lambda entry: is_stored_losslessly(entry, field_type)
        )
    return is_stored_losslessly(value, field_type)


def _to_storage_value(value: Column, field_type: str | Shape) -> Column:
    match field_type:
        case Shape(listed=True):
            objects = F.filter(
                as_list(value), lambda entry: as_object(entry).isNotNull()
            )
            return F.transform(
                objects, lambda entry: F.struct(*to_storage_columns(entry, field_type))
            )
        case Shape():
            return F.when(
                as_object(value).isNotNull(),
                F.struct(*to_storage_columns(value, field_type)),
            )
        case "int" | "long":
            return as_integer(value)
        case "double":
            is_number = json_type(value).isin("BIGINT", "DECIMAL", "DOUBLE")
            is_number |= as_string(value).isin(*_NON_FINITE_LITERALS)
            return F.when(is_number, value.try_cast("double"))
        case "bool":
            return F.when(json_type(value) == "BOOLEAN", value.try_cast("boolean"))
    return as_string(value)
