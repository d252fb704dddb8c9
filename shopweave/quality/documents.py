"""Validation of unparsed JSON documents, given as (line_no, collection_name, doc_text) rows."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.json_values import (
    as_integer,
    as_list,
    as_object,
    json_type,
    parse_object,
)
from shopweave.model.shapes import COLLECTION_SCHEMAS, Shape

# Accepted JSON types for each declared field type.
_ACCEPTED_TYPES = {
    "int": ["BIGINT"],
    "long": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "bool": ["BOOLEAN"],
    "string": ["STRING"],
    "time": ["STRING"],
    "date": ["STRING"],
    "object": ["OBJECT"],
    "list": ["ARRAY"],
}


def audit_documents(
    documents: DataFrame, schemas: Mapping[str, Shape] = COLLECTION_SCHEMAS
) -> DataFrame:
    """Return one row per collection schema violation, with its ``path`` and ``problem``.

    ``problem`` is 'malformed', 'missing', 'extra' or 'type'. Each document is parsed once and
    exploded into one row per object, and the same expression validates every object. No shuffle is
    needed. The contents of undeclared fields and values of the wrong type are not validated.
    """
    id_columns = ["line_no", "collection_name"]
    null = F.lit(None)
    objects_by_collection = (
        F.when(
            F.col("collection_name") == name,
            _collect_objects(name, schema, null, F.col("root")),
        )
        for name, schema in schemas.items()
    )
    unknown_collection = F.array(_build_object_struct(null, null, null))
    return (
        documents.withColumn("root", parse_object(F.col("doc_text")))
        .select(
            *id_columns,
            F.inline(F.coalesce(*objects_by_collection, unknown_collection)),
        )
        .select(*id_columns, F.inline(_validate_fields(_flatten_schemas(schemas))))
        .filter("problem IS NOT NULL")
    )


def audit_nested_unique(
    documents: DataFrame, owner_field: str, array_field: str, keys: Sequence[str]
) -> DataFrame:
    """Return integer keys in a nested array that appear under multiple ``owner_field`` values.

    Documents and entries with a non-integer owner or key are skipped; other schema violations are
    ignored. Duplicates under the same owner are allowed.
    """
    root = F.col("root")
    entries = documents.withColumn("root", parse_object(F.col("doc_text"))).select(
        as_integer(root[owner_field]).alias(owner_field),
        F.explode(F.transform(as_list(root[array_field]), as_object)).alias("entry"),
    )
    owner_keys = entries.select(
        owner_field, *(as_integer(F.col("entry")[key]).alias(key) for key in keys)
    )
    owner_counts = (
        owner_keys.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count_distinct(owner_field).alias("owners"),
            F.min(owner_field).alias(f"lowest_{owner_field}"),
            F.max(owner_field).alias(f"highest_{owner_field}"),
        )
    )
    return owner_counts.filter("owners > 1")


def _build_object_struct(schema_name: Column, path: Column, fields: Column) -> Column:
    """Build the struct for an object to validate. ``fields`` is null for a non-object value."""
    return F.struct(
        schema_name.alias("shape"), path.alias("path"), fields.alias("fields")
    )


def _collect_objects(name: str, schema: Shape, path: Column, fields: Column) -> Column:
    """Return an array of the object followed by all nested objects declared in its schema."""
    nested_objects = (
        _collect_field_objects(
            f"{name}.{field}",
            nested_schema,
            F.concat_ws(".", path, F.lit(field)),
            fields[field],
        )
        for field, nested_schema in schema.nested.items()
    )
    return F.flatten(
        F.array_compact(
            F.array(
                F.array(_build_object_struct(F.lit(name), path, fields)),
                *nested_objects,
            )
        )
    )


def _collect_field_objects(
    name: str, schema: Shape, path: Column, value: Column
) -> Column:
    """Return the objects in a subdocument or array, or null if it is missing or the wrong type."""
    if not schema.listed:
        return F.when(
            as_object(value).isNotNull(),
            _collect_objects(name, schema, path, as_object(value)),
        )

    def collect_element_objects(element: Column, index: Column) -> Column:
        return _collect_objects(
            name,
            schema,
            F.concat(path, F.lit("["), index, F.lit("]")),
            as_object(element),
        )

    return F.flatten(F.transform(as_list(value), collect_element_objects))


def _validate_fields(schemas: Mapping[str, Shape]) -> Column:
    """Return a (path, problem) struct per field of an object row. ``problem`` is null if valid."""
    path, fields = F.col("path"), F.col("fields")
    field_types = _map_literal(
        {name: schema.kinds for name, schema in schemas.items()}, "map<string, string>"
    )
    required_fields = _map_literal(
        {name: schema.required for name, schema in schemas.items()}, "array<string>"
    )

    def build_result(name: Column, problem: Column) -> Column:
        return F.struct(
            F.concat_ws(".", path, name).alias("path"), problem.alias("problem")
        )

    def validate_field(field: Column) -> Column:
        expected_type = field_types[F.col("shape")][field["key"]]
        problem = F.when(expected_type.isNull(), "extra").when(
            ~_matches_type(field["value"], expected_type), "type"
        )
        return build_result(field["key"], problem)

    missing_fields = F.array_except(required_fields[F.col("shape")], F.map_keys(fields))
    missing_errors = F.transform(
        missing_fields, lambda name: build_result(name, F.lit("missing"))
    )
    non_object_error = "struct(nvl(path, '$') AS path, IF(path IS NULL, 'malformed', 'type') AS problem)"
    return F.coalesce(
        F.concat(missing_errors, F.transform(F.map_entries(fields), validate_field)),
        F.array(F.expr(non_object_error)),
    )


def _matches_type(value: Column, expected_type: Column) -> Column:
    is_accepted = F.array_contains(
        _map_literal(_ACCEPTED_TYPES, "array<string>")[expected_type], json_type(value)
    )
    return is_accepted & ((expected_type != "int") | value.try_cast("int").isNotNull())


def _flatten_schemas(schemas: Mapping[str, Shape]) -> dict[str, Shape]:
    """The shapes and all shapes within them, under names such as ``users.devices``."""
    flattened = dict(schemas)
    for name, schema in schemas.items():
        flattened |= _flatten_schemas(
            {
                f"{name}.{field}": nested_schema
                for field, nested_schema in schema.nested.items()
            }
        )
    return flattened


def _map_literal(values: Mapping[str, object], value_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"map<string, {value_type}>")
