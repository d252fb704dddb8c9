"""Spark jobs that check integrity constraints and report violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.ids import extract_user_id
from shopweave.model.constraints import Check, ForeignKey, Table
from shopweave.model.products import PRODUCT_KEY
from shopweave.operators.joins import skew_join
from shopweave.operators.stacking import union_all
from shopweave.quality.profiling import count_matching_rows


def audit_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys in raw data, with their first and last line numbers and row counts.

    Nulls compare as equal. Drop keys containing a null to match SQL UNIQUE constraint semantics.
    """
    key_counts = df.groupBy(*keys).agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count("*").alias("copies"),
    )
    return key_counts.filter("copies > 1")


def audit_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and null count for each required column in a single pass."""
    null_counts = (F.count_if(F.isnull(name)).alias(name) for name in columns)
    counts = df.agg(F.count("*").alias("checked_rows"), *null_counts)
    counts_by_column = counts.unpivot(
        "checked_rows", list(columns), "column_name", "null_rows"
    )
    return counts_by_column.select("column_name", "checked_rows", "null_rows")


def find_missing_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per null in a required column, with the row's key as JSON in ``row_key``."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    invalid_rows = df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    return invalid_rows.select(
        F.explode(null_columns).alias("column_name"), _row_key(keys)
    )


def audit_values(df: DataFrame, rules: Mapping[str, Check]) -> DataFrame:
    """Return one row per rule violation, with the rule name, line number and invalid value."""
    rule_results = (
        F.struct(
            F.lit(rule).alias("rule"),
            "line_no",
            F.when(check.broken(), F.col(check.column)).alias("bad_value"),
        )
        for rule, check in rules.items()
    )
    return df.select(F.inline(F.array(*rule_results))).filter("bad_value IS NOT NULL")


def audit_rules(
    df: DataFrame,
    unique_keys: Sequence[Sequence[str]],
    required_columns: Sequence[str],
    checks: Sequence[Check] = (),
    nulls_distinct: bool = False,
) -> DataFrame:
    """Count the ``violations`` of each ``rule`` in a dataset, reporting 0 for rules that pass.

    For a unique key, each duplicate after the first row counts as a violation. With
    ``nulls_distinct``, keys containing a null are never duplicates, as in SQL.
    """
    violation_conditions = {
        f"required {name}": F.isnull(name) for name in required_columns
    }
    violation_conditions |= {
        f"{check.kind} {check.column}": check.broken() for check in checks
    }
    counts = [count_matching_rows(df, violation_conditions).toDF("rule", "violations")]
    for key in unique_keys:
        candidates = df.dropna(subset=list(key)) if nulls_distinct else df
        key_counts = candidates.groupBy(*key).count()
        rule = F.lit(f"unique {', '.join(key)}").alias("rule")
        counts.append(
            key_counts.select(rule, F.expr("nvl(sum(count - 1), 0) AS violations"))
        )
    return union_all(counts)


def audit_foreign_keys(
    frames: Mapping[str, DataFrame], tables: Mapping[str, Table]
) -> DataFrame:
    """Count the child rows, orphan rows and unreferenced parent rows for each foreign key.

    Both sides are aggregated by key instead of joined, so a parent with many children does not
    cause skew.
    """
    results = []
    for name, table in tables.items():
        for key in table.foreign_keys:
            children = frames[name].selectExpr(
                *key.columns, "1 AS children", "0 AS parents"
            )
            parents = frames[key.parent].selectExpr(*key.columns.values(), "0", "1")
            counts = (
                children.union(parents).groupBy(*key.columns).sum("children", "parents")
            )
            zero_count_row = children.sparkSession.range(1, numPartitions=1).selectExpr(
                "id", "id"
            )
            results.append(
                counts.drop(*key.columns)
                .toDF("children", "parents")
                .union(
                    zero_count_row
                )  # Report the foreign key even if both tables are empty.
                .select(*_foreign_key_label_columns(name, key), "*")
            )
    return (
        union_all(results)
        .groupBy("child_table", "child_column", "parent_table")
        .agg(
            F.expr("sum(children) AS child_rows"),
            F.expr("sum(IF(parents = 0, children, 0)) AS orphan_rows"),
            F.expr("sum(IF(children = 0, parents, 0)) AS childless_parents"),
        )
    )


def find_orphan_rows(
    frames: Mapping[str, DataFrame], tables: Mapping[str, Table]
) -> DataFrame:
    """Return one row per foreign key violation, with the child's key as JSON in ``row_key``."""
    results = []
    for name, table in tables.items():
        for key in table.foreign_keys:
            parents = frames[key.parent].select(*key.as_child_columns())
            orphans = skew_join(frames[name], parents, list(key.columns), "left_anti")
            results.append(
                orphans.select(
                    *_foreign_key_label_columns(name, key), _row_key(table.primary_key)
                )
            )
    return union_all(results)


def find_client_owner_conflicts(
    messages: DataFrame, first_purchases: DataFrame
) -> DataFrame:
    """Return clients with conflicting owners.

    The relational model derives the owner from the digits of the client id, while the graph model
    uses the user id in the client's first row. A client is reported if the two differ, or if its
    rows reference multiple users.
    """
    client_users = union_all(
        [
            messages.selectExpr("client_id", "user_id", "line_no AS message_line"),
            first_purchases.selectExpr(
                "client_id", "user_id", "line_no AS purchase_line"
            ),
        ]
    )
    first_occurrences = client_users.groupBy("client_id", "user_id").agg(
        F.min("message_line").alias("message_line"),
        F.min("purchase_line").alias("purchase_line"),
    )
    owner = F.coalesce(
        F.min_by("user_id", "message_line"), F.min_by("user_id", "purchase_line")
    )
    clients = first_occurrences.groupBy("client_id").agg(
        owner.alias("owner_user_id"),
        extract_user_id().alias("digit_user_id"),
        F.count("*").alias("claimed_users"),
    )
    return clients.filter("NOT digit_user_id <=> owner_user_id OR claimed_users > 1")


def find_product_code_conflicts(
    product_documents: DataFrame, most_frequent_codes: DataFrame
) -> DataFrame:
    """Return product documents whose category code differs from the relational model's."""
    documents = product_documents.withColumnRenamed("category_code", "document_code")
    products = most_frequent_codes.select(
        *PRODUCT_KEY, F.col("category_code").alias("relational_code")
    )
    return (
        documents.join(products, PRODUCT_KEY)
        .filter("NOT document_code <=> relational_code")
        .select("product_pk", *PRODUCT_KEY, "brand", "document_code", "relational_code")
    )


def _foreign_key_label_columns(child_table: str, key: ForeignKey) -> list[Column]:
    labels = {
        "child_table": child_table,
        "child_column": next(iter(key.columns)),
        "parent_table": key.parent,
    }
    return [F.lit(value).alias(name) for name, value in labels.items()]


def _row_key(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns)).alias("row_key")
