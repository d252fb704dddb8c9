"""Load CSV datasets into typed tables and enforce their declared constraints.

An invalid row is quarantined with the first rejection reason that applies, in this order: corrupt
record, null required value, failed check, duplicate key, foreign key violation. Parent tables load
before their children, so rejections cascade to child rows.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.concurrency import run_concurrently
from shopweave.functions.ids import pack_id
from shopweave.loading.export import find_datasets
from shopweave.model.constraints import Table, get_parent_tables
from shopweave.model.relational import TABLES
from shopweave.operators.joins import join_null_safe, skew_join
from shopweave.operators.lineage import materialize_with_count, materialize_compressed
from shopweave.operators.sieve import find_duplicate_hashes
from shopweave.operators.stacking import count_rows_per_frame, union_all
from shopweave.sources.formats import CSV
from shopweave.sources.schemas import to_ddl
from shopweave.sources.store import (
    REASON_COLUMN,
    Draft,
    Snapshot,
    TableStore,
    get_quarantine_table_name,
)

CORRUPT_RECORD_COLUMN = "unreadable_text"


def load_relational(
    spark: SparkSession, export_folder: str, location: str | None = None
) -> Snapshot:
    """Replace the stored relational model with the valid rows of a CSV export."""
    datasets = find_datasets(spark, export_folder)
    if missing := [name for name in TABLES if name not in datasets]:
        raise FileNotFoundError(f"{export_folder} lacks {', '.join(missing)}")
    source_dfs = {
        name: read_csv(spark, datasets[name], table.columns)
        for name, table in TABLES.items()
    }
    store = TableStore(spark, location)
    with store.replace() as draft:
        load_tables(draft, TABLES, source_dfs)
    return store.snapshot()


def read_csv(
    spark: SparkSession, paths: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Read exported CSV files with a schema, keeping malformed text in the corrupt record column.

    Reading fails if a file's header does not match the schema.
    """
    reader = CSV.reader(spark).options(
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, enforceSchema=False
    )
    return reader.schema(to_ddl({**columns, CORRUPT_RECORD_COLUMN: "string"})).load(
        list(paths)
    )


def load_tables(
    draft: Draft, tables: Mapping[str, Table], source_dfs: Mapping[str, DataFrame]
) -> None:
    """Write each table and its quarantine table from the DataFrames returned by ``read_csv``.

    After a table is written, its keys are compared with the foreign keys that reference it. Child
    rows are then joined only against the missing keys, and the join is skipped if there are none.
    """
    spark = draft.store.spark
    validated_dfs = run_concurrently(
        spark,
        tables,
        lambda name: _validate_table_constraints(source_dfs[name], tables[name]),
    )
    references_by_parent = {name: defaultdict(list) for name in tables}
    for name, table in tables.items():
        for fk in table.foreign_keys:
            key_exprs = _normalize_key_columns(tables[fk.parent], fk.columns)
            keys_df = source_dfs[name].withColumns(key_exprs).select(*key_exprs)
            references_by_parent[fk.parent][tuple(fk.columns.values())].append(keys_df)
    missing_keys: dict[tuple[str, ...], tuple[DataFrame, int]] = {}

    def write_table(name: str) -> None:
        df = validated_dfs[name]
        for fk in tables[name].foreign_keys:
            keys_df, missing_count = missing_keys[fk.parent, *fk.columns.values()]
            if missing_count:
                key_exprs = _normalize_key_columns(tables[fk.parent], fk.columns)
                joined_df = join_null_safe(
                    df.withColumns(key_exprs), keys_df, list(key_exprs), "left"
                )
                flagged_df = _mark_rejected(
                    joined_df, F.col("_absent"), f"no parent in {fk.parent}"
                )
                df = flagged_df.drop("_absent", *key_exprs)
        draft.write_checked(
            name, df, list(tables[name].columns), tables[name].sorted_by
        )
        for columns, child_key_dfs in references_by_parent[name].items():
            key_exprs = _normalize_key_columns(
                tables[name], {column: column for column in columns}
            )
            parent_keys_df = draft[name].withColumns(key_exprs).select(*key_exprs)
            missing_keys[name, *columns] = materialize_with_count(
                _find_missing_keys(union_all(child_key_dfs), parent_keys_df)
            )

    run_concurrently(spark, tables, write_table, after=get_parent_tables(tables))


def build_load_report(snapshot: Snapshot, table_names: Sequence[str]) -> DataFrame:
    """Return each table's input, loaded and rejected row counts, based on the stored files."""
    row_counts = count_rows_per_frame(
        {f"{name}/loaded": snapshot[name] for name in table_names}
        | {
            f"{name}/rejected": snapshot[get_quarantine_table_name(name)]
            for name in table_names
        },
        "part",
    )
    return row_counts.groupBy(
        F.substring_index("part", "/", 1).alias("table_name")
    ).agg(
        F.expr("sum(row_count) AS offered"),
        F.expr("sum(row_count) FILTER (WHERE part LIKE '%/loaded') AS loaded"),
        F.expr("sum(row_count) FILTER (WHERE part LIKE '%/rejected') AS rejected"),
    )


def _normalize_key_columns(
    parent: Table, column_mapping: Mapping[str, str]
) -> dict[str, Column]:
    """Return positionally named expressions for comparing a ``parent`` key, packing string ids."""
    return {
        f"_key{index}": (
            pack_id(F.col(child_col))
            if parent.columns[parent_col] == "string"
            else F.col(child_col)
        )
        for index, (child_col, parent_col) in enumerate(column_mapping.items())
    }


def _find_missing_keys(
    child_keys_df: DataFrame, parent_keys_df: DataFrame
) -> DataFrame:
    """Return distinct child keys with no parent, flagged ``_absent``. Nulls never match."""
    keys_df = child_keys_df.withColumn("_absent", F.lit(True)).unionByName(
        parent_keys_df.filter(_all_not_null(parent_keys_df.columns)).withColumn(
            "_absent", F.lit(False)
        )
    )
    return (
        keys_df.groupBy(*parent_keys_df.columns)
        .agg(F.bool_and("_absent").alias("_absent"))
        .filter("_absent")
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def _validate_table_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Add a rejection ``reason`` column covering every constraint except foreign keys."""
    violations = [
        F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), "unreadable"),
        *(F.when(F.isnull(name), f"missing {name}") for name in table.required),
        *(
            F.when(check.broken(), f"{check.column} fails the {check.kind} check")
            for check in table.checks
        ),
    ]
    df = df.withColumn(REASON_COLUMN, F.coalesce(*violations))
    if not table.keys or not _may_have_duplicate_keys(df, table.keys):
        return df

    # Among duplicates, keep the row with the lowest primary key, breaking ties by file order.
    # Materialize the rows so that their positions stay stable across evaluations.
    position_exprs = {
        "_file": F.input_file_name(),
        "_row": F.monotonically_increasing_id(),
    }
    df = materialize_compressed(df.withColumns(position_exprs))
    df = df.withColumn("_position", F.struct(*table.primary_key, *position_exprs)).drop(
        *position_exprs
    )
    if not union_all(
        _repeated(df, key).select("copies") for key in table.keys
    ).isEmpty():
        for key in table.keys:
            first_positions = _repeated(
                df, key, F.min("_position").alias("_first")
            ).drop("copies")
            joined_df = skew_join(df, first_positions, key, "left")
            is_duplicate = F.col("_position") > F.col("_first")
            df = _mark_rejected(
                joined_df, is_duplicate, f"repeated {', '.join(key)}"
            ).select(*df.columns)
    return df.drop("_position")


def _may_have_duplicate_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> bool:
    """Return whether any two rows share a key hash. If none do, there are no duplicate keys."""
    hash_exprs = (
        F.when(_all_not_null(key), F.xxhash64(F.lit(index), *key))
        for index, key in enumerate(keys)
    )
    hashes_df = df.select(F.explode(F.array(*hash_exprs)).alias("hash")).filter(
        "hash IS NOT NULL"
    )
    return not find_duplicate_hashes(hashes_df, F.col("hash")).isEmpty()


def _repeated(df: DataFrame, key: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Return duplicate keys among valid rows. As in SQL, a key with a null is never a duplicate."""
    valid_df = df.filter(F.isnull(REASON_COLUMN)).dropna(subset=list(key))
    return (
        valid_df.groupBy(*key)
        .agg(F.count("*").alias("copies"), *agg_exprs)
        .filter("copies > 1")
    )


def _mark_rejected(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    return df.withColumn(
        REASON_COLUMN, F.coalesce(REASON_COLUMN, F.when(condition, reason))
    )
