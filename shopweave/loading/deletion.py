"""Cascading deletes for the stored relational model."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.concurrency import run_concurrently
from shopweave.model.constraints import Table, get_parent_tables
from shopweave.model.relational import TABLES
from shopweave.operators.joins import mark_matches
from shopweave.operators.lineage import materialize_with_count
from shopweave.sources.store import Snapshot, TableStore

# Selects rows to delete: a predicate, or a DataFrame of column values to match.
RowSelector = Column | str | DataFrame


def cascade_delete(
    store: TableStore,
    selectors_by_table: Mapping[str, RowSelector],
    tables: Mapping[str, Table] = TABLES,
) -> Snapshot:
    """Delete the selected rows from each named table, cascading along foreign keys.

    All tables change in one commit. Tables with no matching rows are not rewritten, so the
    operation is idempotent. Pre-existing orphan rows are kept. Earlier versions still contain
    the deleted rows until their folders are expired; see ``TableStore.superseded_folders``.
    """
    if unknown := set(selectors_by_table) - set(tables):
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    deleted_keys: dict[str, DataFrame] = {}

    with store.update() as draft:

        def delete_from(name: str) -> None:
            selectors = [selectors_by_table[name]] if name in selectors_by_table else []
            for foreign_key in tables[name].foreign_keys:
                if foreign_key.parent in deleted_keys:
                    selectors.append(
                        deleted_keys[foreign_key.parent].select(
                            *foreign_key.as_child_columns()
                        )
                    )
            if not selectors:
                return
            df = draft[name]
            marked_df = _mark_for_deletion(df, selectors)
            keys_df, delete_count = materialize_with_count(
                marked_df.filter("_chosen").select(*_key_columns(name, tables))
            )
            if delete_count:
                deleted_keys[name] = keys_df
                remaining_df = marked_df.filter("NOT _chosen").select(*df.columns)
                draft.write(name, tables[name].in_file_order(remaining_df))

        run_concurrently(
            store.spark, tables, delete_from, after=get_parent_tables(tables)
        )
    return store.snapshot()


def _mark_for_deletion(df: DataFrame, selectors: list[RowSelector]) -> DataFrame:
    conditions = []
    for i, selector in enumerate(selectors):
        if isinstance(selector, DataFrame):
            df = mark_matches(df, selector.distinct(), f"_cause{i}")
            conditions.append(F.col(f"_cause{i}"))
        else:
            conditions.append(
                F.expr(selector) if isinstance(selector, str) else selector
            )
    return df.withColumn("_chosen", reduce(or_, conditions).eqNullSafe(True))


def _key_columns(name: str, tables: Mapping[str, Table]) -> list[str]:
    """Return a table's primary key columns and any other columns that foreign keys reference."""
    columns = set(tables[name].primary_key)
    for table in tables.values():
        for foreign_key in table.foreign_keys:
            if foreign_key.parent == name:
                columns.update(foreign_key.columns.values())
    return sorted(columns)
