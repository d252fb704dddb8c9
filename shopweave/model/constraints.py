"""Table schemas and constraints. Files cannot enforce them, so loads, audits and deletes do."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.ids import is_uuid
from shopweave.sources.schemas import Columns


@dataclass(frozen=True)
class OneOf:
    column: str
    values: tuple[str, ...]
    kind = "allowed"

    def broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class MaxLength:
    column: str
    characters: int
    kind = "length"

    def broken(self) -> Column:
        return F.length(self.column) > self.characters


@dataclass(frozen=True)
class Uuid:
    column: str
    kind = "uuid"

    def broken(self) -> Column:
        return ~is_uuid(self.column)


# A single-column check constraint. As in SQL, null never violates a check.
Check = OneOf | MaxLength | Uuid


@dataclass(frozen=True)
class ForeignKey:
    """References a unique key of ``parent``. ``columns`` maps child columns to parent columns."""

    parent: str
    columns: Mapping[str, str]

    def as_child_columns(self) -> list[Column]:
        """Alias the parent's key columns to the child's column names, for use as join keys."""
        return [
            F.col(parent_col).alias(child_col)
            for child_col, parent_col in self.columns.items()
        ]


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. Columns are required unless listed as ``optional``.

    Stored files are ``sorted_by`` the columns that queries filter on. This enables data skipping in
    place of an index: scans prune row groups and pages using their min/max statistics.
    """

    columns: Columns
    primary_key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def keys(self) -> list[tuple[str, ...]]:
        return [key for key in (self.primary_key, self.unique) if key]

    def in_file_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df


def get_parent_tables(tables: Mapping[str, Table]) -> dict[str, set[str]]:
    """Map each table to the parent tables that its foreign keys reference."""
    return {
        name: {fk.parent for fk in table.foreign_keys} for name, table in tables.items()
    }
