"""Declarative merge rules that reduce rows to one per key and can be stored with a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.ranking import keep_first

_SORT_DIRECTIONS = {"asc": F.asc, "desc": F.desc}
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class MergeRule:
    """Keeps the first row per key in ``first_by`` order, or aggregates the ``combined`` columns.

    Both strategies give the same result regardless of any earlier partial merges.
    """

    keys: Sequence[str]
    first_by: Mapping[str, str] = field(default_factory=dict)
    combined: Mapping[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        if self.first_by:
            order = [
                _SORT_DIRECTIONS[direction](name)
                for name, direction in self.first_by.items()
            ]
            return keep_first(df, self.keys, order)
        if not self.combined:
            return df.distinct()
        agg_exprs = (
            _AGGREGATES[agg](name).alias(name) for name, agg in self.combined.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)
