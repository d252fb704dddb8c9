"""Merge-on-read upserts whose cost scales with batch size rather than table size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopweave.operators.merging import MergeRule
from shopweave.sources.store import Draft

_SEGMENTS_PER_COMPACTION = 4


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key, where each batch appends only its own rows.

    The ``rule`` is committed with the table, so reading it by name returns the merged rows. Small
    segments are compacted during the next write, so the segment count grows logarithmically with
    the number of batches. Each file is sorted by the ``sorted_by`` columns.
    """

    name: str
    rule: MergeRule
    sorted_by: tuple[str, ...] = ()

    def upsert(self, draft: Draft, df: DataFrame) -> None:
        segments_to_compact = self._small_segments(draft)
        if segments_to_compact:
            df = df.unionByName(draft.read_segments(self.name, segments_to_compact))
        self._write(draft, df, segments_to_compact)

    def compact(self, draft: Draft) -> None:
        """Compact all segments into one that external tools can read without merging."""
        self._write(
            draft,
            draft.read_segments(self.name),
            list(draft.tables[self.name].segments),
        )

    def _write(self, draft: Draft, df: DataFrame, replacing: list[str]) -> None:
        merged_df = self.rule.apply(df)
        if self.sorted_by:
            merged_df = merged_df.sortWithinPartitions(*self.sorted_by)
        draft.append(self.name, merged_df, replacing, self.rule)

    def _small_segments(self, draft: Draft) -> list[str]:
        """Select segments to compact, starting at the oldest no larger than all newer ones combined."""
        row_counts = draft.tables[self.name].segments if self.name in draft else {}
        segments = list(row_counts)
        for start in range(len(segments) - _SEGMENTS_PER_COMPACTION + 1):
            if row_counts[segments[start]] <= sum(
                row_counts[segment] for segment in segments[start + 1 :]
            ):
                return segments[start:]
        return []
