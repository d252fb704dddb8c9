"""Executor-side helpers that process the input splits of a JSON array file.

Rows are (file, split_start, fragment) in file order, where a fragment is the bytes up to a closing
brace.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from math import inf
from operator import itemgetter

import numpy as np

_BATCH_BYTES = 1 << 20
_ESCAPE_PATTERN = re.compile(rb"\\[^}]")
_NON_STRUCTURAL_BYTES = bytes(set(range(256)) - set(b'"[]{}'))
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def split_effects(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each split's parser state transitions, for starting outside and inside a string.

    A transition records whether the split ends inside a string, its net change in nesting depth,
    and the minimum relative depth after any unquoted closing brace.
    """
    for split, split_rows in groupby(rows, itemgetter(0, 1)):
        transitions = [(0, 0, inf), (1, 0, inf)]
        for batch in _iter_batches(split_rows):
            for start_state, (in_string, depth, min_depth) in enumerate(transitions):
                quoted, depths = _scan_parser_states(batch, in_string, depth)
                if not quoted.all():
                    min_depth = min(min_depth, int(depths[quoted == 0].min()))
                transitions[start_state] = int(quoted[-1]), int(depths[-1]), min_depth
        yield split, transitions


def cut_chunks(rows: Iterable[tuple], starts: Mapping[tuple, tuple]) -> Iterator[tuple]:
    """Chunk each split at element-closing braces, yielding (run, split_start, is_whole, texts).

    Text before a split's first element boundary completes the run in which the split starts. Its
    complete chunks form the next run, and text after its last boundary begins the run after that.
    """
    for split, split_rows in groupby(rows, itemgetter(0, 1)):
        run_id, in_string, depth = starts[split]
        pending, seen_boundary = [], False
        for batch in _iter_batches(split_rows):
            quoted, depths = _scan_parser_states(batch, in_string, depth)
            in_string, depth = quoted[-1], depths[-1]
            boundaries = (
                np.flatnonzero((quoted == 0) & (depths <= 1)) + len(pending) + 1
            ).tolist()
            pending += batch
            if boundaries:
                chunks = [
                    b"}".join(pending[start:end])
                    for start, end in pairwise([0, *boundaries])
                ]
                if not seen_boundary:
                    yield run_id, split[1], False, [chunks.pop(0)]
                yield run_id + 1, split[1], True, chunks
                pending, seen_boundary = pending[boundaries[-1] :], True
        if pending:
            yield run_id + 2 * seen_boundary, split[1], False, [b"}".join(pending)]


def _iter_batches(rows: Iterable[tuple]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for _, _, fragment in rows:
        batch.append(fragment)
        size += len(fragment) + 1
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _scan_parser_states(
    fragments: list[bytes], in_string: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-string flag and nesting depth after each fragment's closing brace."""
    text = _ESCAPE_PATTERN.sub(b"", b"}".join([*fragments, b""]))
    tokens = np.frombuffer(text.translate(None, _NON_STRUCTURAL_BYTES), np.uint8)
    quoted = (in_string + np.cumsum(tokens == ord('"'))) & 1
    depths = depth + np.cumsum(
        np.where(quoted, 0, _DEPTH_DELTAS[tokens]), dtype=np.int64
    )
    is_closing_brace = tokens == ord("}")
    return quoted[is_closing_brace], depths[is_closing_brace]
