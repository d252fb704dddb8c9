"""Seekable deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1995).

In every cycle each queue is credited its quantum, sends as many whole tokens as its credit allows,
and carries the remainder over as its deficit. A queue's sent count and deficit at any cycle follow
from the sum of its quanta, so any task can resume the schedule exactly where another one ends.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

import numpy as np

from shopweave.llm.arrays import expand_ranges, run_start_mask

# Credits are fixed-point integers in units of 1 / _FIXED_POINT_SCALE tokens.
_FIXED_POINT_SCALE = 1 << 24


class DeficitSchedule:
    """A schedule that interleaves queues of the given ``sizes`` into a single token stream.

    Each cycle allocates ``cycle_tokens`` in proportion to ``weights``, so a quantum may be less
    than one token. When a queue is exhausted a new phase begins, in which its share is reallocated
    to the other queues and their deficits carry over. Zero-weight queues wait until all others are
    exhausted and are then weighted by size.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], cycle_tokens: int
    ):
        self._sizes = np.array(sizes, np.int64)
        targets = [size * _FIXED_POINT_SCALE for size in sizes]
        credits, self._cycles, first_cycles, phases = [0] * len(sizes), 0, [], []
        while pending := [
            queue for queue, target in enumerate(targets) if credits[queue] < target
        ]:
            phase_weights = (
                weights if any(weights[queue] for queue in pending) else sizes
            )
            shares = {
                queue: Fraction(phase_weights[queue])
                for queue in pending
                if phase_weights[queue]
            }
            scale, quanta = cycle_tokens * _FIXED_POINT_SCALE / sum(shares.values()), [
                0
            ] * len(sizes)
            for queue, share in shares.items():
                quanta[queue] = ceil(share * scale)

            first_cycles.append(self._cycles)
            queue_states = list(zip(credits, quanta, strict=True))
            phases.append(
                [
                    divmod(credit, _FIXED_POINT_SCALE)
                    + divmod(quantum, _FIXED_POINT_SCALE)
                    for credit, quantum in queue_states
                ]
            )
            n_cycles = min(
                -((credits[queue] - targets[queue]) // quanta[queue])
                for queue in shares
            )
            credits = [credit + n_cycles * quantum for credit, quantum in queue_states]
            self._cycles += n_cycles
        self._first_cycles = np.array(first_cycles, np.int64)
        # Per phase and queue: initial sent count, initial deficit, and the integer and fractional
        # parts of the quantum.
        self._phases = np.array(phases, np.int64).reshape(len(phases), len(sizes), 4)

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split non-empty token runs, given as queue offset ranges, into one segment per turn.

        Returns the run index, stream offset and length of each segment, in order.
        """
        runs, cycles = self._sending_cycles(queues, starts, stops)
        queues = queues[runs]
        sent_before = self._sent(queues, cycles)
        segment_starts = np.maximum(sent_before, starts[runs])
        lengths = (
            np.minimum(self._sent(queues, cycles + 1), stops[runs]) - segment_starts
        )
        stream_offsets = segment_starts - sent_before
        for queue in range(len(self._sizes)):
            stream_offsets += self._sent(queue, cycles + (queue < queues))
        is_nonempty = lengths > 0
        return runs[is_nonempty], stream_offsets[is_nonempty], lengths[is_nonempty]

    def _sending_cycles(
        self, queues: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (run index, cycle) for the cycles a run may send in, at most one per token."""
        first_cycles = self._cycle_of(queues, starts)
        cycle_spans = self._cycle_of(queues, stops - 1) + 1 - first_cycles
        sizes = stops - starts
        runs, offsets = expand_ranges(
            np.zeros_like(cycle_spans), np.minimum(cycle_spans, sizes)
        )
        cycles = first_cycles[runs] + offsets
        is_sparse = (sizes < cycle_spans)[runs]
        cycles[is_sparse] = self._cycle_of(
            queues[runs[is_sparse]], starts[runs[is_sparse]] + offsets[is_sparse]
        )
        is_distinct = run_start_mask(runs, cycles)
        return runs[is_distinct], cycles[is_distinct]

    def _sent(self, queues: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before the given cycle."""
        phases = np.searchsorted(self._first_cycles, cycles, side="right") - 1
        sent, deficit, quantum_int, quantum_frac = self._phases[phases, queues].T
        elapsed = cycles - self._first_cycles[phases]
        credited = (
            sent
            + elapsed * quantum_int
            + (deficit + elapsed * quantum_frac) // _FIXED_POINT_SCALE
        )
        return np.minimum(credited, self._sizes[queues])

    def _cycle_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Binary-search for the cycle in which each token is sent."""
        low = np.zeros_like(token_offsets)
        high = np.full_like(token_offsets, self._cycles)
        for _ in range(self._cycles.bit_length()):
            mid = (low + high) // 2
            is_unsent = self._sent(queues, mid) <= token_offsets
            low = np.where(is_unsent, mid, low)
            high = np.where(is_unsent, high, mid)
        return low
