"""Exact earliest-deadline-first scheduling of blocks, partitioned by slot range.

A block released and due within the same range is always scheduled there, ahead of any block due
after the range. A first pass therefore counts, independently per range, the slots that these blocks
leave free. The remaining blocks, at most one per source and boundary, are then scheduled into the
free slots to find the backlog at each boundary. Given its backlog, each range can be scheduled
independently.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np

SlotRange = tuple[int, int]

# One block released for every source in a cohort: (release, deadline, cohort index, block index).
Arrival = tuple[int, int, int, int]

# An arrival not yet fully scheduled: (deadline, cohort index, block index, scheduled source count).
PendingBlock = tuple[int, int, int, int]


class Cohort(NamedTuple):
    """A group of sources with equal size and weight. ``n_blocks`` and ``share`` are per source."""

    n_sources: int
    n_blocks: int
    share: int


class PfairSchedule:
    """Block schedule for all sources. Sources are indexed in cohort order; lower indices win ties."""

    def __init__(self, cohorts: Sequence[Cohort]):
        self.cohorts = cohorts
        self.length = sum(cohort.n_sources * cohort.share for cohort in cohorts)
        self._firsts = [0, *accumulate(cohort.n_sources for cohort in cohorts)]
        self._ends = [
            self._window(i, cohort.n_blocks - 1)[1] for i, cohort in enumerate(cohorts)
        ]
        self.end = max(self._ends, default=0)

    def stretches(self, max_ranges: int) -> list[SlotRange]:
        """Split the slots into at most ``max_ranges`` ranges with roughly equal block counts."""
        order = sorted(range(len(self.cohorts)), key=self._ends.__getitem__)
        ends = np.array([0, *(self._ends[i] for i in order)], float)
        rates = [
            self.cohorts[i].n_sources * self.cohorts[i].share / self.length
            for i in order
        ]
        cumulative_blocks = np.cumsum(
            [0, *(np.diff(ends) * np.cumsum(rates[::-1])[::-1])]
        )
        boundaries = np.interp(
            np.arange(max_ranges) / max_ranges * cumulative_blocks[-1],
            cumulative_blocks,
            ends,
        )
        return list(pairwise(sorted({0, *map(int, boundaries), self.end})))

    def free_slots(self, slot_range: SlotRange) -> tuple[int, list[Arrival]]:
        """Return the range's free slot count and the arrivals that are due after the range.

        A slot is free if no block both released and due within the range uses it. Release times
        of the returned arrivals are measured in free slots.
        """
        (busy_until, end), n_free, deferred = slot_range, 0, []
        for release, deadline, cohort_idx, block in self._arrivals(slot_range):
            n_free += max(0, release - busy_until)
            busy_until = max(busy_until, release)
            if deadline > end:
                deferred.append((n_free, deadline, cohort_idx, block))
            else:
                busy_until += self.cohorts[cohort_idx].n_sources
        return n_free + end - busy_until, deferred

    def backlogs(
        self, free_slots: Iterable[tuple[int, list[Arrival]]]
    ) -> Iterator[list[PendingBlock]]:
        """Yield the blocks pending at the start of each range, given all ``free_slots`` results."""
        pending = []
        for n_free, deferred in free_slots:
            yield list(pending)
            for _ in self._serve(pending, deferred, (0, n_free)):
                pass

    def blocks(
        self, slot_range: SlotRange, backlog: Iterable[PendingBlock] = ()
    ) -> Iterator[tuple]:
        """Yield each block scheduled in a slot range.

        Each tuple is (source, weight, block, release, deadline, slot, is_last).
        """
        runs = self._serve(sorted(backlog), self._arrivals(slot_range), slot_range)
        for first_slot, cohort_idx, block, members in runs:
            cohort = self.cohorts[cohort_idx]
            window = self._window(cohort_idx, block)
            weight = cohort.share / self.length
            is_last = block == cohort.n_blocks - 1
            for slot, member in enumerate(members, first_slot):
                yield self._firsts[
                    cohort_idx
                ] + member, weight, block, *window, slot, is_last

    def _window(self, cohort_idx: int, block: int) -> tuple[int, int]:
        share = self.cohorts[cohort_idx].share
        return block * self.length // share, -(-(block + 1) * self.length // share)

    def _arrivals(self, slot_range: SlotRange) -> Iterator[Arrival]:
        def iter_cohort_arrivals(cohort_idx: int) -> Iterator[Arrival]:
            _, n_blocks, share = self.cohorts[cohort_idx]
            start_block, end_block = (
                -(-slot * share // self.length) for slot in slot_range
            )
            for block in range(start_block, min(end_block, n_blocks)):
                yield *self._window(cohort_idx, block), cohort_idx, block

        return heapq.merge(*map(iter_cohort_arrivals, range(len(self.cohorts))))

    def _serve(
        self,
        pending: list[PendingBlock],
        arrivals: Iterable[Arrival],
        slot_range: SlotRange,
    ) -> Iterator[tuple[int, int, int, range]]:
        """Yield runs of consecutive slots as (first slot, cohort index, block, sources).

        Unscheduled blocks remain in the ``pending`` heap.
        """
        slot, end = slot_range
        for release, *arrival in chain(arrivals, [(end,)]):
            while pending and slot < release:
                deadline, cohort_idx, block, n_scheduled = heapq.heappop(pending)
                n_sources = self.cohorts[cohort_idx].n_sources
                members = range(
                    n_scheduled, min(n_sources, n_scheduled + release - slot)
                )
                yield slot, cohort_idx, block, members
                slot += len(members)
                if members.stop < n_sources:
                    heapq.heappush(pending, (deadline, cohort_idx, block, members.stop))
            slot = release
            if arrival:
                heapq.heappush(pending, (*arrival, 0))
