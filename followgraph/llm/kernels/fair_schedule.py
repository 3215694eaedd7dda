"""Earliest-deadline-first scheduling of proportionate-fair blocks (Baruah, Cohen, Plaxton and Varvel, 1996), by segment.

The scheduling loop looks sequential, but its state can be reconstructed. The backlog (the number of released blocks
still pending) follows from the weights alone, and the last time it was at each low level identifies those blocks.
Any segment of slots can therefore be scheduled independently, with exactly the same result as a sequential run.
"""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np


class FairSchedule:
    """Block j of a source with share w is released at slot floor(j / w) and due before ceil((j + 1) / w).

    Weights are arbitrary-precision integers, and all arithmetic is exact.
    """

    def __init__(self, weights: list[int]):
        self._weights, self._total = weights, sum(weights)

    def release(self, source: int, block: int) -> int:
        return block * self._total // self._weights[source]

    def _job(self, source: int, block: int) -> tuple[int, int, int, int]:
        """Return ``(deadline, source, block, release)``, which sorts by deadline with ties broken by source index."""
        return (
            -(-(block + 1) * self._total // self._weights[source]),
            source,
            block,
            self.release(source, block),
        )

    def _n_released(self, time: int) -> list[int]:
        return [-(-time * weight // self._total) for weight in self._weights]

    def _released(self, slots: range) -> Iterator[tuple[int, int]]:
        for source, blocks in enumerate(
            map(range, self._n_released(slots.start), self._n_released(slots.stop))
        ):
            yield from ((source, block) for block in blocks)

    def low_points(self, slots: range) -> dict[int, int]:
        """Map each backlog level that is lower than all later ones, up to the end of ``slots``, to its time."""
        releases = np.fromiter(
            (self.release(*block) - slots.start for block in self._released(slots)),
            np.int64,
        )
        deltas = np.bincount(releases, minlength=len(slots)) - 1
        backlogs = np.cumsum(
            np.append(sum(self._n_released(slots.start)) - slots.start, deltas)
        )
        levels, offsets_from_end = np.unique(
            np.minimum.accumulate(backlogs[::-1]), return_index=True
        )
        return dict(zip(levels.tolist(), (slots.stop - offsets_from_end).tolist()))

    def _waiting(self, time: int, low_points: Mapping[int, int]) -> list[tuple]:
        """Rebuild the ready queue at ``time``. A block not yet due has run only if keeping it would exceed the backlog."""
        latest_jobs = (
            self._job(source, count - 1)
            for source, count in enumerate(self._n_released(time))
        )
        levels = sorted(low_points, reverse=True)
        ready_queue = []
        for job in sorted(
            (job for job in latest_jobs if job[0] > time), key=lambda job: job[-1]
        ):
            while low_points[levels[-1]] <= job[-1]:
                levels.pop()
            heapq.heappush(ready_queue, job)
            if len(ready_queue) > levels[-1]:
                heapq.heappop(ready_queue)
        return ready_queue

    def serve(
        self, slots: range, low_points: Mapping[int, int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(deadline, source, block, release, slot)`` per slot, given each level's latest prior low point."""
        ready_queue = self._waiting(slots.start, low_points)
        upcoming_jobs = sorted(
            (self._job(*block) for block in self._released(slots)),
            key=lambda job: -job[-1],
        )
        for slot in slots:
            while upcoming_jobs and upcoming_jobs[-1][-1] == slot:
                heapq.heappush(ready_queue, upcoming_jobs.pop())
            yield *heapq.heappop(ready_queue), slot
