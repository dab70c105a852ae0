"""A priority queue that keeps only part of its items in memory."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator


class SpillingQueue:
    """Smallest items first. Beyond ``most`` items, all held ones go to disk as a sorted run.

    Runs are anonymous files of the task itself, like the spills of a sort:
    they vanish with it, and a repeated task writes its own.
    """

    def __init__(self, most: int = 200_000, block: int = 4_096):
        self.most, self.block = most, block
        self._held: list[tuple] = []
        #: The next item of each run, the run's number and the rest of it.
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.spills = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self._held, item)
        if len(self._held) > self.most:
            self._spill()

    def _spill(self) -> None:
        self._held.sort()
        file = tempfile.TemporaryFile()
        for at in range(0, len(self._held), self.block):
            pickle.dump(self._held[at:at + self.block], file)
        self._held = []
        file.seek(0)
        self.spills += 1
        self._next(self.spills, self._read(file))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _next(self, number: int, run: Iterator[tuple]) -> None:
        item = next(run, None)
        if item is not None:
            heapq.heappush(self._runs, (item, number, run))

    def peek(self) -> tuple | None:
        """The smallest item, or None if there is none."""
        if self._runs and (not self._held or self._runs[0][0] < self._held[0]):
            return self._runs[0][0]
        return self._held[0] if self._held else None

    def pop(self) -> tuple:
        """Remove and return the smallest item."""
        if self._runs and (not self._held or self._runs[0][0] < self._held[0]):
            item, number, run = heapq.heappop(self._runs)
            self._next(number, run)
            return item
        return heapq.heappop(self._held)
