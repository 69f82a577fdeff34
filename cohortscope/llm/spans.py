"""Telling in one step whether a span meets others, however many there are."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate


class Spans:
    """Spans (start, end exclusive) of one text; they may overlap."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        ordered = sorted(spans)
        self.starts = [start for start, _ in ordered]
        self.reached = [-1, *accumulate((end for _, end in ordered), max)]

    def _reach(self, before: int) -> int:
        """The furthest end of the spans that start before a place."""
        return self.reached[bisect_left(self.starts, before)]

    def overlap(self, start: int, end: int) -> bool:
        """Whether any span shares a place with this one."""
        return self._reach(end) > start

    def cover(self, start: int, end: int) -> bool:
        """Whether one span holds all of this one."""
        return self._reach(start + 1) >= end
