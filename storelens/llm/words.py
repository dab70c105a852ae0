"""Words of a text and fast access to runs of consecutive words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``bytes.split()`` cuts at exactly these.
"""

from __future__ import annotations

import numpy as np

#: The same words for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_runs(words: list[bytes], n: int, at: np.ndarray | None = None) -> list[bytes]:
    """The runs of ``n`` consecutive words that start ``at`` the given places (or at every place), joined by one space."""
    if len(words) < n:
        return []
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - n + 1], ends[n - 1:]
    if at is not None:
        starts, ends = starts[at], ends[at]
    return [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
