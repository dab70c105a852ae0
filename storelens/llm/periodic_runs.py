"""Find and collapse stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words in which every word equals the one a
fixed number of words (its period) earlier, as long as it can be.

1. All short word sequences of a run occur at least twice in their document.
   Stretches without this property are set aside at once, with array operations.
2. A suffix automaton is built of each stretch that is left. Every sequence of
   words is on a path of its link tree, from the root to where it ends.
3. The words are appended in order. Each one *accesses* the path of all
   sequences that now end there, as link-cut trees do, and recolours it with
   its own place. A path segment of one old colour holds sequences that last
   ended at the same place. If that place is no further back than the longest
   of them, the two overlap or touch: the words repeat with that distance.
   A segment whose repetition stops with the current word is a whole run.

The tree is complete before the first access, so its nodes lie on fixed heavy
paths, and the segments of a path are a stack: an access reads a few stacks
and no tree needs to be balanced.

Documents are scanned where they are read; nothing is shuffled. A task holds
the automaton of one stretch at a time, about 600 bytes for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
ARROW_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
#: An odd number with well mixed bits, to combine the hashes of words.
MIX = 0x9E3779B97F4A7C15


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Link and longest length of every state, and the state of each prefix."""
    link, longest, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        state = len(link)
        link.append(0)
        longest.append(longest[last] + 1)
        steps.append({})
        at = last
        while at != -1 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at != -1:
            after = steps[at][word]
            if longest[after] != longest[at] + 1:
                shorter = len(link)
                link.append(link[after])
                longest.append(longest[at] + 1)
                steps.append(steps[after].copy())
                link[after] = shorter
                while at != -1 and steps[at].get(word) == after:
                    steps[at][word] = shorter
                    at = link[at]
                after = shorter
            link[state] = after
        last = state
        prefixes.append(state)
    return link, longest, prefixes


def heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """The topmost state of each state's heavy path in the link tree."""
    order = np.argsort(np.array(longest), kind="stable")[1:].tolist()
    size = [1] * len(link)
    for state in reversed(order):
        size[link[state]] += size[state]
    heavy, most = [0] * len(link), [0] * len(link)
    for state in order:
        above = link[state]
        if size[state] > most[above]:
            most[above], heavy[above] = size[state], state
    top = list(range(len(link)))
    for state in order:
        above = link[state]
        if above and heavy[above] == state:
            top[state] = top[above]
    return top


def runs_of(words: list[int], least: int, repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``least`` words and ``repeats`` periods."""
    link, longest, prefixes = suffix_automaton(words)
    top = heavy_paths(link, longest)
    # Segments of each heavy path, the uppermost last: the longest sequence in it and where it last ended.
    segments: list[list[tuple[int, int]]] = [[] for _ in link]
    found, end = [], len(words)
    for i, state in enumerate(prefixes):
        while state:
            head, length = top[state], longest[state]
            path = segments[head]
            met = []
            while path and path[-1][0] <= length:
                met.append(path.pop())
            if path and (not met or met[-1][0] < length):
                met.append((length, path[-1][1]))
            path.append((length, i))
            for same, before in met:
                period = i - before
                if same >= (repeats - 1) * period and same + period >= least:
                    start = i - same - period + 1
                    if (i + 1 == end or words[i + 1] != words[i + 1 - period]) and (
                            start == 0 or words[start - 1] != words[start - 1 + period]):
                        found.append((start, same + period, period))
            state = link[head]
    return found


def repeated_stretches(hashes: np.ndarray, size: int, least: int) -> list[tuple[int, int]]:
    """Start and end of the stretches of ``least`` words or more in which every sequence of ``size`` words occurs twice."""
    if len(hashes) < least:
        return []
    grams, width = hashes, 1
    while width < size:
        step = min(width, size - width)
        grams = grams[:-step] * np.uint64(MIX + 2 * width) + grams[step:]
        width += step
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return []
    twice = np.zeros(len(grams) + 2, np.int8)
    twice[order[1:][same] + 1] = 1
    twice[order[:-1][same] + 1] = 1
    edges = np.diff(twice)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + size - 1
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def runs_in_text(words: list[bytes], least: int, repeats: int) -> list[tuple[int, int, int]]:
    """The runs of a whole text by start, then period."""
    if len(words) < least:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found = []
    # In a run of three periods or more, each sequence of a third of the least length also occurs one period away.
    for start, end in repeated_stretches(hashes, max(1, least // 3), least):
        found += [(start + at, length, period) for at, length, period in
                  runs_of(hashes[start:end].tolist(), least, repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return [word for word, depth in zip(words, np.cumsum(gone).tolist()) if not depth]


def collapse_runs(docs: DataFrame, least: int = 24, repeats: int = 3, text_col: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``.

    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period``
    (both in words) of every run of at least ``least`` words and ``repeats``
    (three or more) periods, by start, then period. ``collapsed`` is the text
    without the words that any run contains after its first period, joined by
    one space. A null text has no runs and stays null; a text without words
    gives an empty one. Columns of these two names are replaced, and every row
    is treated by itself, so repeated rows and ids do no harm.
    """
    if repeats < 3:
        raise ValueError("Runs must repeat at least three times.")
    docs = docs.drop(*(c for c in docs.columns if c in ("runs", "collapsed")))
    names = docs.columns
    at = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column(at).to_pylist():
                words = (text or "").encode().split()
                mine = runs_in_text(words, least, repeats)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in mine])
                collapsed.append(None if text is None else b" ".join(_kept(words, mine)).decode())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(runs, pa.list_(ARROW_RUN)), pa.array(collapsed, pa.string())],
                names=[*names, "runs", "collapsed"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("runs", T.ArrayType(RUN)),
                                              T.StructField("collapsed", T.StringType())]))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``runs``, ``collapsed``): its strongest run and digests of all runs and of its text.

    The strongest run has the most periods; of equal ones the first, then the
    one with the shortest period. It is null where there is no run.
    ``runs_sha256`` is over a line ``start,length,period`` for each run.
    """
    # Cross products compare length / period exactly.
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    docs = docs.withColumn("strongest", strongest)
    return docs.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))
