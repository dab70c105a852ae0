"""Document quality learned from pairwise preferences.

A Bradley-Terry model gives every document a score; the chance that one is
preferred to another is the logistic function of the score difference. The
score is a weighted sum of features of the text, and the weights minimise the
logistic loss on feature differences of (good, bad) pairs. The score that puts
most labelled documents on their side then separates good from bad.

Every labelled document is learned from. They are dealt out to blocks, and each
is compared with all documents of the other kind in its block, so the work
grows with the documents and not with all their pairs. Tasks sum over blocks;
only these sums reach the driver.

Features describe how a text is written, not what it is about: which kinds of
characters follow each other, how long words and lines are and how much repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from storelens.llm.storage import stored

#: Labelled documents in a block, about.
BLOCK = 1_000
#: Steps between the lowest and the highest score at which good and bad may be parted.
LEVELS = 10_000
#: Score at which a document counts as good.
THRESHOLD = 0.3

#: Kinds of bytes: other, lower case, upper case, digit, space, line end, sentence mark, symbol, part of a non-ASCII letter.
KINDS = np.zeros(256, np.uint8)
for kind, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n",
                                b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))), 1):
    KINDS[list(members)] = kind
FEATURES = 9 * 9 + 9
#: Bytes of text at which its features count half.
HALF_EVIDENCE = 40


def features(text: bytes) -> np.ndarray:
    """Features of a whole text and, last, how far to trust them: short texts say little.

    An empty text has the features of a single space.
    """
    text = text.strip() or b" "
    kinds = KINDS[np.frombuffer(text, np.uint8)]
    follow = np.bincount(kinds[:-1] * np.uint8(9) + kinds[1:], minlength=81) / max(1, len(kinds) - 1)
    words, lines = text.split(), text.splitlines()
    distinct = len(set(words))
    count = max(1, len(words))
    return np.concatenate([np.sqrt(follow), [
        np.log(count), len(text) / count, distinct / count, np.log(distinct + 1) / np.log(count + 1),
        len(set(lines)) / len(lines), np.log(len(text) / len(lines)),
        sum(map(bytes.isupper, words)) / count, sum(map(eq, words, words[1:])) / count, len(text) / (len(text) + HALF_EVIDENCE)]])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def standard(self, table: np.ndarray) -> np.ndarray:
        """Features around zero, closer to it the less they are to be trusted."""
        return (table[:, :-1] - self.mean) / self.spread * table[:, -1:]

    def score(self, table: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of features; ``THRESHOLD`` lies at the chosen quantile."""
        scores = self.standard(table) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(scores + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def _over_blocks(blocks: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], merge: np.ufunc = np.add) -> np.ndarray:
    """``measure`` of every block's rows of features and which of them are good, merged over all blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for good, rows in zip(*batch.columns):
                found = measure(rows.values.flatten().to_numpy().reshape(-1, FEATURES), np.array(good.as_py(), bool))
                total = found if total is None else merge(total, found)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["total"])
    parts = blocks.select("good", "features").mapInArrow(run, "total array<double>").toArrow().column("total")
    return merge.reduce([part.values.to_numpy() for part in parts])


def fit_preferences(blocks: DataFrame, penalty: float = 1e-3) -> QualityModel:
    """Fit a model to ``blocks`` of documents: their ``features`` and whether each is ``good``.

    Without both kinds all documents score the threshold.
    """
    weights = np.zeros(FEATURES - 1)
    blank = QualityModel(weights, weights + 1, weights, 0.0)
    if blocks.isEmpty():
        return blank

    def moments(table: np.ndarray, good: np.ndarray) -> np.ndarray:
        values = table[:, :-1]
        return np.concatenate([[len(good), good.sum(), good.sum() * (~good).sum()], values.sum(axis=0), (values ** 2).sum(axis=0)])

    (count, _, pairs), sums, squares = np.split(_over_blocks(blocks, moments), [3, 2 + FEATURES])
    if not pairs:
        return blank
    mean = sums / count
    start = replace(blank, mean=mean, spread=np.sqrt(np.maximum(squares / count - mean ** 2, 0)) + 1e-3)

    def descent(table: np.ndarray, good: np.ndarray) -> np.ndarray:
        """Slope and curvature of the loss, summed over all pairs of a block."""
        rows = start.standard(table)
        better, worse = rows[good], rows[~good]
        wrong = 1 / (1 + np.exp(np.clip((better @ weights)[:, None] - worse @ weights, -500, 500)))
        bend = wrong * (1 - wrong)
        mixed = better.T @ bend @ worse
        curve = (better.T * bend.sum(axis=1)) @ better + (worse.T * bend.sum(axis=0)) @ worse - mixed - mixed.T
        return np.concatenate([wrong.sum(axis=0) @ worse - wrong.sum(axis=1) @ better, curve.ravel()])

    for _ in range(25):  # Newton's method on the logistic loss
        slope, curve = np.split(_over_blocks(blocks, descent) / pairs, [len(weights)])
        step = np.linalg.solve(curve.reshape(len(weights), -1) + penalty * np.eye(len(weights)), slope + penalty * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return replace(start, weights=weights, cut=_best_cut(blocks, replace(start, weights=weights)))


def _best_cut(blocks: DataFrame, model: QualityModel) -> float:
    """The score that puts most documents on their side; the middle one, if several do."""
    def ends(table: np.ndarray, good: np.ndarray) -> np.ndarray:
        scores = model.standard(table) @ model.weights
        return np.array([-scores.min(), scores.max()])

    low, high = _over_blocks(blocks, ends, np.maximum) * (-1, 1)
    levels = np.linspace(low, high, LEVELS + 1)

    def right(table: np.ndarray, good: np.ndarray) -> np.ndarray:
        scores = model.standard(table) @ model.weights
        return (np.searchsorted(np.sort(scores[~good]), levels) - np.searchsorted(np.sort(scores[good]), levels)).astype(float)

    found = _over_blocks(blocks, right)
    return float(levels[found == found.max()].mean())


def _features_of(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py() or b"").tolist() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), *batch.columns[1:]],
                                             names=["features", *keep])
    source = docs.select(F.col(text_col).cast("binary"), *keep)
    return source.mapInArrow(run, ", ".join(["features array<double>", *(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep)]))


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit a model on all labelled documents; ``learn_from`` selects rows of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labels that are null or neither 0 nor 1 are ignored, and of documents that
    share an id one is learned from.
    """
    labels = labels.where(learn_from & F.col("quality").isin(0, 1)).select(
        F.col("doc_id").cast("long").alias("_labelled"), (F.col("quality") == 1).alias("good")).dropna()
    # The features are much smaller than the texts, so they are what meets the labels.
    known = _features_of(docs.select(F.col(id_col).cast("long").alias("_labelled"), F.col(text_col)), text_col, ["_labelled"])
    first = known.join(labels, "_labelled").groupBy("_labelled").agg(F.min(F.struct("features", "good")).alias("row"))
    block = F.pmod(F.xxhash64("_labelled"), F.lit(max(1, -(-labels.count() // BLOCK))))
    blocks = first.groupBy(block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("_labelled", "row.good", "row.features"))).alias("rows"))
    return fit_preferences(stored(blocks.select("rows.good", "rows.features"), "labelled-features"))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) to ``docs``, replacing columns of these names.

    Every whole text is scored; null counts as empty.
    """
    names = [c for c in docs.columns if c not in ("score", "predicted")]
    docs = docs.select(*names)
    at = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([features((t.as_py() or "").encode()) for t in batch.column(at)]).reshape(-1, FEATURES)
            scores = model.score(table)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                                             names=[*names, "score", "predicted"])
    schema = docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return docs.mapInArrow(run, schema)
