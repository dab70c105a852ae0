"""Remove passages that an earlier document already holds.

A window is a run of consecutive words. Every word covered by a window that
also starts in a document with a smaller id is removed.

1. Each task adds its windows to a count-min sketch, cut into slices. Slices
   are merged across tasks. A window is counted under its anchor, a shorter run
   inside it, so that neighbours share a count. A cell is kept as one of
   "never", "once" and "more than once", which is all that the filter asks.
2. A window whose cells all say "more than once" may be repeated. No repeated
   window can miss this test, because an anchor occurs at least as often as its
   windows and cells only ever overestimate.
3. Only those windows are grouped exactly, by a 96-bit hash, to find the
   smallest document that holds each. The words to drop go back to their
   documents.

The merged sketch is the only thing broadcast. Its width follows the size of
the corpus up to ``max_width`` cells a row (256 MB in all). Beyond that size it
lets more windows through to the exact grouping, but still loses none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F, types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from storelens.llm.storage import pack, pack_steps, unpack, unpack_steps
from storelens.llm.words import word_runs

ROWS = 2
SLICE_CELLS = 1 << 20
#: Text bytes for each bucket of windows and documents.
BUCKET_BYTES = 4 << 20
#: Windows that a task gathers before it passes on a partial result.
FLUSH_WINDOWS = 4_000_000
LAST_ID = np.iinfo(np.int64).max


def anchors(words: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``n`` words the place of its anchor, and the hash at every place.

    The anchor is the run of about half as many words that has the smallest
    hash in the window. Equal windows have equal anchors, and neighbouring
    windows often share one, so there are far fewer anchors than windows.
    """
    half = (n + 1) // 2
    if len(words) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = word_runs(words, half)
    hashes = np.fromiter(map(xxh3_64_intdigest, runs), np.uint64, len(runs))
    return sliding_window_view(hashes, n - half + 1).argmin(axis=1) + np.arange(len(words) - n + 1), hashes


def _cells(keys: np.ndarray, row: int, width: int) -> np.ndarray:
    return (keys >> np.uint64(30 * row)) & np.uint64(width - 1)


def _bitmap(cells: np.ndarray, size: int) -> np.ndarray:
    bits = np.zeros(size, bool)
    bits[cells] = True
    return np.packbits(bits)


def _partial_sketches(n: int, width: int):
    size = min(width, SLICE_CELLS)

    def gathered(batches):
        found, count = [], 0
        for batch in batches:
            for text in batch.column(1):
                places, hashes = anchors((text.as_py() or b"").split(), n)
                found.append(hashes[np.unique(places)])
                count += len(found[-1])
                if count >= FLUSH_WINDOWS:
                    yield np.concatenate(found)
                    found, count = [], 0
        if count:
            yield np.concatenate(found)

    def run(batches):
        for keys in gathered(batches):
            for row in range(ROWS):
                cells = np.sort(_cells(keys, row, width).astype(np.int64))
                new = np.concatenate([[True], cells[1:] != cells[:-1]])
                again = np.unique(cells[~new])
                cells = cells[new]
                edges = np.arange(0, width + 1, size)
                a, b = np.searchsorted(cells, edges), np.searchsorted(again, edges)
                for k in np.flatnonzero(np.diff(a)):
                    yield pa.RecordBatch.from_pydict({
                        "slice": pa.array([row * (width // size) + k], pa.int32()),
                        "once": [pack(_bitmap(cells[a[k]:a[k + 1]] - edges[k], size))],
                        "more": [pack(_bitmap(again[b[k]:b[k + 1]] - edges[k], size))]})
    return run


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the rows of each slice; rows come sorted by slice."""
    def row():
        return pa.RecordBatch.from_pydict({"slice": pa.array([current], pa.int32()), "once": [pack(once)],
                                           "more": [pack(more)]})
    current = None
    for batch in batches:
        for k, a, b in zip(*(batch.column(i) for i in range(3))):
            a, b = unpack(a.as_py(), np.uint8), unpack(b.as_py(), np.uint8)
            if k.as_py() != current:
                if current is not None:
                    yield row()
                current, once, more = k.as_py(), a, b
            else:
                more = more | b | (once & a)
                once = once | a
    if current is not None:
        yield row()


def repeated_cells(docs: DataFrame, n: int, width: int) -> np.ndarray:
    """The merged sketch: for each row, one bit per cell that at least two windows share."""
    schema = "slice int, once binary, more binary"
    merged = docs.mapInArrow(_partial_sketches(n, width), schema).repartition("slice").sortWithinPartitions("slice").mapInArrow(
        _merge_slices, schema)
    size = min(width, SLICE_CELLS) // 8
    bits = np.zeros(ROWS * width // 8, np.uint8)
    for k, more in merged.select("slice", "more").toLocalIterator():
        bits[k * size:(k + 1) * size] = unpack(bytes(more), np.uint8)
    return bits


def _candidates(n: int, width: int, sketch, buckets: int):
    """Hash the windows that may be repeated, with the document and the address of each.

    An address is the checksum of the text (high half) and the window's first
    word (low half), so that rows sharing an id but not a text stay apart.
    """
    def repeated(hashes: np.ndarray) -> np.ndarray:
        maybe = np.ones(len(hashes), bool)
        for row in range(ROWS):
            cells = _cells(hashes, row, width).astype(np.int64)
            maybe &= (sketch.value[row * (width // 8) + (cells >> 3)] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
        return maybe

    def packed(found):
        keys, more, doc, at = map(np.concatenate, zip(*found))
        late = _held_earlier(keys, more, doc)
        # A window known to be held earlier need not meet its equals, so a frequent passage fills no single bucket.
        bucket = np.where(late, doc % buckets, (keys % np.uint64(buckets)).astype(np.int64))
        return _by_bucket(bucket, late, keys, more, doc, at)

    def run(batches):
        found, count = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                words = text.split()
                places, hashes = anchors(words, n)
                at = np.flatnonzero(repeated(hashes)[places]) if len(places) else places
                if not len(at):
                    continue
                digests = np.frombuffer(b"".join(map(xxh3_128_digest, word_runs(words, n, at))), np.uint64).reshape(-1, 2)
                found.append((digests[:, 0].copy(), digests[:, 1].astype(np.uint32),
                              np.full(len(at), LAST_ID if doc is None else doc, np.int64), at + (zlib.crc32(text) >> 1 << 32)))
                count += len(at)
                if count >= FLUSH_WINDOWS:
                    yield from packed(found)
                    found, count = [], 0
        if found:
            yield from packed(found)
    return run


def _held_earlier(keys, more, doc) -> np.ndarray:
    """For each window, whether a smaller id among these has it too."""
    order = np.lexsort((doc, more, keys))
    k, m, d = keys[order], more[order], doc[order]
    first = np.ones(len(k), bool)
    first[1:] = (k[1:] != k[:-1]) | (m[1:] != m[:-1])
    starts = np.flatnonzero(first)
    late = np.empty(len(k), bool)
    late[order] = d > np.repeat(d[starts], np.diff(np.append(starts, len(k))))
    return late


def _by_bucket(bucket, late, keys, more, doc, at):
    """Pack windows by bucket. Those already known to be held earlier need no key any more."""
    order = np.lexsort((at, doc, late, bucket))
    bucket, late, keys, more, doc, at = (x[order] for x in (bucket, late, keys, more, doc, at))
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else []
    for a, b in zip(starts, [*starts[1:], len(bucket)]):
        open_ = a + int(np.count_nonzero(~late[a:b]))
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array([bucket[a]], pa.int32()), "keys": [pack(keys[a:open_])], "more": [pack(more[a:open_])],
            "doc": [pack_steps(doc[a:b])], "at": [pack_steps(at[a:b])]})


def _exact_groups(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        parts = []
        for row in table.to_pylist():
            keys, more = unpack(row["keys"], np.uint64), unpack(row["more"], np.uint32)
            parts.append((keys, more, unpack_steps(row["doc"], np.int64), unpack_steps(row["at"], np.int64)))
        doc, at = (np.concatenate([p[i][: len(p[0])] for p in parts]) for i in (2, 3))
        late = _held_earlier(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), doc)
        doc = np.concatenate([doc[late], *(p[2][len(p[0]):] for p in parts)])
        at = np.concatenate([at[late], *(p[3][len(p[0]):] for p in parts)])
        home = doc % buckets
        order = np.lexsort((at, doc, home))
        home, doc, at = home[order], doc[order], at[order]
        starts = np.flatnonzero(np.concatenate([[True], home[1:] != home[:-1]])) if len(home) else []
        spans = list(zip(starts, [*starts[1:], len(home)]))
        return pa.table({"home": pa.array([home[a] for a, _ in spans], pa.int64()),
                         "doc": pa.array([pack_steps(doc[a:b]) for a, b in spans], pa.binary()),
                         "at": pa.array([pack_steps(at[a:b]) for a, b in spans], pa.binary())})
    return run


def _cut(n: int, id_at: int, text_at: int, rejoin: bool, names: list[str]):
    def run(docs: pa.Table, gone: pa.Table) -> pa.Table:
        doc = np.concatenate([np.zeros(0, np.int64), *(unpack_steps(x.as_py(), np.int64) for x in gone.column("doc"))])
        at = np.concatenate([np.zeros(0, np.int64), *(unpack_steps(x.as_py(), np.int64) for x in gone.column("at"))])
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        ids = [LAST_ID if x is None else x for x in docs.column(id_at).to_pylist()]
        lows, highs = np.searchsorted(doc, ids, "left"), np.searchsorted(doc, ids, "right")
        texts, counts, removed = [], [], []
        for low, high, text in zip(lows, highs, docs.column(text_at)):
            text = text.as_py()
            words = (text or "").encode().split()
            drop = np.zeros(len(words) + 1, np.int64)
            if high > low:
                mine = at[low:high]
                mine = mine[mine >> 32 == zlib.crc32(text.encode()) >> 1 if text else []] & 0xFFFFFFFF
                np.add.at(drop, mine, 1)
                np.add.at(drop, mine + n, -1)
            keep = np.cumsum(drop)[:-1] == 0
            lost = len(words) - int(np.count_nonzero(keep))
            if lost or rejoin:
                text = b" ".join(w for w, k in zip(words, keep.tolist()) if k).decode() if text is not None else None
            texts.append(text)
            counts.append(len(words))
            removed.append(lost)
        columns = [docs.column(i) for i in range(len(names))]
        columns[text_at] = pa.array(texts, pa.string())
        return pa.table([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                        names=[*names, "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, n: int = 13, id_col: str = "doc_id", text_col: str = "text",
                             rejoin: bool = False, max_width: int = 1 << 30) -> DataFrame:
    """Return ``docs`` without the words that windows of ``n`` words share with a smaller id.

    Adds ``n_words`` (words of the input text) and ``n_removed``, replacing
    columns of these names. A text that loses nothing stays as it is, unless
    ``rejoin`` asks for words joined by one space everywhere; a text that loses
    words is always joined so. A null text stays null and has no words; a null
    id counts as the largest id. Rows with the same id do not affect each
    other. An empty table gives an empty result.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    docs = docs.select(*names)
    fields = docs.schema.fields
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    width = min(max_width, max(1 << 16, 1 << (size // 8).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(source, n, width))
    buckets = size // BUCKET_BYTES + 1

    packed = source.mapInArrow(_candidates(n, width, sketch, buckets),
                               "bucket int, keys binary, more binary, doc binary, at binary")
    gone = packed.groupBy("bucket").applyInArrow(_exact_groups(buckets), "home long, doc binary, at binary")
    home = F.pmod(F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST_ID))), F.lit(buckets))
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    cut = _cut(n, names.index(id_col), names.index(text_col), rejoin, names)
    return docs.groupBy(home.alias("_home")).cogroup(gone.groupBy("home")).applyInArrow(cut, schema)
