"""Byte-level BPE over a corpus, encoding each distinct word once.

1. Texts are cut into pre-tokens by the vocabulary's split pattern. Each task
   numbers its distinct pre-tokens and keeps every text as numbers, which hold
   the positions.
2. The distinct pre-tokens of all tasks are shuffled by word, so equal words
   meet and are encoded once.
3. Their ids go back to the tasks' numbered texts and are put in place.

One row per distinct word and task crosses the network instead of one per
occurrence. Decoding looks each id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from storelens.llm.storage import pack, shuffle_width, unpack

#: How texts are split for the vocabularies in TOKENIZER_DIR.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that a task numbers together, in characters.
CHUNK_CHARS = 12_000_000


def default_vocabulary() -> str:
    """Path of the 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    """A rank file: a line per token with its bytes in base 64 and its id."""
    with open(path, "rb") as f:
        return f.read()


def token_bytes(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _word_encoder(ranks: bytes) -> tiktoken.Encoding:
    """An encoder that takes each string it is given as one pre-token."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=token_bytes(ranks), special_tokens={})


def _pack_numbers(codes: np.ndarray) -> bytes:
    """Pack small integers with equal-valued bytes side by side."""
    return pack(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T)


def _unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpack(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _number_words(pattern: str, buckets: int, texts: bool):
    """Number the words of each chunk of texts; give the numbered ``texts``, or else the distinct words by bucket."""
    split = regex.compile(pattern).findall

    def chunk(number, ids, counts, codes, words):
        # The name of a chunk depends on its words, so that only what was numbered alike meets again.
        number = xxh3_64_intdigest("\0".join([str(number), *words])) - (1 << 63)
        bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int64, len(words))
        order = np.argsort(bucket, kind="stable")
        names = list(words)
        if texts:
            return pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([_pack_numbers(np.array(counts, np.int64))], pa.binary()),
                pa.array([_pack_numbers(np.concatenate([np.zeros(0, np.int64), *codes]))], pa.binary()),
                pa.array([_pack_numbers(order)], pa.binary()),
            ], names=["chunk", "ids", "counts", "codes", "word_order"])
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(edges))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(full), number)), pa.array(full, pa.int32()),
            pa.array([[names[i] for i in order[edges[k]:edges[k + 1]]] for k in full], pa.list_(pa.string())),
        ], names=["chunk", "bucket", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh():
            words = defaultdict()
            words.default_factory = words.__len__
            return [], [], [], words
        number = TaskContext.get().partitionId() << 32
        ids, counts, codes, words = fresh()
        chars = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                found = split(text)
                ids.append(doc)
                counts.append(len(found))
                codes.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                chars += len(text)
                if chars >= CHUNK_CHARS:
                    yield chunk(number, ids, counts, codes, words)
                    ids, counts, codes, words = fresh()
                    number, chars = number + 1, 0
        if ids:
            yield chunk(number, ids, counts, codes, words)
    return run


def _encode_words(ranks):
    def run(table: pa.Table) -> pa.Table:
        encode = _word_encoder(ranks.value).encode_ordinary
        known: dict[str, list[int]] = {}
        ids, sizes = [], []
        for words in table.column("words"):
            found = []
            for word in words.as_py():
                got = known.get(word)
                if got is None:
                    got = known[word] = encode(word)
                found.append(got)
            sizes.append(_pack_numbers(np.fromiter(map(len, found), np.int64, len(found))))
            ids.append(_pack_numbers(np.array([i for got in found for i in got], np.int64)))
        return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"),
                         "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary())})
    return run


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of ``flat`` at ``starts`` with ``sizes``, one after another."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _put_in_place(texts: pa.Table, encoded: pa.Table) -> pa.Table:
    if not len(texts):
        raise ValueError("The documents changed between two readings; store them before encoding.")
    rows = sorted(encoded.to_pylist(), key=lambda r: r["bucket"])
    none = np.zeros(0, np.int64)
    sizes = np.concatenate([none, *(_unpack_numbers(r["sizes"]) for r in rows)])
    flat = np.concatenate([none, *(_unpack_numbers(r["ids"]) for r in rows)]).astype(np.int32)
    text = texts.to_pylist()[0]
    order, codes = _unpack_numbers(text["word_order"]), _unpack_numbers(text["codes"])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    if len(order) != len(sizes):
        raise ValueError("The documents changed between two readings; store them before encoding.")
    codes = place[codes]
    starts = np.cumsum(sizes) - sizes
    ids = _gather(flat, starts[codes], sizes[codes])
    word_ends = np.concatenate([[0], np.cumsum(sizes[codes])])
    ends = word_ends[np.concatenate([[0], np.cumsum(_unpack_numbers(text["counts"]))])]
    return pa.table({"doc_id": pa.array(text["ids"], pa.int64()),
                     "n_tokens": pa.array(np.diff(ends), pa.int64()),
                     "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))})


def encode(docs: DataFrame, vocabulary: str | None = None, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the token ``ids`` of every whole text.

    ``vocabulary`` is the path of a rank file, read once where the job starts.
    A null or empty text has no tokens. Every row of ``docs`` gives one row,
    repeated or null ids included. ``docs`` is read twice, which costs less than
    keeping the numbered texts; it must give the same rows in the same order, as
    a table does. The job fails if it does not.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary or default_vocabulary()))
    source, buckets = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), shuffle_width(docs)
    words = source.mapInArrow(_number_words(pattern, buckets, False), "chunk long, bucket int, words array<string>")
    encoded = words.groupBy("bucket").applyInArrow(_encode_words(ranks), "chunk long, bucket int, sizes binary, ids binary")
    numbered = source.mapInArrow(_number_words(pattern, buckets, True),
                                 "chunk long, ids array<long>, counts binary, codes binary, word_order binary")
    return numbered.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(
        _put_in_place, "doc_id long, n_tokens long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the tokens in ``ids_col`` stand for.

    Ids without tokens of their own fail. A null list decodes to null.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary or default_vocabulary()))
    encoded = encoded.select(*(c for c in encoded.columns if c != "decoded"))
    at = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks.value)
        table = pa.array(sorted(tokens, key=tokens.get), pa.large_binary())
        for batch in batches:
            lists = batch.column(at)
            found = table.take(lists.values)
            edges = np.frombuffer(found.buffers()[1], np.int64)[found.offset:][: len(found) + 1]
            data = found.buffers()[2]
            ends = edges[lists.offsets.to_numpy()] if len(edges) else np.zeros(len(lists) + 1, np.int64)
            texts = [data[a:b].to_pybytes() if ok else None for a, b, ok in
                     zip(ends[:-1].tolist(), ends[1:].tolist(), lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])
    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(b"")).schema)
