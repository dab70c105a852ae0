"""Intermediate tables in the cluster's shared folder, and packed arrays."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storelens.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return it as read back.

    Later steps then start from committed files, which survive lost executors
    and have a known size, so Spark can choose join strategies from it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_by(df: DataFrame, column: str, buckets: int, label: str) -> Iterator[DataFrame]:
    """Like ``stored``, hashed by ``column`` into ``buckets`` files, for steps that group by it again and again.

    Spark then moves only what meets these rows, never the rows. It knows the
    layout from the session's catalog, where the table has an entry of its own
    until the block ends. The files stay.
    """
    path = fresh_dir(df.sparkSession, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(buckets, column).write.bucketBy(buckets, column).option("path", path).saveAsTable(name, format="parquet")
    try:
        yield df.sparkSession.table(name)
    finally:
        df.sparkSession.sql(f"DROP TABLE {name}")


def shuffle_width(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which the user sizes to the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(array: np.ndarray) -> bytes:
    """Compress an array, keeping its length in front."""
    raw = np.ascontiguousarray(array).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(data: bytes, dtype) -> np.ndarray:
    """The array that ``pack`` compressed."""
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b"", dtype)


def pack_steps(array: np.ndarray) -> bytes:
    """Compress the differences between neighbours: small for nearly sorted integers."""
    return pack(np.diff(array, prepend=array.dtype.type(0)))


def unpack_steps(data: bytes, dtype) -> np.ndarray:
    return np.cumsum(unpack(data, dtype), dtype=dtype)
