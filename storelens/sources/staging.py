"""The staging area: one Parquet table per source table, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from storelens.schemas import STAGING

STAGING_TABLES = tuple(STAGING)


@dataclass
class Staging:
    """Lazy access to the staging tables.

    ``tables`` maps a table name to a DataFrame. Tables read from a folder are
    scanned lazily, so a job touches only the tables and columns it uses and
    Parquet pushes its filters down.
    """

    spark: SparkSession
    base_dir: str | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_path(cls, spark: SparkSession, base_dir: str) -> "Staging":
        return cls(spark, base_dir.rstrip("/"))

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Staging":
        return cls(spark, None, dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self.base_dir is None:
                raise KeyError(f"staging table {name!r} was not supplied")
            reader = self.spark.read
            if name in STAGING:
                reader = reader.schema(STAGING[name])
            self.tables[name] = reader.parquet(f"{self.base_dir}/{name}.parquet")
        return self.tables[name]

    def with_tables(self, **frames: DataFrame) -> "Staging":
        """A copy of this staging area with some tables replaced."""
        return Staging(self.spark, self.base_dir, {**self.tables, **frames})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "base_dir", "tables"):
            raise AttributeError(name)
        return self.table(name)
