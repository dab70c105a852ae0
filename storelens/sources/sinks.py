"""Table sinks. Tables are Parquet folders on shared storage, optionally also
registered under a name in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.session import fresh_dir, path_exists


def _register(spark: SparkSession, name: str | None, path: str) -> None:
    if not name:
        return
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.', 1)[0]}`")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def write_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table.

    A table that is already there stays readable until the new one is complete,
    also when the run stops, and ``df`` may read from it. It is then renamed to
    ``<path>-replaced-<id>``, for the owner of the folder to remove.
    """
    spark = df.sparkSession
    if not path_exists(spark, path, marker=False):
        df.write.parquet(path)
    else:
        parent, _, last = path.rstrip("/").rpartition("/")
        fresh = fresh_dir(spark, f"{last}-new", parent)
        df.write.parquet(fresh)
        aside = fresh_dir(spark, f"{last}-replaced", parent)
        _rename(spark, path, aside)
        try:
            _rename(spark, fresh, path)
        except Exception:
            _rename(spark, aside, path)
            raise
    _register(spark, name, path)
    return spark.read.parquet(path)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (old, new))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"cannot rename {old} to {new}")


def append_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Append rows to the table at ``path``, creating it if needed; no de-duplication.

    Spark's commit protocol publishes a job's files only when all its tasks
    succeed, so a failed append adds nothing.
    """
    df.write.mode("append").parquet(path)
    _register(df.sparkSession, name, path)
    return df.sparkSession.read.parquet(path)


def create_table_if_absent(df: DataFrame, path: str, refresh: bool = False, name: str | None = None) -> DataFrame:
    """Store ``df`` at ``path`` unless a table is already there; ``refresh`` replaces it as ``write_table`` does."""
    spark = df.sparkSession
    if refresh or not path_exists(spark, path):
        return write_table(df, path, name)
    _register(spark, name, path)
    return spark.read.parquet(path)


def create_catalog_table_if_absent(df: DataFrame, path: str, name: str, refresh: bool = False,
                                   bucket_keys: tuple[str, ...] = (), buckets: int | None = None) -> DataFrame:
    """Store ``df`` at ``path`` as catalog table ``name`` unless it exists; ``refresh`` overwrites.

    With ``bucket_keys`` the rows are hashed into ``buckets`` files per write
    and sorted by the keys inside each. Two tables bucketed the same way on
    their join key are joined bucket by bucket, with no shuffle of either
    side. The bucket layout lives in the catalog, so it needs a catalog that
    outlives the session (a metastore) to help later sessions.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.', 1)[0]}`")
    if refresh or not spark.catalog.tableExists(name):
        writer = df.write.mode("overwrite").option("path", path).format("parquet")
        if bucket_keys:
            # Hash partitioning on the keys matches the bucket hash, so each
            # task writes exactly one bucket file.
            writer = df.repartition(buckets, *bucket_keys).write.mode("overwrite").option("path", path) \
                .format("parquet").bucketBy(buckets, *bucket_keys).sortBy(*bucket_keys)
        writer.saveAsTable(name)
    return spark.table(name)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when there is none."""
    return spark.read.parquet(path) if path_exists(spark, path) else None
