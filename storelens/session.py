"""Session helpers: a tuned SparkSession and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def get_session(master: str | None = None, app_name: str = "storelens",
                shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a SparkSession configured for the store jobs.

    Adaptive execution re-plans joins and partition counts from runtime sizes:
    small sides are broadcast only when their measured size is under the
    threshold, and skewed join partitions (the hit track, the busiest customer)
    are split. Sessions that already exist keep their settings except the SQL
    confs given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state lives in RocksDB on executor disk, not in the JVM
        # heap, and each checkpoint uploads only the changes since the last one.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing(shuffle_bytes: int, cores: int, partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Scan and shuffle settings for a cluster of ``cores`` task slots whose largest
    shuffle carries about ``shuffle_bytes``.

    The initial shuffle partition count gives partitions of about
    ``partition_bytes`` (at least three waves of tasks). Adaptive execution merges partitions that come out
    smaller, so starting high costs little, while a count that is too low
    cannot be raised at runtime except for skewed joins. Scan splits use the
    same size, and a join partition counts as skewed at four times it.
    Pass the result as ``get_session(**sizing(...))``.
    """
    wanted = -(-shuffle_bytes // partition_bytes)
    partitions = max(wanted, 3 * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


#: Shuffled bytes that one task of a report takes. Sales rows shrink to a twentieth or less in a shuffle,
#: so Spark's own 64 MB fill one or two GB of memory when a task sorts and groups them.
TASK_BYTES = 16 * 1024 ** 2
#: Partitions that a shuffle starts with at least. Up to 200, Spark writes them without holding the rows in memory.
FIRST_PARTITIONS = 200


def bound_tasks(spark: SparkSession) -> None:
    """Keep the shuffled data of a task near ``TASK_BYTES``, where the session has no sizes of its own.

    Spark merges small shuffle partitions up to this size, and splits larger
    ones in joins when a busy key, such as a hit track, makes them stand out.
    It cannot split others, so a session with few shuffle partitions starts
    with ``FIRST_PARTITIONS``, or its tasks would grow with the tables.
    """
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(first, None) in (None, str(FIRST_PARTITIONS)):
        # Unset again for a session that has since asked for more.
        if int(spark.conf.get("spark.sql.shuffle.partitions")) < FIRST_PARTITIONS:
            spark.conf.set(first, str(FIRST_PARTITIONS))
        else:
            spark.conf.unset(first)
    for key in ("advisoryPartitionSizeInBytes", "skewJoin.skewedPartitionThresholdInBytes"):
        if spark.conf.get(f"spark.sql.adaptive.{key}", None) is None:
            spark.conf.set(f"spark.sql.adaptive.{key}", str(TASK_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and all
    intermediate tables of the jobs go there. Only when it is unset (a local
    run or a test) is a private folder created and registered.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"Set {CHECKPOINT_CONF} to a folder that all executors share.")
        path = tempfile.mkdtemp(prefix="storelens-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """A new, unused folder below ``parent`` or else the shared folder, for one run of one job."""
    return f"{parent or shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str, marker: bool = True) -> bool:
    """True when ``path`` holds a committed Parquet table (or, without ``marker``, any folder).

    Asks the file system that Spark would use for ``path``; its errors surface.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS" if marker else path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed Parquet tables directly below ``path``, sorted; none if ``path`` is missing."""
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = root.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(root)
    return sorted(status.getPath().getParent().getName() for status in found or [])
