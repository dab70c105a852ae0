"""Publish a set of reports that all come from the same data.

Every run writes into a folder of its own, first the warehouse, then the
reports. Readers follow the newest entry in ``published``, which a run adds as
its last step. So they see all reports of one complete run: never a mixture,
and nothing of a run that stopped.

Layout below the root:

* ``<run>/warehouse/<table>`` and ``<run>/reports/<name>``;
* ``published/<run>``  the names and row counts of the run's reports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens.session import committed_folders, fresh_dir

COUNTS = "report_name string, row_count bigint"


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete run below ``root``."""
    runs = committed_folders(spark, f"{root}/published")
    return f"{root}/{runs[-1]}" if runs else None


def published_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Report ``name`` of the newest complete run."""
    run = latest_run(spark, root)
    if run is None:
        raise ValueError(f"no complete run below {root}")
    return spark.read.parquet(f"{run}/reports/{name}")


def publish(spark: SparkSession, root: str, build: Callable[[str], object],
            reports: Mapping[str, Callable[[str], DataFrame]], at_once: int = 4) -> DataFrame:
    """Build a warehouse and publish ``reports`` from it; returns ``report_name`` and ``row_count``.

    ``build`` and every report take the warehouse folder. Up to ``at_once``
    reports are computed together, since most of them end in a few small tasks.
    """
    last = latest_run(spark, root)
    number = int(last.rpartition("/")[2].split("-")[1]) + 1 if last else 1
    run = fresh_dir(spark, f"run-{number:08d}", root)
    build(f"{run}/warehouse")

    def store(name: str) -> tuple[str, int]:
        path = f"{run}/reports/{name}"
        reports[name](f"{run}/warehouse").write.parquet(path)
        return name, spark.read.parquet(path).agg(F.count("*")).first()[0]

    with ThreadPoolExecutor(at_once) as pool:
        counts = list(pool.map(store, reports))
    entry = f"{root}/published/{run.rpartition('/')[2]}"
    spark.createDataFrame(counts, COUNTS).coalesce(1).write.parquet(entry)
    return spark.read.schema(COUNTS).parquet(entry)
