"""Tables and reports stay readable while new ones are written, and after a stopped run."""

import pytest
from pyspark.sql import functions as F

from storelens import jobs
from storelens.plans.publish import latest_run, publish, published_report
from storelens.session import fresh_dir
from storelens.sources.sinks import write_table


def test_a_stopped_write_leaves_the_old_table(spark):
    path = f"{fresh_dir(spark, 'test-swap')}/t"
    write_table(spark.range(5), path)
    with pytest.raises(Exception, match="stopped"):
        write_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    # A table can be written from itself.
    assert write_table(spark.read.parquet(path).where("id > 1"), path).count() == 3


def test_readers_see_only_complete_runs(spark):
    root = fresh_dir(spark, "test-publish")
    build = lambda n: lambda path: spark.range(n).write.parquet(f"{path}/t")
    some = {"big": lambda path: spark.read.parquet(f"{path}/t").where("id > 2"), "none": lambda path: spark.read.parquet(f"{path}/t").where("id < 0")}
    assert latest_run(spark, root) is None
    assert sorted(map(tuple, publish(spark, root, build(10), some).collect())) == [("big", 7), ("none", 0)]
    broken = some | {"broken": lambda path: spark.read.parquet(f"{path}/missing")}
    with pytest.raises(Exception, match="missing"):
        publish(spark, root, build(20), broken)
    assert published_report(spark, root, "big").count() == 7 and published_report(spark, root, "none").columns == ["id"]
    publish(spark, root, build(20), some)
    assert published_report(spark, root, "big").count() == 17


def test_published_reports_are_those_of_the_jobs(spark, data_root):
    root, folder = fresh_dir(spark, "test-nightly"), f"{data_root}/odd"
    counts = {r.report_name: r.row_count for r in jobs.publish_reports(spark, folder, root).collect()}
    assert len(counts) == 15
    for name in ("top_customers", "country_genre_share", "monthly_sales", "recommend_tracks"):
        alone, stored = getattr(jobs, name)(spark, folder), published_report(spark, root, name)
        assert stored.columns == alone.columns and stored.exceptAll(alone).isEmpty() and counts[name] == alone.count()
