"""The stored warehouse: build once, report from it, leave or refresh existing tables."""

from pyspark.sql import functions as F

from storelens import jobs
from storelens.plans.warehouse import WAREHOUSE_TABLES
from storelens.session import fresh_dir
from tests.conftest import rows

REPORTS = ["seasonal_top_genres", "country_genre_share", "recommend_tracks", "artist_growth_potential",
           "employee_yoy_growth", "top_customers", "playlist_extremes_with_empty"]


def test_reports_from_stored_warehouse_equal_lazy_ones(spark, data_root):
    folder = f"{data_root}/odd"
    root = fresh_dir(spark, "test-dwh")
    counts = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, folder, root).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    for name in REPORTS:
        stored = getattr(jobs, name)(spark, folder, warehouse_dir=root).collect()
        assert rows(stored) == rows(getattr(jobs, name)(spark, folder).collect()), name


def test_existing_tables_are_left_unless_refreshed(spark, data_root):
    root = fresh_dir(spark, "test-dwh-refresh")
    small = f"{data_root}/sf0.001"
    first = jobs.build_fact_invoice(spark, small, root).count()
    again = jobs.build_fact_invoice(spark, f"{data_root}/odd", root).count()
    assert again == first
    refreshed = jobs.build_fact_invoice(spark, f"{data_root}/odd", root, refresh=True).count()
    assert refreshed == spark.read.parquet(f"{data_root}/odd/invoice.parquet").count()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/odd"
    w = jobs.warehouse(spark, folder)
    shuffled = jobs.warehouse(spark, folder)
    shuffled.tables = {n: w.table(n).repartition(11, F.rand(3)) for n in WAREHOUSE_TABLES}
    from storelens.plans import reports
    for fn in (reports.seasonal_top_genres, reports.monthly_sales, reports.country_customer_summary):
        assert rows(fn(shuffled).collect()) == rows(fn(w).collect())


def test_bucketed_catalog_warehouse_joins_facts_without_shuffle(spark, data_root):
    from storelens.plans import reports
    from storelens.plans.warehouse import Warehouse
    folder = f"{data_root}/odd"
    root = fresh_dir(spark, "test-dwh-bucketed")
    counts = {r.table_name: r.row_count for r in
              jobs.build_warehouse(spark, folder, root, database="dwh_bucketed", buckets=6).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED dwh_bucketed.fact_invoiceline").collect()}
    assert detail["Num Buckets"] == "6"
    wh = Warehouse.from_catalog(spark, "dwh_bucketed")
    saved = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in saved:
            spark.conf.set(k, "-1")
        joined = wh.fact_invoiceline.join(wh.fact_invoice, "invoiceid")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == wh.fact_invoiceline.join(wh.fact_invoice.select("invoiceid"), "invoiceid").count()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    lazy = jobs.warehouse(spark, folder)
    for fn in (reports.country_genre_share, reports.track_sales, reports.monthly_sales):
        assert rows(fn(wh).collect()) == rows(fn(lazy).collect())
