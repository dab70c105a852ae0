"""Readers and sinks: raw files, landing folders, JDBC, tables and profiles."""

import json
from decimal import Decimal

from storelens.plans import staging as stagejobs
from storelens.plans.quality import profile_tables
from storelens.session import fresh_dir
from storelens.sources.sinks import append_table, create_table_if_absent
from storelens.sources.staging import Staging


def test_only_numbers_count_as_budgets(spark):
    # Made-up budget lines.
    lines = ["1-Sales", "2-IT", "3-Empty", "x-None"]
    records = [{"department_id": 1, "budget": True}, {"department_id": 1, "budget": "7.50"}, {"department_id": 1, "budget": "much"},
               {"department_id": 2.9, "budget": 5}, {"department_id": "2.0", "budget": 4}, {"department_id": True, "budget": 9},
               {"department_id": 8, "budget": 1}, {"department_id": 2}]
    landing = spark.createDataFrame(
        [("departments.txt", i + 1, x) for i, x in enumerate(lines)]
        + [("budget_part1.jsonl", i + 1, json.dumps(x)) for i, x in enumerate(records)]
        + [("budget_part1.jsonl", 9, '{"department_id": 1,'), ("budget_part2.json", 1, '[{"department_id": 2, "budget": 1}, 5]')],
        "source string, seq bigint, payload string")
    totals = {r.department_id: r.total_budget for r in stagejobs.load_department_budget(landing).rows.collect()}
    assert totals == {1: Decimal("7.50"), 2: Decimal("5.00")}
    audit = {(r.file, r.position): (r.department_id, r.budget, r.outcome) for r in stagejobs.audit_budget_files(landing).collect()}
    assert [audit["departments.txt", i] for i in (1, 2, 3, 4)] == [
        (1, None, "counted"), (2, None, "counted"), (3, None, "unmatched"), (None, None, "rejected")]
    assert [audit["budget_part1.jsonl", i] for i in range(1, 10)] == [
        (1, None, "no_budget"), (1, Decimal("7.50"), "counted"), (1, None, "no_budget"), (None, Decimal("5.00"), "unmatched"),
        (2, Decimal("4.00"), "counted"), (None, Decimal("9.00"), "unmatched"), (8, Decimal("1.00"), "unmatched"),
        (2, None, "no_budget"), (None, None, "rejected")]
    assert [audit["budget_part2.json", i] for i in (1, 2)] == [(2, Decimal("1.00"), "counted"), (None, None, "rejected")]


def test_table_sinks(spark):
    root = fresh_dir(spark, "test-sinks")
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,)], "x int")
    assert create_table_if_absent(one, f"{root}/t").collect()[0].x == 1
    assert create_table_if_absent(two, f"{root}/t").collect()[0].x == 1
    assert create_table_if_absent(two, f"{root}/t", refresh=True).collect()[0].x == 2
    append_table(one, f"{root}/a")
    assert append_table(one, f"{root}/a").count() == 2


def test_profile_counts_rows_and_columns(spark, data_root):
    stg = Staging.from_path(spark, f"{data_root}/odd")
    prof = profile_tables({"Invoice": stg.invoice, "genre": stg.genre}).collect()
    inv = [r for r in prof if r.table_name == "invoice"]
    assert [r.column_name for r in sorted(inv, key=lambda r: r.position)] == stg.invoice.columns
    assert {r.row_count for r in inv} == {stg.invoice.count()}
    assert {r.data_type for r in inv if r.column_name == "total"} == {"decimal(18,2)"}


def test_sizing_scales_partitions_with_the_shuffle():
    from storelens.session import sizing
    mib = 1024 ** 2
    small = sizing(10 * mib, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    large = sizing(2 * 1024 ** 4, cores=1000)
    assert large["spark.sql.shuffle.partitions"] == str(2 * 1024 ** 4 // (256 * mib))
    assert large["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 * mib)
    assert large["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"] == str(1024 * mib)
    huge = sizing(40 * 1024 ** 4, cores=4000)
    assert huge["spark.sql.shuffle.partitions"] == "163840"
    assert sizing(2 * 1024 ** 4, cores=4000)["spark.sql.shuffle.partitions"] == "12000"


def test_reports_bound_the_data_of_a_task(spark, tmp_path):
    from storelens import jobs

    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    plain, tuned = spark.newSession(), spark.newSession()
    tuned.conf.set(size, "1234567")
    for session in (plain, tuned):
        jobs.warehouse(session, "", warehouse_dir=str(tmp_path))
    assert int(plain.conf.get(size)) == 16 * 1024 ** 2
    assert tuned.conf.get(size) == "1234567"


def test_tasks_do_not_grow_where_a_session_has_few_partitions(spark, tmp_path):
    from storelens import jobs

    first, usual = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.shuffle.partitions"
    few, tuned = spark.newSession(), spark.newSession()
    few.conf.set(usual, "24")
    tuned.conf.set(first, "50")
    for session in (few, tuned):
        jobs.warehouse(session, "", warehouse_dir=str(tmp_path))
    assert (few.conf.get(first), few.conf.get(usual)) == ("200", "24")
    assert tuned.conf.get(first) == "50"
    few.conf.set(usual, "1000")
    jobs.warehouse(few, "", warehouse_dir=str(tmp_path))
    assert few.conf.get(first, None) in (None, "1000")
