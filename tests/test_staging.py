"""Staging loads on small landing tables built here, including malformed input."""

import datetime as dt
import itertools
import time
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from storelens import jobs
from storelens.plans import staging as stagejobs
from storelens.schemas import STAGING, EXCHANGE_RATES
from storelens.session import fresh_dir
from storelens.sources.rate_service import ask_rates
from storelens.sources.sinks import read_table

TS = dt.datetime(2025, 1, 2, 8, 0)


def landing(spark, records):
    rows = [(i, src, seq, rd, status, payload, ts or TS)
            for i, (src, seq, rd, status, payload, ts) in enumerate(records)]
    return spark.createDataFrame(rows, STAGING["raw_landing"])


def dept(seq, payload):
    return ("departments.txt", seq, None, None, payload, None)


def test_department_budget_stacks_both_files(spark):
    df = landing(spark, [
        dept(1, "department_id-department_name"), dept(2, "1-Sales"), dept(3, "2-IT"), dept(4, ""),
        dept(5, " 5-Research-Development "), dept(6, "x-Unassigned"), dept(7, "nodash"),
        ("budget_part1.jsonl", 1, None, None, '{"sub_dep_id": 1, "department_id": 1, "budget": 100}', None),
        ("budget_part1.jsonl", 2, None, None, '{"sub_dep_id": 9, "department_id": 9, "budget": 5}', None),
        ("budget_part1.jsonl", 3, None, None, '{"sub_dep_id": 3, "department_id": "5", "budget": "12.50"}', None),
        ("budget_part1.jsonl", 4, None, None, '{"sub_dep_id": 4, "department_id": 5, "budget": null}', None),
        ("budget_part1.jsonl", 5, None, None, '{"sub_dep_id": 5, "department_id":', None),
        ("budget_part2.json", 1, None, None, '[{"sub_dep_id": 1, "department_id": 1, "budget": 100}, 7]', None),
    ])
    parsed = stagejobs.load_department_budget(df)
    got = sorted(tuple(r) for r in parsed.rows.collect())
    assert got == [(1, "Sales", Decimal("200.00")), (5, "Research-Development", Decimal("12.50"))]
    reasons = sorted((r.source, r.seq, r.reason) for r in parsed.rejects.collect())
    assert [(s, q) for s, q, _ in reasons] == [("budget_part1.jsonl", 5), ("budget_part2.json", 1),
                                              ("departments.txt", 6), ("departments.txt", 7)]


def rate(day, seq, status, body, ts=None):
    return ("rates_api", seq, day, status, body, ts)


def test_rates_and_audit(spark):
    d = [dt.date(2024, 1, i) for i in range(1, 6)]
    df = landing(spark, [
        rate(d[0], 1, 200, '{"data": {"ILS": 3.5}}'),
        rate(d[1], 1, 429, '{"message": "slow down"}'),
        rate(d[2], 1, 200, '{"data": {}}'),
        rate(d[3], 1, 200, '{"data": {"ILS": 0}}'),
        rate(d[4], 1, 500, "<html>", dt.datetime(2025, 1, 2, 8)),
        rate(d[4], 2, 200, '{"data": {"ILS": 3.7}}', dt.datetime(2025, 1, 2, 9)),
    ])
    dates = spark.createDataFrame([(x,) for x in d], "date date")
    chosen = stagejobs.chosen_responses(stagejobs.rate_responses(df), dates)
    rates = sorted((r.date.date(), r.rate) for r in stagejobs.rates_from_responses(chosen).collect())
    assert rates == [(d[0], Decimal("3.5")), (d[3], Decimal("0")), (d[4], Decimal("3.7"))]
    audit = sorted((r.date, r.issue) for r in stagejobs.audit_rates(chosen).collect())
    assert audit == [(d[1], "http_error"), (d[2], "missing_rate"), (d[3], "non_positive")]


def test_rate_load_is_idempotent(spark, data_root):
    from storelens import jobs
    folder = f"{data_root}/sf0.001"
    root = fresh_dir(spark, "test-rates")
    first = jobs.load_exchange_rates(spark, folder, root).count()
    second = jobs.load_exchange_rates(spark, folder, root).count()
    assert first == second > 0
    stored = read_table(spark, f"{root}/exchange_rates")
    assert stored.schema == EXCHANGE_RATES or stored.columns == ["date", "currency", "rate"]
    assert stored.groupBy("date").count().where("count > 1").count() == 0
    missing = jobs.missing_rate_dates(spark, folder, root)
    audit_dates = {r.date for r in jobs.audit_exchange_rates(spark, folder, root).collect()}
    no_response = jobs.invoice_rate_dates(spark, folder).join(
        jobs.staging(spark, folder).raw_landing.where("source = 'rates_api'")
        .selectExpr("request_date AS date"), "date", "left_anti")
    assert {r.date for r in missing.collect()} == (audit_dates - {
        r.date for r in jobs.audit_exchange_rates(spark, folder, root).where("issue = 'non_positive'").collect()}
    ) | {r.date for r in no_response.collect()}


def test_latest_invoiceline_takes_the_correction(spark):
    schema = STAGING["invoiceline"]
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([(1, 10, 5, Decimal("0.99"), 1, t1), (1, 10, 5, Decimal("0.99"), 1, t1),
                                (1, 10, 5, Decimal("0.50"), 2, t2), (2, 10, None, None, None, t1)], schema)
    got = sorted(tuple(r) for r in stagejobs.latest_invoicelines(df).collect())
    assert got == [(1, 10, 5, Decimal("0.50"), 2, t2), (2, 10, None, None, None, t1)]


def test_responses_that_land_later_are_loaded(spark, data_root):
    whole = f"{data_root}/odd"
    base = fresh_dir(spark, "test-late-rates")
    for part, landed in (("early", F.col("landing_id") % 3 == 0), ("all", F.lit(True))):
        spark.read.parquet(f"{whole}/raw_landing.parquet").where(landed).write.parquet(f"{base}/{part}/raw_landing.parquet")
        spark.read.parquet(f"{whole}/invoice.parquet").write.parquet(f"{base}/{part}/invoice.parquet")
    jobs.load_exchange_rates(spark, f"{base}/early", f"{base}/out").collect()
    first = jobs.load_exchange_rates(spark, f"{base}/all", f"{base}/out")
    again = jobs.load_exchange_rates(spark, f"{base}/all", f"{base}/out")
    fresh = jobs.load_exchange_rates(spark, f"{base}/all", f"{base}/new")
    assert first.count() == again.count() == fresh.count()
    assert {r.date for r in again.collect()} == {r.date for r in fresh.collect()}


def test_fetched_rates_are_stored_once_and_asked_again_only_when_missing(spark, tmp_path):
    days = [dt.date(2024, 1, i) for i in range(1, 6)]
    invoices = [(i, 1, dt.datetime(2024, 1, i), None, Decimal(1), TS) for i in range(1, 6)]
    spark.createDataFrame(invoices, STAGING["invoice"]).write.parquet(f"{tmp_path}/staging/invoice.parquet")
    # Made-up answers of a rate service; the fourth date's call fails and the fifth has no answer.
    answers = {days[0]: (200, '{"data": {"ILS": 3.5}}'), days[1]: (500, "busy"), days[2]: (200, '{"data": {}}')}

    def service(date):
        if date == days[3]:
            raise TimeoutError("no connection")
        return answers.get(date)

    root = f"{tmp_path}/stg"
    got = sorted(map(tuple, jobs.fetch_missing_rates(spark, f"{tmp_path}/staging", service, root).collect()))
    assert got == [(days[0], 200, Decimal("3.5"), "stored"), (days[1], 500, None, "http_error"),
                   (days[2], 200, None, "missing_rate"), (days[3], None, None, "no_response"),
                   (days[4], None, None, "no_response")]

    again = jobs.fetch_missing_rates(spark, f"{tmp_path}/staging", lambda date: (200, '{"data": {"ILS": 0}}'), root)
    assert sorted(r.date for r in again.collect()) == days[1:]
    stored = read_table(spark, f"{root}/exchange_rates")
    assert sorted((r.date.day, r.rate) for r in stored.collect()) == [(1, Decimal("3.5"))] + [
        (d, Decimal(0)) for d in range(2, 6)]


def test_database_load_repeats_budgets_and_keeps_rates_single(spark, data_root):
    folder, url = f"{data_root}/sf0.001", "jdbc:derby:memory:staging_load_test;create=true"
    budgets = stagejobs.load_department_budget(jobs.staging(spark, folder).raw_landing).rows.count()
    rates = jobs.load_exchange_rates(spark, folder).agg(F.count("*"), F.sum("rate")).first()
    for run in (1, 2):
        got = {r.table_name: r for r in jobs.load_staging_database(spark, folder, url).collect()}
        assert got["department_budget"].row_count == run * budgets
        assert (got["exchange_rates"].row_count, got["exchange_rates"].amount_total) == tuple(rates)


def test_the_service_sees_few_calls_at_once_and_one_retry(spark, tmp_path):
    # A made-up service that notes when a call starts and ends; dates of even days fail.
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(30)]

    def service(date):
        (tmp_path / f"{date}-{time.time_ns()}-in").touch()
        time.sleep(0.02)
        (tmp_path / f"{date}-{time.time_ns()}-out").touch()
        if date.day % 4 == 0:
            raise OSError("no connection")
        return (503, "later") if date.day % 2 == 0 else (200, "{}")

    asked = ask_rates(spark.createDataFrame([(d,) for d in days], "date date"), service, at_once=2, wait=0.01)
    assert {r.date: (r.answered, r.status_code) for r in asked.collect()} == {
        d: (False, None) if d.day % 4 == 0 else (True, 503 if d.day % 2 == 0 else 200) for d in days}
    events = sorted((int(f.name.split("-")[3]), 1 if f.name.endswith("in") else -1) for f in tmp_path.iterdir())
    assert 1 <= max(itertools.accumulate(step for _, step in events)) <= 2
    calls = Counter(f.name[:10] for f in tmp_path.iterdir() if f.name.endswith("in"))
    assert calls == {str(d): 2 if d.day % 2 == 0 else 1 for d in days}
