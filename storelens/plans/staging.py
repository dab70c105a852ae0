"""Staging loads: department budgets from raw files, exchange rates from raw responses.

Raw inputs arrive in a landing table with one row per text line or response
(``source``, ``seq``, ``payload``, ...). Parsing uses Spark's JSON variant
functions, so malformed lines are detected per row on the executors and sent to
a quarantine frame instead of failing the job or vanishing silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from storelens.functions import json_rate, split_fields
from storelens.operators import flag_membership
from storelens.schemas import MONEY

DEPARTMENT_SOURCE = "departments.txt"
BUDGET_LINES_SOURCE = "budget_part1.jsonl"
BUDGET_DOCUMENT_SOURCE = "budget_part2.json"
RATES_SOURCE = "rates_api"
# Header line of the department file.
DEPARTMENT_HEADER = "department_id-department_name"


@dataclass
class Parsed:
    """Rows that parsed and the lines or records that were rejected."""

    rows: DataFrame
    rejects: DataFrame


def _reject(df: DataFrame, reason, item=None) -> DataFrame:
    return df.select("source", "seq", (item if item is not None else F.lit(None)).cast("int").alias("item"),
                     F.col("payload"), reason.alias("reason"))


def parse_department_lines(lines: DataFrame) -> Parsed:
    """Parse department file lines into ``department_id, department_name, seq``.

    The header and blank lines are skipped. A line is split at its first '-'
    only, so names may contain '-'. The trimmed id must be an integer, else the
    line is rejected; the name is the trimmed rest.
    """
    text = F.trim(F.col("payload"))
    body = lines.where(F.col("source") == DEPARTMENT_SOURCE).where(
        F.col("payload").isNotNull() & (text != "") & (F.lower(text) != DEPARTMENT_HEADER))
    id_text, name = split_fields(F.col("payload"), "-", ["id_text", "name"])
    fields = body.select("source", "seq", "payload", F.trim(id_text).alias("id_text"),
                         F.trim(name).alias("name"))
    fields = fields.withColumn("department_id", F.col("id_text").try_cast("bigint"))
    reason = (F.when(F.col("name").isNull(), F.lit("no separator"))
              .when(F.col("department_id").isNull(), F.lit("id is not an integer")))
    tagged = fields.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select(
        "department_id", F.col("name").alias("department_name"), "seq")
    return Parsed(rows, _reject(tagged.where(F.col("reason").isNotNull()), F.col("reason")))


def _number(rec, path, dtype):
    """A JSON number or numeric string; anything else, such as ``true``, is null."""
    return F.when(F.schema_of_variant(F.try_variant_get(rec, path, "variant")) != "BOOLEAN", F.try_variant_get(rec, path, dtype))


def _whole_number(rec, path):
    value = _number(rec, path, "decimal(38,18)")
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def _budget_fields(rec):
    return [_whole_number(rec, "$.sub_dep_id").alias("sub_dep_id"),
            F.try_variant_get(rec, "$.sub_dep_name", "string").alias("sub_dep_name"),
            _whole_number(rec, "$.department_id").alias("department_id"),
            _number(rec, "$.budget", "decimal(18,2)").alias("budget")]


def _is_object(v):
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parse_budget_records(lines: DataFrame) -> Parsed:
    """Budget records of both budget files, stacked without removing repeats.

    The JSON-lines file holds one object per line; the JSON document holds one
    array of objects. ``department_id`` and ``budget`` count when they are JSON
    numbers or numeric strings, and an id only if it is whole. A line, document or array element that is not
    a complete JSON object is rejected.
    """
    part1 = lines.where(F.col("source") == BUDGET_LINES_SOURCE) \
        .select("source", "seq", "payload", F.try_parse_json("payload").alias("rec"))
    good1 = part1.where(_is_object(F.col("rec"))).select("source", "seq", F.lit(None).cast("int").alias("item"),
                                                         *_budget_fields(F.col("rec")))
    bad1 = _reject(part1.where(~_is_object(F.col("rec"))), F.lit("not a JSON object"))

    doc = lines.where(F.col("source") == BUDGET_DOCUMENT_SOURCE) \
        .select("source", "seq", "payload", F.try_variant_get(F.try_parse_json("payload"), "$",
                                                              "array<variant>").alias("recs"))
    bad_doc = _reject(doc.where(F.col("recs").isNull()), F.lit("not a JSON array"))
    items = doc.where(F.col("recs").isNotNull()).select(
        "source", "seq", "payload", F.posexplode("recs").alias("pos", "rec"))
    items = items.withColumn("item", (F.col("pos") + 1).cast("int"))
    good2 = items.where(_is_object(F.col("rec"))).select("source", "seq", "item", *_budget_fields(F.col("rec")))
    bad2 = _reject(items.where(~_is_object(F.col("rec"))).withColumn("payload", F.col("rec").cast("string")),
                   F.lit("element is not a JSON object"), F.col("item"))
    return Parsed(good1.unionByName(good2), bad1.unionByName(bad_doc).unionByName(bad2))


def department_budget(departments: DataFrame, records: DataFrame) -> DataFrame:
    """Sum budgets per department and attach the department's name.

    One row per id present among both the department lines and the budget
    records; ``total_budget`` is the exact sum of non-null budgets, 0 when all
    are NULL. When a department id is listed twice, the first line names it.
    """
    names = departments.groupBy("department_id").agg(
        F.min_by("department_name", "seq").alias("department_name"))
    totals = records.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.coalesce(F.sum("budget"), F.lit(0)).cast(MONEY).alias("total_budget"))
    return names.join(totals, "department_id", "inner").select("department_id", "department_name",
                                                                "total_budget")


def load_department_budget(landing: DataFrame) -> Parsed:
    """Budgets per department from the landing lines, with all rejected input."""
    deps = parse_department_lines(landing)
    recs = parse_budget_records(landing)
    return Parsed(department_budget(deps.rows, recs.rows), deps.rejects.unionByName(recs.rejects))


def audit_budget_files(lines: DataFrame) -> DataFrame:
    """What became of every department line and budget record: ``file, position, department_id, budget, outcome``.

    ``position`` is the line number, or the place among the records of a JSON
    document. ``outcome`` is 'rejected' for input that does not parse,
    'unmatched' for a department without records or a record without a listed
    department, 'no_budget' for a record whose budget is null or no number, and
    else 'counted'. The counted budgets of a department add up to its total.
    """
    deps, recs = parse_department_lines(lines), parse_budget_records(lines)
    labels = {"out": "outcome", "true_value": "counted", "false_value": "unmatched"}
    named = flag_membership(deps.rows, "department_id", recs.rows, "department_id", **labels).select(
        F.lit(DEPARTMENT_SOURCE).alias("file"), F.col("seq").alias("position"), "department_id",
        F.lit(None).cast(MONEY).alias("budget"), "outcome")
    counted = F.when((F.col("outcome") == "counted") & F.col("budget").isNull(), "no_budget").otherwise(F.col("outcome"))
    place = F.coalesce("item", "seq").cast("bigint").alias("position")
    records = flag_membership(recs.rows, "department_id", deps.rows, "department_id", **labels).select(
        F.col("source").alias("file"), place, "department_id", "budget", counted.alias("outcome"))
    rejected = deps.rejects.unionByName(recs.rejects).select(
        F.col("source").alias("file"), place, F.lit(None).cast("bigint").alias("department_id"),
        F.lit(None).cast(MONEY).alias("budget"), F.lit("rejected").alias("outcome"))
    return named.unionByName(records).unionByName(rejected)


# --- exchange rates -------------------------------------------------------------------------

def invoice_rate_dates(invoice: DataFrame) -> DataFrame:
    """Distinct calendar dates of dated invoices, ascending: the dates needing a rate."""
    return invoice.where(F.col("invoicedate").isNotNull()) \
        .select(F.to_date("invoicedate").alias("date")).distinct().orderBy("date")


def rate_responses(landing: DataFrame) -> DataFrame:
    """Distinct exchange-rate responses; rows equal in all but ``landing_id`` are one."""
    cols = ["request_date", "seq", "status_code", "payload", "received_at"]
    return landing.where(F.col("source") == RATES_SOURCE).select(*cols).distinct()


def chosen_responses(responses: DataFrame, dates: DataFrame) -> DataFrame:
    """The deciding response per invoice date: latest ``received_at``, then highest ``seq``.

    One aggregation per date picks the greatest ``(received_at, seq, ...)``
    struct, which is deterministic and needs no window sort.
    """
    wanted = responses.join(dates.select(F.col("date").alias("request_date")), "request_date", "left_semi")
    best = wanted.groupBy("request_date").agg(
        F.max(F.struct("received_at", "seq", "status_code", "payload")).alias("r"))
    return best.select(F.col("request_date").alias("date"), "r.received_at", "r.seq", "r.status_code",
                       "r.payload")


def rates_from_responses(chosen: DataFrame, currency: str = "ILS") -> DataFrame:
    """One rate per date whose chosen response is status 200 with a number at ``data.<currency>``.

    Rates of 0 or below are kept; the audit reports them.
    """
    rate = json_rate(F.col("payload"), currency)
    return chosen.where(F.col("status_code") == 200).select(
        F.col("date").cast("timestamp_ntz").alias("date"), F.lit(currency).alias("currency"),
        rate.alias("rate")).where(F.col("rate").isNotNull())


def audit_rates(chosen: DataFrame, currency: str = "ILS") -> DataFrame:
    """Dates whose chosen response failed, had no rate, or gave a rate of 0 or less."""
    rate = json_rate(F.col("payload"), currency)
    issue = (F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit("http_error"))
             .when(F.col("rate").isNull(), F.lit("missing_rate"))
             .when(F.col("rate") <= 0, F.lit("non_positive")))
    return chosen.withColumn("rate", rate).withColumn("issue", issue).where(F.col("issue").isNotNull()) \
        .select("date", "status_code", "rate", "issue")


def rate_outcomes(answers: DataFrame, currency: str = "ILS") -> DataFrame:
    """What each asked date's answer gave: its status, its rate and whether a rate was stored."""
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    rated = answers.withColumn("rate", F.when(ok, json_rate(F.col("payload"), currency)))
    outcome = (F.when(~F.col("answered"), "no_response").when(~ok, "http_error")
               .when(F.col("rate").isNull(), "missing_rate").otherwise("stored"))
    return rated.select("date", "status_code", "rate", outcome.alias("outcome"))


def missing_rate_dates(dates: DataFrame, stored_rates: DataFrame, currency: str = "ILS") -> DataFrame:
    """Invoice dates with no stored rate of ``currency``, read from the stored table itself."""
    have = stored_rates.where(F.col("currency") == currency).select(F.to_date("date").alias("date"))
    return dates.join(have, "date", "left_anti")


def new_rates(rates: DataFrame, stored_rates: DataFrame | None) -> DataFrame:
    """Rates whose ``(date, currency)`` is not stored yet; appending them is idempotent."""
    if stored_rates is None:
        return rates
    return rates.join(stored_rates.select("date", "currency"), ["date", "currency"], "left_anti")


# --- invoice lines ----------------------------------------------------------------------------

def latest_invoicelines(invoiceline: DataFrame) -> DataFrame:
    """One current row per ``invoicelineid``: the one with the greatest ``last_update``.

    Exact repeats collapse and corrections replace the line they correct. A
    single aggregation per id takes the greatest ``(last_update, ...)`` struct,
    so a tie between distinct rows is broken the same way on every run and the
    result is stable under re-runs.
    """
    best = invoiceline.groupBy("invoicelineid").agg(
        F.max(F.struct("last_update", "invoiceid", "trackid", "unitprice", "quantity")).alias("r"))
    return best.select("invoicelineid", "r.invoiceid", "r.trackid", "r.unitprice", "r.quantity",
                       "r.last_update")
