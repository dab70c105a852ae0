"""Declared schemas of the staging tables, the raw files and the staging outputs.

Every input is read with one of these schemas, never inferred, so a changed
file fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 10)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STAGING: dict[str, T.StructType] = {
    "genre": _schema(("genreid", T.LongType()), ("name", T.StringType()), ("last_update", TS)),
    "mediatype": _schema(("mediatypeid", T.LongType()), ("name", T.StringType()), ("last_update", TS)),
    "artist": _schema(("artistid", T.LongType()), ("name", T.StringType()), ("last_update", TS)),
    "album": _schema(("albumid", T.LongType()), ("title", T.StringType()), ("artistid", T.LongType()),
                     ("last_update", TS)),
    "track": _schema(("trackid", T.LongType()), ("name", T.StringType()), ("albumid", T.LongType()),
                     ("mediatypeid", T.LongType()), ("genreid", T.LongType()), ("composer", T.StringType()),
                     ("milliseconds", T.LongType()), ("bytes", T.LongType()), ("unitprice", MONEY),
                     ("last_update", TS)),
    "playlist": _schema(("playlistid", T.LongType()), ("name", T.StringType())),
    "playlisttrack": _schema(("playlistid", T.LongType()), ("trackid", T.LongType()), ("added_at", TS)),
    "store_customer": _schema(("customerid", T.LongType()), ("firstname", T.StringType()),
                              ("lastname", T.StringType()), ("company", T.StringType()),
                              ("address", T.StringType()), ("city", T.StringType()), ("state", T.StringType()),
                              ("country", T.StringType()), ("postalcode", T.StringType()),
                              ("phone", T.StringType()), ("fax", T.StringType()), ("email", T.StringType()),
                              ("supportrepid", T.LongType()), ("last_update", TS)),
    "employee": _schema(("employeeid", T.LongType()), ("lastname", T.StringType()), ("firstname", T.StringType()),
                        ("title", T.StringType()), ("reportsto", T.LongType()), ("departmentid", T.LongType()),
                        ("hiredate", TS), ("email", T.StringType()), ("last_update", TS)),
    "invoice": _schema(("invoiceid", T.LongType()), ("customerid", T.LongType()), ("invoicedate", TS),
                       ("billingcountry", T.StringType()), ("total", MONEY), ("last_update", TS)),
    "invoiceline": _schema(("invoicelineid", T.LongType()), ("invoiceid", T.LongType()), ("trackid", T.LongType()),
                           ("unitprice", MONEY), ("quantity", T.IntegerType()), ("last_update", TS)),
    "raw_landing": _schema(("landing_id", T.LongType()), ("source", T.StringType()), ("seq", T.LongType()),
                           ("request_date", T.DateType()), ("status_code", T.IntegerType()),
                           ("payload", T.StringType()), ("received_at", TS)),
}

# Outputs of the staging loads.
DEPARTMENT_BUDGET = _schema(("department_id", T.LongType()), ("department_name", T.StringType()),
                            ("total_budget", MONEY))
EXCHANGE_RATES = _schema(("date", TS), ("currency", T.StringType()), ("rate", RATE))
REJECTS = _schema(("source", T.StringType()), ("seq", T.LongType()), ("item", T.IntegerType()),
                  ("payload", T.StringType()), ("reason", T.StringType()))
