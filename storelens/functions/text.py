"""Text expressions: name cleaning, email domains, formatted measures, JSON numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str

# Length argument meaning "to the end of the string".
_REST = 2147483647


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(col: ColumnOrName, sep: str, names: Sequence[str]) -> list[Column]:
    """Split packed text into ``len(names)`` fields at the first separators only.

    The last field keeps any further separators, so ``'5-Research-Development'``
    splits into ``'5'`` and ``'Research-Development'``. A missing field is NULL.
    """
    parts = F.split(_col(col), _regex_escape(sep), len(names))
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()-" else ch for ch in text)


def capitalize_name(col: ColumnOrName) -> Column:
    """First character upper-cased, the rest lower-cased, no trimming; NULL gives ''."""
    c = _col(col)
    return F.concat_ws("", F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.lit(_REST))))


def email_domain(col: ColumnOrName) -> Column:
    """Text after the first '@'; the whole string without '@'; '' when it ends in '@'."""
    c = _col(col)
    return c.substr(F.instr(c, "@") + 1, F.lit(_REST))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by a space; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def format_measure(col: ColumnOrName, suffix: str, scale: int = 2) -> Column:
    """A number as text with ``scale`` decimals and a unit, such as ``'3.10 $'``."""
    return F.concat(_col(col).cast(f"decimal(38,{scale})").cast("string"), F.lit(suffix))


NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def json_number(body: ColumnOrName, path: str, dtype: str = "decimal(18,10)") -> Column:
    """The JSON number at ``path`` of a text body, cast to ``dtype``.

    NULL when the body is not valid JSON, the path is absent, or the value
    there is not a JSON number (a quoted string does not count).
    """
    value = F.try_variant_get(F.try_parse_json(_col(body)), path, "variant")
    kind = F.schema_of_variant(value)
    is_number = kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(value, "$", dtype))


def json_rate(body: ColumnOrName, currency: str = "ILS") -> Column:
    """The exchange rate ``data.<currency>`` of a rate response body."""
    return json_number(body, f"$.data.{currency}")
