"""Typing of text fields: money as exact cents, two date layouts, integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end: ``$`` also matches before a last line break.
# An optional minus sign, digits, and optionally a point with one or two digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# An optional minus sign and digits, optionally followed by '.0'.
INT_TEXT_PATTERN = r"^-?[0-9]+(\.0)?\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_cents(s: Column | str) -> Column:
    """Exact cents of a money text after trimming spaces, else NULL.

    ``" 12.5 "`` gives 1250, ``"9"`` gives 900; empty, ``N/A`` and NULL give NULL.
    Decimal arithmetic keeps the value exact.
    """
    t = F.trim(_c(s))
    cents = F.try_multiply(t.try_cast("decimal(38,2)"), F.lit(100)).try_cast("bigint")
    return F.when(t.rlike(MONEY_PATTERN), cents)


def parse_date_dual(s: Column | str) -> Column:
    """A calendar date from ``yyyy-MM-dd`` or ``dd/MM/yyyy`` text, else NULL."""
    c = _c(s)
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
    dmy = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(c, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def parse_int_text(s: Column | str) -> Column:
    """An int from trimmed text that is an integer or an integer followed by ``.0``."""
    t = F.trim(_c(s))
    return F.when(t.rlike(INT_TEXT_PATTERN), F.regexp_replace(t, r"\.0$", "").try_cast("int"))


def parse_int_trimmed(s: Column | str) -> Column:
    """An int from text that, without surrounding spaces, is an integer; else NULL."""
    t = F.trim(_c(s))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_decimal_trimmed(s: Column | str) -> Column:
    """A double from text that, without surrounding spaces, is a decimal number."""
    t = F.trim(_c(s))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), t.try_cast("double"))
