"""String functions: reversal, name joins, payload text and the unescape chain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def str_reverse(s: Column | str) -> Column:
    """Reverse a string by code points; NULL and empty pass through."""
    return F.reverse(_c(s))


def full_name(first: Column | str, last: Column | str, sep: str = " ") -> Column:
    """``first + sep + last``; NULL when either part is NULL (unlike ``concat_ws``)."""
    return F.concat(_c(first), F.lit(sep), _c(last))


def reverse_full_name(first: Column | str, last: Column | str) -> Column:
    """The full name with its code points in reverse order."""
    return F.reverse(full_name(first, last))


def split_fields(s: Column | str, sep: str, names: list[str]) -> list[Column]:
    """Split a packed string on the regex ``sep`` into named columns (missing ones NULL)."""
    parts = F.split(_c(s), sep)
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]


def binary_to_string(data: Column | str) -> Column:
    """Decode a binary payload as UTF-8 text."""
    return _c(data).cast("string")


# The four literal replacements of the unescape chain, applied in this order:
#   \\\"  ->  "      (backslash backslash backslash quote)
#   \"    ->  "      (backslash quote)
#   "{    ->  {      (quote, open brace)
#   "}"   ->  }      (quote, close brace, quote)
UNESCAPE_CHAIN = [('\\\\\\"', '"'), ('\\"', '"'), ('"{', "{"), ('"}"', "}")]


def json_unescape(s: Column | str) -> Column:
    """Unwrap string-encoded JSON with the fixed replacement chain.

    It repairs an object encoded twice over that ends in a number, but can leave
    other inputs as invalid JSON; ``wrapped_nested_decode`` is the safe decoder.
    NULL passes through.
    """
    out = _c(s)
    for old, new in UNESCAPE_CHAIN:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out
