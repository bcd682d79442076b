"""Type-exact access to JSON fields through Spark's variant type.

``from_json`` coerces any token into a string field (``155`` reads as ``"155"``),
which is wrong when a field counts only if it has the right JSON type.  Parsing
once into a variant and checking ``schema_of_variant`` keeps that distinction
and stays on the JVM.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


def read_json(text: str):
    """The value of a JSON text; any other text, ``NaN`` and endless nesting included, is a ValueError."""
    try:
        return json.loads(text, parse_constant=_no_number)
    except RecursionError as e:
        raise ValueError("nested too deeply") from e


def compact_json(value) -> str:
    """Compact JSON text; half a surrogate pair stays escaped, since UTF-8 can't hold it."""
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def parse_json(s: Column | str) -> Column:
    """Parse JSON text into a variant; malformed text gives NULL."""
    return F.try_parse_json(_c(s))


def json_type(v: Column) -> Column:
    """The variant's type name, e.g. ``STRING``, ``BIGINT``, ``VOID`` or ``OBJECT<...>``."""
    return F.schema_of_variant(v)


def json_is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (NULL variant gives false)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_field(v: Column, name: str) -> Column:
    """The variant at top-level field ``name`` (NULL when absent)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def json_string(v: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON string, else NULL."""
    f = json_field(v, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def json_int(v: Column, name: str, bits: int = 64) -> Column:
    """Field ``name`` when it is a JSON integer that fits ``bits`` bits, else NULL."""
    f = json_field(v, name)
    val = F.try_variant_get(f, "$", "bigint")
    ok = F.schema_of_variant(f) == "BIGINT"
    if bits == 32:
        ok = ok & val.between(INT_MIN, INT_MAX)
        return F.when(ok, val.cast("int"))
    return F.when(ok, val)
