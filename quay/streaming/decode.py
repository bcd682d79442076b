"""Decoding of record-stream payloads into typed event columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quay.functions.json import json_int, json_string, parse_json

# Event time text: 'yyyy-MM-ddTHH:mm:ss.SSS' with an optional trailing 'Z', in UTC.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z?\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

_FIELDS = "dt string, id string, c1 bigint, c2 bigint"
_STRICT = {"columnNameOfCorruptRecord": "_misfit", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Texts that from_json may have made of another JSON value than a string.
_NOT_TEXT = r"^([\[{]|true\z|false\z|-?[0-9][0-9.eE+-]*\z)"


def parse_event_time(text: Column) -> Column:
    """UTC timestamp from ``yyyy-MM-ddTHH:mm:ss.SSS[Z]``; anything else gives NULL.

    Needs the session time zone at UTC (see ``quay.session.use_utc``).
    """
    bare = F.regexp_replace(text, "Z$", "")
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(bare, F.lit(EVENT_TIME_FORMAT)))


def decode_device_payload(df: DataFrame, data: str = "data", keep: list[str] | None = None) -> DataFrame:
    """Decode UTF-8 JSON payloads ``{"dt", "id", "c1", "c2"}`` into typed columns.

    ``dt`` is the event time, ``id`` the device when it is a JSON string, and
    ``c1``/``c2`` JSON integers as bigint; any other type, a missing field or a
    payload that is not a JSON object gives NULL.  Extra fields are dropped.
    ``keep`` lists input columns to carry along.
    """
    keep = keep or []
    text = F.col(data).cast("string")
    read = df.select(*keep, text.alias("_text"), F.from_json(text, f"{_FIELDS}, _misfit string", _STRICT).alias("_f"))
    # from_json is far quicker than a variant, but reads any value as text and keeps an earlier value of a repeated key.
    plain = F.col("_f._misfit").isNull() & ~F.coalesce(F.col("_f.id").rlike(_NOT_TEXT), F.lit(False))
    # Out of a generator, the fields are read once, not again for each use below.
    parsed = read.select(*keep, F.inline(F.array(F.struct("_f", F.when(~plain, parse_json("_text")).alias("_v"), plain.alias("_plain")))))
    f, v = F.col("_f"), F.col("_v")
    fields = {"dt": json_string(v, "dt"), "id": json_string(v, "id"), "c1": json_int(v, "c1"), "c2": json_int(v, "c2")}
    exact = {name: F.when(F.col("_plain"), f[name]).otherwise(value) for name, value in fields.items()}
    return parsed.select(*keep, parse_event_time(exact["dt"]).alias("dt"), *[exact[c].alias(c) for c in ("id", "c1", "c2")])
