"""Column-to-Column functions built from Spark built-ins (JVM side, codegen'd)."""

from quay.functions.json import json_field, json_int, json_is_object, json_string, json_type, parse_json
from quay.functions.parse import parse_cents, parse_date_dual, parse_int_text, parse_int_trimmed
from quay.functions.text import (
    binary_to_string,
    full_name,
    json_unescape,
    reverse_full_name,
    split_fields,
    str_reverse,
)
from quay.functions.time import current_window_key, previous_window_key, window_bounds

__all__ = [
    "binary_to_string",
    "current_window_key",
    "full_name",
    "json_field",
    "json_int",
    "json_is_object",
    "json_string",
    "json_type",
    "json_unescape",
    "parse_cents",
    "parse_date_dual",
    "parse_int_text",
    "parse_int_trimmed",
    "parse_json",
    "previous_window_key",
    "reverse_full_name",
    "split_fields",
    "str_reverse",
    "window_bounds",
]
