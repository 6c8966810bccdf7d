"""Column expressions shared by every job: text, time and address rules."""

from connlens.functions.net import ipv4_subnet24, is_plain_ipv4
from connlens.functions.text import (
    csv_fields,
    is_one_json_object,
    nonempty,
    strip_legacy_quotes,
    unquote_field,
    utf8_text,
)
from connlens.functions.time import (
    epoch_floor,
    parse_event_time,
    utc_date,
    utc_hour,
    utc_minute,
)

__all__ = [
    "csv_fields",
    "epoch_floor",
    "ipv4_subnet24",
    "is_one_json_object",
    "is_plain_ipv4",
    "nonempty",
    "parse_event_time",
    "strip_legacy_quotes",
    "unquote_field",
    "utc_date",
    "utc_hour",
    "utc_minute",
    "utf8_text",
]
