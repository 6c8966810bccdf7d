"""Event-time rules.

Wire times are parsed by one strict rule, and calendar buckets are computed from epoch
seconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: date, a space or 'T', time, an optional fraction of 1 to 6 digits and
# an optional zone, 'Z' or +HH:MM / -HH:MM. Text without a zone is UTC.
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


def parse_event_time(text: Column) -> Column:
    """Timestamp of a wire time text, or null (never an error) for any other text,
    impossible dates included."""
    spaced = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 64))
    zoned = F.when(text.rlike(_ZONE_SUFFIX), spaced).otherwise(F.concat(spaced, F.lit("Z")))
    return F.when(text.rlike(TIME_SHAPE), F.try_to_timestamp(zoned, F.lit(_PATTERN)))


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def utc_minute(ts: Column) -> Column:
    return epoch_floor(ts, 60)


def utc_hour(ts: Column) -> Column:
    return epoch_floor(ts, 3600)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
