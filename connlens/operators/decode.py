"""Wire decoders and validators.

Both decoders map topic records ``(topic, partition, offset, ..., value)`` to the common
event ``(timestamp, ip, browser, event_time)`` with column expressions only, so decoding
runs in the scan's codegen stage. They never raise on bad input, in ANSI mode or
not: bad parts decode to null, and the validators name the first reason a message fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connlens.functions import (
    csv_fields,
    is_one_json_object,
    nonempty,
    parse_event_time,
    unquote_field,
    utf8_text,
)
from connlens.operators.fences import settled
from connlens.schemas import JSON_DOCUMENT

KEY_COLUMNS = ["topic", "partition", "offset"]
_EVENT = ["timestamp", "ip", "browser", "event_time"]


def _key(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in KEY_COLUMNS if c in df.columns]


def _with_fields(messages: DataFrame, carry: list[str]) -> DataFrame:
    """Key, carried columns and the raw CSV field array, computed once per message.

    Decoding is split into stacked projections (text, then fields, then values, then
    time): each expensive value is referenced several times above it, so Catalyst keeps
    it as its own projection instead of inlining the regular expression into every
    output column and into pushed-down filters.
    """
    keys = _key(messages)
    text = messages.select(*keys, *[F.col(c) for c in carry], utf8_text(F.col("value")).alias("_text"))
    return text.select(*keys, *[F.col(c) for c in carry], csv_fields(F.col("_text")).alias("_fields"))


def _with_event_time(values: DataFrame, outputs: tuple[str, ...]) -> DataFrame:
    """Adds event_time when wanted and keeps only the wanted event columns, behind the
    fence (see ``settled``)."""
    extra = [c for c in values.columns if c not in _EVENT]
    cols = [F.col(c) for c in extra] + [F.col(c) for c in outputs if c != "event_time" and c in values.columns]
    if "event_time" in outputs:
        cols.append(parse_event_time(F.col("timestamp")).alias("event_time"))
    ordered = values.select(*cols)
    return settled(ordered.select(*extra, *[c for c in _EVENT if c in outputs]))


def _needed(outputs: tuple[str, ...]) -> set[str]:
    need = set(outputs)
    if "event_time" in need:
        need.add("timestamp")
    return need


def _csv_values(fields: DataFrame, keep_quotes: bool, need: set[str]) -> DataFrame:
    """Timestamp, ip and browser (those in ``need``) from the field array: unquoted in
    one projection and emptied-to-null in the next, so each regex runs once."""
    third = F.get(F.col("_fields"), 2)
    raw = {
        "timestamp": unquote_field(F.get(F.col("_fields"), 0)),
        "ip": unquote_field(F.get(F.col("_fields"), 1)),
        "browser": third if keep_quotes else unquote_field(third),
    }
    others = [F.col(c) for c in fields.columns if c != "_fields"]
    unquoted = fields.select(*others, *[expr.alias(f"_u_{name}") for name, expr in raw.items() if name in need])
    return unquoted.select(*others, *[nonempty(F.col(f"_u_{name}")).alias(name) for name in raw if name in need])


def decode_csv(
    messages: DataFrame,
    keep_quotes: bool = False,
    keep: list[str] | None = None,
    outputs: tuple[str, ...] = tuple(_EVENT),
) -> DataFrame:
    """CSV payloads ``time,ip,"agent"`` to events.

    Fields are split at commas outside double quotes; fields after the third are
    ignored and missing or empty ones are null. With ``keep_quotes`` the agent is the
    raw third field, quotes and doubled quotes as sent (the older archive's keys).
    ``keep`` names extra input columns to carry through (the key columns always are,
    when present); ``outputs`` names the event columns to compute.
    """
    carry = list(keep or [])
    values = _csv_values(_with_fields(messages, carry), keep_quotes, _needed(outputs))
    return _with_event_time(values, outputs)


def decode_json(
    messages: DataFrame, keep: list[str] | None = None, outputs: tuple[str, ...] = tuple(_EVENT)
) -> DataFrame:
    """JSON payloads ``{timestamp, device_info: {ip_address, browser}}`` to events.

    Unknown keys are ignored and missing keys or JSON null give null. A non-string value
    keeps its JSON text. If ``device_info`` is not an object, ip and browser are null but
    the time is kept. Anything but one JSON object (truncated text, a CSV line, empty or
    null) gives all three null.
    """
    carry = [F.col(c) for c in (keep or [])]
    need = _needed(outputs)
    text = messages.select(*_key(messages), *carry, utf8_text(F.col("value")).alias("_text"))
    doc = F.when(is_one_json_object(F.col("_text")), F.from_json(F.col("_text"), JSON_DOCUMENT))
    docs = text.select(*_key(text), *[F.col(c) for c in (keep or [])], doc.alias("_doc"))
    parts = {
        "timestamp": F.col("_doc.timestamp"),
        "ip": F.col("_doc.device_info.ip_address"),
        "browser": F.col("_doc.device_info.browser"),
    }
    values = docs.select(
        *_key(docs),
        *[F.col(c) for c in (keep or [])],
        *[expr.alias(name) for name, expr in parts.items() if name in need],
    )
    return _with_event_time(values, outputs)


def unify(csv_events: DataFrame, json_events: DataFrame) -> DataFrame:
    """Both wires' events in one table, tagged by ``wire``; nothing is dropped."""
    cols = list(csv_events.columns)
    return csv_events.select(F.lit("csv").alias("wire"), *cols).unionByName(
        json_events.select(F.lit("json").alias("wire"), *cols)
    )


def csv_reason(messages: DataFrame) -> DataFrame:
    """Decoded CSV events plus ``reason``: the first check a message fails, or null.

    Checks, in order: null_payload, empty_payload, bad_utf8, unclosed_quote (an odd
    number of double quotes leaves a quote open at the end), short_line (fewer than
    three fields), bad_time, missing_ip, missing_agent. Extra fields are allowed.
    """
    raw = F.col("value").cast("string")
    quotes = F.length(raw) - F.length(F.replace(raw, F.lit('"'), F.lit("")))
    checked = messages.select(
        *_key(messages),
        "value",
        F.when(F.col("value").isNull(), "null_payload")
        .when(F.octet_length("value") == 0, "empty_payload")
        .when(~F.is_valid_utf8(raw), "bad_utf8")
        .when(quotes % 2 == 1, "unclosed_quote")
        .alias("_early"),
    )
    fields = _with_fields(checked, ["value", "_early"])
    fields = fields.withColumn("_early", F.coalesce(F.col("_early"), F.when(F.size("_fields") < 3, "short_line")))
    values = _csv_values(fields, False, set(_EVENT))
    events = _with_event_time(values, tuple(_EVENT))
    reason = F.coalesce(
        F.col("_early"),
        F.when(F.col("event_time").isNull(), "bad_time")
        .when(F.col("ip").isNull(), "missing_ip")
        .when(F.col("browser").isNull(), "missing_agent"),
    )
    return settled(events.withColumn("reason", reason).drop("_early"))


def _json_kind(schema: Column, present: Column) -> Column:
    """JSON type from a variant's schema string: null for an absent key, 'null' for
    JSON null."""
    return (
        F.when(~present, None)
        .when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


_PATHS = {"_ts": "$.timestamp", "_dev": "$.device_info", "_ip": "$.device_info.ip_address", "_br": "$.device_info.browser"}


def json_reason(messages: DataFrame) -> DataFrame:
    """Decoded JSON events plus ``reason``: the first check a message fails, or null.

    Checks, in order: null_payload, empty_payload, not_json (not one complete JSON
    object), wrong_type (device_info present but not an object, or a time, address or
    agent present with a value that is neither a string nor null), bad_time,
    missing_ip, missing_agent. Unknown keys are allowed. An object that repeats a key is
    read by the last value; its types are not checked.

    Like decoding, the checks run as stacked projections (parse once, one schema string
    per path, then the kinds, then the reason), so no expression is evaluated twice.
    """
    events = decode_json(messages, keep=["value"])
    base = [F.col(c) for c in events.columns]
    text = utf8_text(F.col("value"))
    parsed = events.select(*base, is_one_json_object(text).alias("_parsed"), F.try_parse_json(text).alias("_doc"))
    values = {k: F.try_variant_get(F.col("_doc"), path, "variant") for k, path in _PATHS.items()}
    typed = parsed.select(
        *base,
        "_parsed",
        *[F.schema_of_variant(v).alias(f"{k}_schema") for k, v in values.items()],
        *[v.isNotNull().alias(f"{k}_present") for k, v in values.items()],
    )
    kinds = typed.select(
        *base, "_parsed", *[_json_kind(F.col(f"{k}_schema"), F.col(f"{k}_present")).alias(k) for k in _PATHS]
    )

    def not_text(k: str) -> Column:
        return F.col(k).isNotNull() & ~F.col(k).isin("string", "null")

    wrong_type = (F.col("_dev").isNotNull() & ~F.col("_dev").isin("object", "null")) | not_text("_ts") | not_text("_ip") | not_text("_br")
    reason = (
        F.when(F.col("value").isNull(), "null_payload")
        .when(F.octet_length("value") == 0, "empty_payload")
        .when(~F.col("_parsed"), "not_json")
        .when(wrong_type, "wrong_type")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.col("ip").isNull(), "missing_ip")
        .when(F.col("browser").isNull(), "missing_agent")
    )
    return settled(kinds.select(*base, reason.alias("reason")))


def quarantined(with_reason: DataFrame) -> DataFrame:
    """The failing messages: key, raw value and reason."""
    return with_reason.filter(F.col("reason").isNotNull()).select(*KEY_COLUMNS, "value", "reason")


def passed(with_reason: DataFrame) -> DataFrame:
    """The passing messages as decoded events."""
    return with_reason.filter(F.col("reason").isNull()).select(*KEY_COLUMNS, *_EVENT)
