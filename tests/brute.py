"""Plain-Python statements of the decoding rules, written independently of the Spark
code, for row-by-row comparison in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def parse_time(text):
    """The event-time rule: naive UTC datetime or None."""
    if text is None:
        return None
    m = _TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7)
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        t = t - sign * dt.timedelta(hours=hh, minutes=mm)
    return t


def split_fields(line: str) -> list[str]:
    """Split at commas outside double quotes, scanning left to right."""
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(field: str) -> str:
    """A quoted field loses its quotes; after the opening quote a doubled quote stands
    for one quote and any other quote only opens or closes a quoted stretch."""
    if not field.startswith('"'):
        return field
    out, i = [], 1
    while i < len(field):
        if field[i] == '"':
            if i + 1 < len(field) and field[i + 1] == '"':
                out.append('"')
                i += 2
                continue
            i += 1
            continue
        out.append(field[i])
        i += 1
    return "".join(out)


def decode_csv(value: bytes | None, keep_quotes: bool = False):
    if value is None:
        return (None, None, None, None)
    text = value.decode("utf-8", errors="replace")
    fields = split_fields(text)

    def get(i, raw=False):
        if i >= len(fields):
            return None
        v = fields[i] if raw else unquote(fields[i])
        return v if v != "" else None

    ts = get(0)
    return (ts, get(1), get(2, raw=keep_quotes), parse_time(ts))


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def decode_json(value: bytes | None):
    if value is None:
        return (None, None, None, None)
    try:
        doc = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return (None, None, None, None)
    if not isinstance(doc, dict):
        return (None, None, None, None)
    ts = _text(doc.get("timestamp"))
    dev = doc.get("device_info")
    ip = browser = None
    if isinstance(dev, dict):
        ip, browser = _text(dev.get("ip_address")), _text(dev.get("browser"))
    return (ts, ip, browser, parse_time(ts))
