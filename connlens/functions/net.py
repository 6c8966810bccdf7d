"""Client address rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dotted IPv4 address: four decimal parts 0-255, no leading zeros (0 itself allowed),
# nothing else around them.
_PART = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_SHAPE = rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}\z"


def is_plain_ipv4(ip: Column) -> Column:
    """True for a plain dotted IPv4 address, false otherwise (null for null)."""
    return ip.rlike(IPV4_SHAPE)


def ipv4_subnet24(ip: Column) -> Column:
    """The /24 network of a valid address, e.g. '192.168.4.0/24'."""
    return F.concat(F.regexp_extract(ip, r"^(\d+\.\d+\.\d+)\.", 1), F.lit(".0/24"))
