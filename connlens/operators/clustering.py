"""Tables laid out so that a lookup by either of two columns opens few files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.operators.ranks import numbered


def clustered(rows: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``rows`` with ``file_no`` from 0 to ``files`` - 1, all files of equal size to a row.

    Rows are cut into stripes along ``first`` and each stripe into files along ``second``, so a
    rare value of either column lies in about as many files as the square root of ``files``.
    Frequent values are cut by the other column. ``files`` should have a divisor near its root.
    """
    columns = rows.columns
    stripes = max(d for d in range(1, math.isqrt(files) + 1) if files % d == 0)
    part = lambda parts: F.floor(F.col("place") * parts / F.col("n")).cast("int")
    one = numbered(rows.withColumn("_all", F.lit(0)), "_all", [first, second])
    striped = one.select(*columns, part(stripes).alias("_stripe"))
    placed = numbered(striped, "_stripe", [second, first])
    return placed.select(*columns, (F.col("_stripe") * (files // stripes) + part(files // stripes)).alias("file_no"))


def content(rows: DataFrame) -> tuple:
    """Number and checksums of the rows, whatever their order."""
    row = F.xxhash64(F.to_json(F.struct(*rows.columns)))
    return tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.shiftright(row, 20))).first())
