"""Packing documents into training sequences of several permitted lengths.

Pieces are placed longest first, each in the open sequence that it fills best. Where none has
room, a sequence is opened whose length costs least for what it can be expected to hold, and
in the end every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Permitted sequence lengths.
LENGTHS = (2048, 4096, 8192, 16384)

#: Length that one task packs at a time.
GROUP_LENGTH = 16 << 20

#: What a sequence costs besides its length.
PER_SEQUENCE = 64


def sequence_cost(length: int) -> float:
    return length + PER_SEQUENCE


def _cheapest(item: int, smaller: list[int], lengths: Sequence[int], cost: Callable[[int], float]) -> int:
    """The permitted length that costs least per position used, if ``item`` opens it and the
    largest of the ``smaller`` pieces (ascending, all still to come) that fit follow."""
    best, best_rate = 0, float("inf")
    for length in lengths:
        if length < item:
            continue
        room, end = length - item, len(smaller)
        while end := bisect_right(smaller, room, 0, end):
            # Pieces of equal length are taken together; those left over don't fit any more.
            piece = smaller[end - 1]
            start = bisect_left(smaller, piece, 0, end)
            room -= piece * min(end - start, room // piece)
            end = start
        rate = cost(length) / (length - room)
        if rate < best_rate:
            best, best_rate = length, rate
    return best


def best_fit(items: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """Sequence number and offset of each item, and the length of each sequence.

    No item may be longer than the longest permitted length.
    """
    lengths = sorted(lengths)
    order = sorted(range(len(items)), key=lambda i: (-items[i], i))
    smaller = sorted(items)
    number, offset = [0] * len(items), [0] * len(items)
    size: list[int] = []
    used: list[int] = []
    open_rooms: list[tuple[int, int]] = []
    for i in order:
        item = items[i]
        smaller.pop()
        at = bisect_left(open_rooms, (item, -1))
        if at < len(open_rooms):
            room, sequence = open_rooms.pop(at)
        else:
            sequence, room = len(size), _cheapest(item, smaller, lengths, cost)
            size.append(room)
            used.append(0)
        number[i], offset[i] = sequence, used[sequence]
        used[sequence] += item
        if room > item:
            insort(open_rooms, (room - item, sequence))
    return number, offset, [lengths[bisect_left(lengths, n)] for n in used]


def pack(docs: DataFrame, length: Column, *, lengths: Sequence[int] = LENGTHS, id_column: str = "doc_id") -> DataFrame:
    """``(sequence_id, sequence_length, offset, <id_column>, start, length)``: where each piece of each row goes.

    ``length`` counts a row's tokens. Rows longer than the longest permitted length are cut into
    pieces of that length and a rest; ``start`` is a piece's place in its row. Rows without
    tokens (or with null) get no place. The pieces are dealt by hash to groups of bounded total
    length, each packed by one task, so only the last sequences of a group can stay loose. Rows
    that share an id are placed each on their own.
    """
    longest = max(lengths)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), length.cast("long").alias("n")).where("n > 0")
    total = rows.agg(F.sum("n")).first()[0] or 0
    groups = -(-total // GROUP_LENGTH) or 1
    pieces = rows.select("id", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(n - 1) div {longest}"))).alias("piece"))
    pieces = pieces.select(
        F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).alias("group"),
        "id",
        (F.col("piece") * longest).alias("start"),
        F.least(F.lit(longest), F.col("n") - F.col("piece") * longest).cast("long").alias("length"),
    )

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        number, offset, size = best_fit(table.column("length").to_pylist(), lengths)
        group = table.column("group")[0].as_py()
        number = np.array(number, np.int64)
        return pa.table(
            {
                "sequence_id": (group << 32) + number,
                "sequence_length": np.array(size, np.int64)[number],
                "offset": np.array(offset, np.int64),
                "id": table.column("id"),
                "start": table.column("start"),
                "length": table.column("length"),
            }
        )

    schema = f"sequence_id long, sequence_length long, offset long, id {kind}, start long, length long"
    return pieces.groupBy("group").applyInArrow(place, schema).withColumnRenamed("id", id_column)


def byte_length(text: Column) -> Column:
    """Tokens of a byte-level model: the text's UTF-8 bytes and an end mark; null has the mark only."""
    return F.coalesce(F.octet_length(text.cast("string")), F.lit(0)) + 1
