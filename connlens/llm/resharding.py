"""Moving documents between shards so that sizes become equal and few bytes move.

Shards are handled as blocks, slices by hash with known sizes. A minimum-cost flow from the
old shards' sizes to the new shards' capacities says how many bytes go where; the documents of
each old shard are then cut into these amounts along their running size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connlens.streaming.storage import stored

#: Bytes of a block of an old shard, and the least number of blocks: the parts in which a shard
#: is cut, so that no task handles more however large the shard is.
BLOCK_BYTES, LEAST_BLOCKS = 128 << 20, 128


def moving_cost(old: int, new: int) -> int:
    """Cost of a byte: none if it stays, one if it moves."""
    return int(old != new)


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost: Callable[[int, int], int] = moving_cost) -> list[list[int]]:
    """Amounts ``[old][new]`` that place all supply within the capacities at the least total cost.

    Successive cheapest paths: each path serves supply directly or by rerouting amounts placed
    before. Raises ValueError if the capacities are too small.
    """
    n, m = len(supply), len(capacity)
    flow = [[0] * m for _ in range(n)]
    left, room = list(supply), list(capacity)
    price = [[cost(i, j) for j in range(m)] for i in range(n)]
    while any(left):
        far = float("inf")
        at_old = [0 if x else far for x in left]
        at_new = [far] * m
        from_old: list[int | None] = [None] * m
        from_new: list[int | None] = [None] * n
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if at_old[i] + price[i][j] < at_new[j]:
                        at_new[j], from_old[j], changed = at_old[i] + price[i][j], i, True
                    if flow[i][j] and at_new[j] - price[i][j] < at_old[i]:
                        at_old[i], from_new[i], changed = at_new[j] - price[i][j], j, True
        ends = [j for j in range(m) if room[j] and at_new[j] < far]
        if not ends:
            raise ValueError("the capacities are smaller than the shards")
        end = min(ends, key=lambda j: at_new[j])
        path, j = [], end
        while True:
            i = from_old[j]
            path.append((i, j, 1))
            if from_new[i] is None:
                break
            j = from_new[i]
            path.append((i, j, -1))
        amount = min(room[end], left[i], *(flow[a][b] for a, b, sign in path if sign < 0))
        for a, b, sign in path:
            flow[a][b] += sign * amount
        left[i] -= amount
        room[end] -= amount
    return flow


def reshard(docs: DataFrame, folder: str, *, old_shard: str, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write ``docs`` to ``folder`` in ``shards`` shards of near-equal bytes, and read them back.

    A row's size is its UTF-8 bytes plus one (null: one). ``old_shard`` names an integer column,
    0 or more, with the shard that holds the row now; null counts as 0. Shard sizes differ by a
    few rows at most. The result has the columns of ``docs`` it needs: ``(<id_column>,
    <text_column>, size, old_shard, shard, slot)``, where slots number each shard's rows without
    gaps from 0. What is broadcast has a row per block and new shard. Files lie in ``folder/shard=<n>``. Repeated rows and null ids are placed like
    any other; an empty table gives an empty result.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(
        F.col(id_column).alias("id"),
        text.alias("text"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.col(old_shard).cast("int"), F.lit(0)).alias("old"),
    )
    sizes = {r["old"]: r["bytes"] for r in rows.groupBy("old").agg(F.sum("size").alias("bytes")).collect()}
    count = max(LEAST_BLOCKS, -(-max(sizes.values(), default=0) // BLOCK_BYTES))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    blocks = stored(rows.groupBy("old", "block").agg(F.sum("size").alias("bytes")), "blocks")
    old_shards = max(sizes, default=-1) + 1
    total = sum(sizes.values())
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = cheapest_flow([sizes.get(i, 0) for i in range(old_shards)], capacity)

    # Along an old shard's running size, each new shard takes the stretch that ends at "until".
    stretches = []
    for i, amounts in enumerate(flow):
        until = 0
        for j, amount in enumerate(amounts):
            if amount:
                until += amount
                stretches.append((i, until, j))
    plan = {i: [x for x in stretches if x[0] == i] for i in range(old_shards)}
    before = Window.partitionBy("old").orderBy("block")
    starts = blocks.select("old", "block", (F.sum("bytes").over(before) - F.col("bytes")).alias("start"))

    in_block = Window.partitionBy("old", "block").orderBy("id", "size", "text")
    middle = F.col("start") + F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = rows.join(F.broadcast(starts), ["old", "block"]).withColumn("middle", middle)
    shard = F.lit(None).cast("int")
    for i, own in plan.items():
        target = F.lit(own[-1][2] if own else 0)
        for _, until, j in reversed(own[:-1]):
            target = F.when(F.col("middle") < until, j).otherwise(target)
        shard = F.when(F.col("old") == i, target).otherwise(shard)
    placed = placed.withColumn("shard", shard.cast("int"))
    in_stretch = Window.partitionBy("old", "block", "shard").orderBy("middle", "id")
    placed = placed.withColumn("place", F.row_number().over(in_stretch) - 1)
    placed.select("id", "text", "size", "old", "block", "place", "shard").write.partitionBy("shard").parquet(folder)

    schema = f"id {docs.schema[id_column].dataType.simpleString()}, text string, size long, old int, block int, place int, shard int"
    written = docs.sparkSession.read.schema(schema).parquet(folder)
    counts = written.groupBy("shard", "old", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("old", "block")
    firsts = counts.select("shard", "old", "block", (F.sum("n").over(earlier) - F.col("n")).alias("first"))
    out = written.join(F.broadcast(firsts), ["shard", "old", "block"])
    return out.select(
        F.col("id").alias(id_column), F.col("text").alias(text_column), "size", F.col("old").alias("old_shard"), "shard", (F.col("first") + F.col("place")).alias("slot")
    )
