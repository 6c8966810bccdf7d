"""Exact ranks and nearest-rank percentiles per group without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connlens.streaming.storage import stored


def exact_rank_values(values: DataFrame, group: list[str], value: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Exact nearest-rank percentiles (the smallest v with at least p of the values
    <= v) per group, without sorting any group in one task.

    ``percentile_approx`` with rank error n / accuracy brackets each target rank between
    two values. One aggregation then keeps the distinct values inside the bracket with
    their counts and folds every value below it into a single count; a running sum
    over the bracket (a few values per thousand) finds the exact value. Returns
    (group..., "_p" (index into probs), "_v").
    """
    margin = 3.0 / accuracy
    bounds = []
    for p in probs:
        bounds += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(F.col(value), bounds, accuracy).alias("_b")
    )
    targets = F.array(
        *[
            F.struct(
                F.lit(i).alias("_p"),
                F.col("_b")[2 * i].alias("_lo"),
                F.col("_b")[2 * i + 1].alias("_hi"),
                F.ceil(F.col("_n") * F.lit(p)).alias("_r"),
            )
            for i, p in enumerate(probs)
        ]
    )
    per_target = values.join(stats, group).select(*group, F.col(value).alias("_x"), F.explode(targets).alias("_t"))
    kept = per_target.filter(F.col("_x") <= F.col("_t._hi")).select(
        *group,
        F.col("_t._p").alias("_p"),
        F.col("_t._r").alias("_r"),
        F.when(F.col("_x") >= F.col("_t._lo"), F.col("_x")).alias("_v"),
    )
    counted = kept.groupBy(*group, "_p", "_r", "_v").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group, "_p").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_cum", F.sum("_c").over(running))
    return (
        ranked.filter(F.col("_v").isNotNull() & (F.col("_cum") >= F.col("_r")))
        .groupBy(*group, "_p")
        .agg(F.min("_v").alias("_v"))
    )


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, gapless from 0 in each ``group``, and ``n``, the rows of the group.

    Rows are range-partitioned, so a large group is sorted by many tasks; counts per range then
    say where each range starts. The sorted rows are stored, which fixes the places. ``group``
    must not be null.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = stored(ranged.withColumn("_in_range", F.monotonically_increasing_id()), "ordered")
    ranged = ranged.withColumn("_range", F.shiftright("_in_range", 33))
    ranges = ranged.groupBy(group, "_range").agg(F.min("_in_range").alias("_first"), F.count(F.lit(1)).alias("_own"))
    earlier, whole = Window.partitionBy(group).orderBy("_range"), Window.partitionBy(group)
    shift = F.sum("_own").over(earlier) - F.col("_own") - F.col("_first")
    ranges = ranges.select(group, "_range", shift.alias("_shift"), F.sum("_own").over(whole).alias("n"))
    placed = ranged.join(ranges, [group, "_range"])
    return placed.select(*rows.columns, (F.col("_in_range") + F.col("_shift")).alias("place"), "n")
