"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), which are
  mergeable partial aggregates and work as streaming state. Below a few hundred values
  the sketch still holds the exact set of hashes, so small counts come out exact.
* Frequent values use Spark's frequent-items sketch (``approx_top_k``), also mergeable.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 14  # 2^14 buckets: relative standard error about 0.8%

#: Values that a frequent-items sketch tracks; its error is below 3.5 / TRACKED of all rows.
TRACKED = 10_000


def approx_distinct(df: DataFrame, group: list, col: str, alias: str = "estimated_distinct") -> DataFrame:
    """HLL estimate of distinct ``col`` values per group, as a double."""
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double").alias(alias)
    )


def frequent_items(df: DataFrame, col: str, k: int) -> DataFrame:
    """``(item, n, total)``: the ``k`` most frequent non-null values of ``col`` with estimated
    counts, and the exact number of non-null values, from one aggregation.

    An estimate is never below the true count and at most ``3.5 / TRACKED`` of all values
    above it.
    """
    known = df.select(F.col(col).alias("item")).filter(F.col("item").isNotNull())
    found = known.agg(F.expr(f"approx_top_k(item, {k}, {TRACKED})").alias("items"), F.count("item").alias("total"))
    return found.select(F.inline("items").alias("item", "n"), "total")


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Values carrying at least ``share`` of all non-null rows, with estimated counts.

    Every such value is reported, and none whose true count is below
    ``share - 3.5 / TRACKED`` of all rows.
    """
    # More values than can reach the share, even with every estimate too high.
    k = int(1 / (share - 3.5 / TRACKED)) + 1
    items = frequent_items(df, col, k)
    return items.filter(F.col("n") >= F.lit(share) * F.col("total")).select(
        F.col("item").alias(col), F.col("n").alias("estimated_count")
    )


def top_items(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The ``k`` values with the largest estimated counts, ranked 1..k (ties by value)."""
    by_count = Window.orderBy(F.col("n").desc(), F.col("item").asc())
    ranked = frequent_items(df, col, 2 * k).withColumn("rank", F.row_number().over(by_count)).filter(F.col("rank") <= k)
    return ranked.select(F.col("rank").cast("int"), F.col("item").alias(col), F.col("n").alias("estimated_count"))


def count_quantiles(counts: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """q50, q90 and q99 of ``value`` per group, plus the exact number of values."""
    q = F.percentile_approx(F.col(value), [0.5, 0.9, 0.99], accuracy)
    agg = counts.groupBy(group).agg(F.count(F.lit(1)).alias("addresses"), q.alias("_q"))
    return agg.select(
        group,
        "addresses",
        F.col("_q")[0].cast("double").alias("q50"),
        F.col("_q")[1].cast("double").alias("q90"),
        F.col("_q")[2].cast("double").alias("q99"),
    )


#: Levels of summaries: the highest one spans 2^23 days, more than dates can lie apart.
LEVELS = 24

#: Days added to dates, so that the least one has a positive number.
_FIRST_DAY = 1 << 22


def _day(date: Column) -> Column:
    return F.unix_date(date) + _FIRST_DAY


def date_of_span(span: Column) -> Column:
    """The date of a span of one day."""
    return F.date_from_unix_date(span - _FIRST_DAY)


def span_sketches(dated: DataFrame, col: str) -> DataFrame:
    """``(level, span, sketch)``: a sketch of the distinct ``col`` values for each span of dates that has any.

    Spans of level ``k`` are 2^k days long and lie end to end, so each holds two of the level below.
    """
    known = dated.filter(F.col("date").isNotNull() & F.col(col).isNotNull())
    days = known.groupBy("date").agg(F.hll_sketch_agg(col, HLL_LG_K).alias("sketch"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    spans = days.select("date", "sketch", levels).select("level", F.call_function("shiftright", _day(F.col("date")), F.col("level")).alias("span"), "sketch")
    return merged_spans(spans)


def merged_spans(spans: DataFrame) -> DataFrame:
    """One sketch per span from several; merging a sketch twice changes nothing."""
    return spans.groupBy("level", "span").agg(F.hll_union_agg("sketch").alias("sketch"))


def range_estimates(ranges: DataFrame, spans: DataFrame) -> DataFrame:
    """``(first_date, last_date, estimated_distinct)`` per row of ``(first_date, last_date)``.

    A range is put together from the fewest stored spans, at most two of each level.
    """
    # [start, end) in spans of level k; an odd start or end is not covered by the level above.
    shift = lambda day, k: F.call_function("shiftright", day, k)

    def ends(k: Column) -> Column:
        start, end = shift(_day(F.col("first_date")) + shift(F.lit(1 << LEVELS), F.lit(LEVELS) - k) - 1, k), shift(_day(F.col("last_date")) + 1, k)
        left = F.when((start < end) & (start % 2 == 1), start)
        right = F.when((start < end) & (end % 2 == 1), end - 1)
        return F.array(F.struct(k.alias("level"), left.alias("span")), F.struct(k.alias("level"), right.alias("span")))

    parts = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), ends))
    wanted = ranges.select("first_date", "last_date", F.inline(parts)).filter(F.col("span").isNotNull())
    found = wanted.join(spans, ["level", "span"]).groupBy("first_date", "last_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    return found.select("first_date", "last_date", F.hll_sketch_estimate("sketch").cast("double").alias("estimated_distinct"))
