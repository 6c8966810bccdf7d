"""Shapes of malformed payloads: what rejected messages have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.functions.text import utf8_text
from connlens.streaming.storage import stored

#: Stands for a token that too few payloads share, and for what follows the compared tokens.
ANY, MORE = "* ", "…"


def _grown(rows: DataFrame, level: int, common: DataFrame) -> DataFrame:
    """``rows`` with their shape longer by the token at ``level``, or by ``ANY`` if it is not a common one."""
    rows = rows.withColumn("_token", F.get("_tokens", F.lit(level))).join(F.broadcast(common), ["reason", "shape", "_token"], "left")
    step = F.when(F.col("_token").isNull(), "").when(F.col("_common"), F.col("_token")).otherwise(ANY)
    return rows.withColumn("shape", F.concat("shape", step)).drop("_token", "_common")


def payload_shapes(quarantined: DataFrame, *, tokens: int = 8, share: float = 0.05) -> DataFrame:
    """``quarantined`` messages (``value``, ``reason``, any others) with the ``shape`` of each payload.

    A payload is cut after blanks, commas and braces, and each number in it reads as 0. Its first
    ``tokens`` tokens lead down a tree, one tree per reason: a token has its own branch if at least two
    payloads, and ``share`` of all with that reason, take it; the others share one branch, written
    ``*``. The shape is the path. Null and empty payloads have an empty shape.

    A level has at most 1 / ``share`` branches of their own per reason, so they are broadcast. The
    tree is built from distinct beginnings with their counts.
    """
    masked = F.regexp_replace(F.coalesce(utf8_text(F.col("value")), F.lit("")), "[0-9]+", "0")
    found = F.regexp_extract_all(masked, F.lit(r"[^\s,{}]+[\s,{}]?|[\s,{}]"), F.lit(0))
    rows = quarantined.withColumn("_all", found)
    rows = rows.withColumns({"_tokens": F.slice("_all", 1, tokens), "_longer": F.size("_all") > tokens, "shape": F.lit("")}).drop("_all")

    heads = stored(rows.groupBy("reason", "_tokens").agg(F.count("*").alias("_n")), "payload-heads")
    totals = heads.groupBy("reason").agg(F.greatest(F.sum("_n") * share, F.lit(2)).alias("_least"))
    tree = heads.withColumn("shape", F.lit(""))
    for level in range(tokens):
        taken = tree.groupBy("reason", "shape", F.get("_tokens", F.lit(level)).alias("_token")).agg(F.sum("_n").alias("_n"))
        common = taken.where("_token is not null").join(F.broadcast(totals), "reason").where("_n >= _least")
        common = stored(common.select("reason", "shape", "_token", F.lit(True).alias("_common")), "payload-branches")
        tree, rows = _grown(tree, level, common), _grown(rows, level, common)
    shape = F.concat("shape", F.when(F.col("_longer"), MORE).otherwise(""))
    return rows.select(*quarantined.columns, shape.alias("shape"))
