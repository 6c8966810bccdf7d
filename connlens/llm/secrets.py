"""Secrets in texts, judged by how many owners hold the same value.

Patterns find candidates: assigned passwords and tokens, access keys, long hexadecimal values
and other opaque tokens. A value that many owners hold is an example that was copied around; one
that a single owner holds looks live. So every value is counted over the whole corpus, by
distinct repositories and owners, and the counts decide. Everything is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connlens.operators.fences import settled
from connlens.streaming.storage import stored

#: Pattern of each kind, in the order in which spans that start together are listed.
KINDS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{14,})",
    "hex": r"([0-9a-f]{16,})",
    "opaque": r"([A-Za-z0-9_-]{20,})",
}

#: Least length of an assigned value; shorter ones are read over like any other text.
LEAST_ASSIGNED = 12

#: What an opaque token holds besides its length, so that compound words and slugs are not taken.
OPAQUE_PARTS = ("[A-Z]", "[a-z]", "[0-9][^0-9]+[0-9]+[^0-9]+[0-9]")

_STRETCH = 256


def _running_sums(numbers: Column) -> Column:
    """The sum up to each element; taken in stretches, so that long arrays do not take quadratic time."""
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)

    def sums(i: Column) -> Column:
        before = F.array(total(F.slice(numbers, F.lit(1), i * _STRETCH)))
        grown = F.aggregate(F.slice(numbers, i * _STRETCH + 1, F.lit(_STRETCH)), before, lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))
        return F.slice(grown, F.lit(2), F.lit(_STRETCH))

    stretches = F.sequence(F.lit(0), F.expr("0") + F.floor((F.size(numbers) - 1) / _STRETCH).cast("int"))
    return F.when(F.size(numbers) > 0, F.flatten(F.transform(stretches, sums))).otherwise(F.array().cast("array<int>"))


def _spans(order: int, kind: str) -> Column:
    """Spans of the kind as structs ``(start, kind, end, value)``, from its matches and the ends of these."""
    pattern = F.lit(KINDS[kind])

    def span(match: Column, i: Column) -> Column:
        end = F.get(f"{kind}_ends", i)
        value = F.regexp_extract(match, KINDS[kind], 1)
        return F.struct((end - F.char_length(match)).alias("start"), F.lit(order).alias("kind"), end.alias("end"), value.alias("value"))

    spans = F.transform(f"{kind}_found", span)
    if kind == "assign":
        spans = F.filter(spans, lambda x: F.char_length(x["value"]) >= LEAST_ASSIGNED)
    if kind == "opaque":
        for part in OPAQUE_PARTS:
            spans = F.filter(spans, lambda x: x["value"].rlike(part))
    return spans


def find_candidates(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` without ``text``, with ``spans``: ``(start, kind, end, value)`` of every candidate, in order.

    ``kind`` is the place in ``KINDS``; places count code points and ``end`` is exclusive. The
    text around the matches gives their places. Opaque tokens that touch another kind's span are
    left out. A null text has no spans.
    """
    others = [c for c in rows.columns if c != text]
    none = F.array().cast("array<string>")
    for kind, pattern in KINDS.items():
        has = F.col(text).rlike(pattern)
        rows = rows.withColumn(f"{kind}_found", F.when(has, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none))
        rows = rows.withColumn(f"{kind}_around", F.when(has, F.transform(F.split(text, pattern, -1), F.char_length)))
    rows = settled(rows.drop(text))
    for kind in KINDS:
        steps = F.transform(f"{kind}_found", lambda x, i: F.char_length(x) + F.get(f"{kind}_around", i))
        rows = rows.withColumn(f"{kind}_steps", steps)
    rows = settled(rows)
    rows = settled(rows.select(*others, *[f"{k}_found" for k in KINDS], *[_running_sums(F.col(f"{k}_steps")).alias(f"{k}_ends") for k in KINDS]))
    *named, opaque = [_spans(order, kind) for order, kind in enumerate(KINDS)]
    rows = settled(rows.select(*others, F.concat(*named).alias("named"), opaque.alias("opaque")))
    apart = lambda x: ~F.exists("named", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    return rows.select(*others, F.array_sort(F.concat("named", F.filter("opaque", apart))).alias("spans"))


def find_secrets(
    docs: DataFrame,
    *,
    owner_column: str,
    repository_column: str,
    max_owners: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(<id_column>, spans)`` per row of ``docs``: every candidate and who else holds its value.

    ``spans`` holds structs ``(start, kind, end, owners, repositories, live)`` in order of place,
    ``kind`` by name. A value is live-looking if at most ``max_owners`` owners hold it anywhere;
    opaque tokens are listed only if they are. Repositories are counted within their owner. Null
    owners count together as one owner, null repositories as one repository. Null and empty texts
    have no spans. Rows that share an id are judged each on their own; equal texts are looked up once.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(owner_column).cast("string")), F.lit("")).alias("owner"),
        F.coalesce(F.concat(F.lit("="), F.col(repository_column).cast("string")), F.lit("")).alias("repository"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        text.alias("text"),
    )
    found = find_candidates(rows)
    hashed = lambda x: F.struct(x["start"], x["kind"], x["end"], F.unhex(F.sha2(x["value"].cast("binary"), 256)).alias("value"))
    found = stored(found.withColumn("spans", F.transform("spans", hashed)), "candidates")
    having, without = found.where(F.size("spans") > 0), found.where(F.size("spans") == 0)

    # Level by level, so that a value held everywhere is counted in many tasks.
    holders = having.select("owner", "repository", F.explode("spans.value").alias("value")).distinct()
    per_owner = holders.groupBy("value", "owner").agg(F.count("*").alias("n"))
    # Stored, so that Spark can split the join where one value stands in very many texts.
    uses = stored(per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")), "holders")

    names = F.array(*[F.lit(k) for k in KINDS])
    in_texts = having.select("digest", F.explode("spans").alias("span")).distinct().select("digest", "span.*").join(uses, "value")
    live = F.col("owners") <= max_owners
    judged = in_texts.where(live | (F.col("kind") < len(KINDS) - 1)).groupBy("digest").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", live.alias("live")))).alias("spans")
    )
    named = lambda x: F.struct(x["start"], F.get(names, x["kind"]).alias("kind"), x["end"], x["owners"], x["repositories"], x["live"])
    judged = stored(judged.select("digest", F.transform("spans", named).alias("spans")), "judged")
    empty = F.array().cast(judged.schema["spans"].dataType)
    out = having.select("id", "digest").join(judged, "digest", "left").select("id", F.coalesce("spans", empty).alias("spans"))
    return out.union(without.select("id", empty.alias("spans"))).withColumnRenamed("id", id_column)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
