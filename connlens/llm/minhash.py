"""Near-duplicate documents by MinHash with tensored banding.

Documents are compared as sets of word shingles. Two small collections of MinHash values
are computed per document; every pair of one entry from each collection is a table key, so
``t`` entries a side give ``t * t`` tables from ``2 * t`` entries. Documents that share a
key are verified on their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.llm.components import components
from connlens.operators.fences import settled
from connlens.streaming.storage import stored
from connlens.llm.words import mix, shingle_hashes, slices, text_bytes, word_hashes

#: MinHash values joined in one entry of a collection.
ROWS = 2

#: Chance to miss a pair that is exactly as similar as asked for.
MISS = 5e-4

#: Sets that one task compares with as many others at a time.
BLOCK = 512


def entries_for(percent: int) -> int:
    """Entries per collection that keep the chance to miss a pair at ``percent`` similarity below ``MISS``."""
    apart = 1 - (percent / 100) ** ROWS
    return math.ceil(math.log(MISS / 2) / math.log(apart))


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[object, np.ndarray]]:
    """Each row's id and its sorted distinct shingle hashes."""
    for part in slices(batch, "text"):
        hashes, first = shingle_hashes(*word_hashes(*text_bytes(part.column("text"))), words)
        for i, key in enumerate(part.column("id").to_pylist()):
            yield key, np.unique(hashes[first[i] : first[i + 1]])


def sketches(docs: DataFrame, words: int, entries: int) -> DataFrame:
    """``(id, n, digest, a, b)``: set size, digest of the set and the two collections, per row of ``(id, text)``."""
    rng = np.random.default_rng(entries)
    count = 2 * entries * ROWS
    factors = rng.integers(1, 2**63, count, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(1, 2**63, count, dtype=np.uint64)[:, None]

    def lowest(values: np.ndarray) -> np.ndarray:
        """The least value of each hash function, in runs so that a long text needs little memory."""
        runs = [(values[i : i + 8192] * factors + shifts).min(axis=1) for i in range(0, len(values), 8192)]
        return np.minimum.reduce(runs)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, digests, entries_a, entries_b = [], [], [], [], []
            for key, values in _shingle_sets(batch, words):
                ids.append(key)
                sizes.append(len(values))
                digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                if len(values):
                    least = mix(lowest(values)).reshape(2, entries, ROWS)
                    joined = mix(least[:, :, 0] * np.uint64(3) + least[:, :, 1]).view(np.int64)
                    entries_a.append(joined[0])
                    entries_b.append(joined[1])
                else:
                    entries_a.append(None)
                    entries_b.append(None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(entries_a, longs),
                    pa.array(entries_b, longs),
                ],
                ["id", "n", "digest", "a", "b"],
            )

    return docs.mapInArrow(sketch, "id long, n long, digest binary, a array<long>, b array<long>")


def _colliding(texts: DataFrame, entries: int) -> DataFrame:
    """``(hub, id)``: each text with the first text of every table slot it shares with others.

    Two texts that share a slot share its hub, so the pairs of a slot need not be listed.
    """
    pair = F.explode(F.sequence(F.lit(0), F.lit(entries * entries - 1)))
    slots = texts.select("id", "a", "b", pair.alias("i")).select(
        "id", F.xxhash64("i", F.get("a", F.expr(f"cast(i div {entries} as int)")), F.get("b", F.col("i") % entries)).alias("slot")
    )
    hubs = slots.groupBy("slot").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last")
    # Stored, so that Spark can split the join where very many texts share a slot.
    hubs = stored(hubs.drop("last"), "hubs")
    return slots.join(hubs.hint("merge"), "slot").where("id <> hub").select("hub", "id").distinct()


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared elements of each left set with each right set, by matrix products over runs of elements."""
    all_left, all_right = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(all_left, all_right)
    row_left = np.repeat(np.arange(len(left)), [len(x) for x in left])
    row_right = np.repeat(np.arange(len(right)), [len(x) for x in right])

    def places(values, rows):
        at = np.searchsorted(shared, values)
        inside = np.zeros(len(values), bool)
        near = at < len(shared)
        inside[near] = shared[at[near]] == values[near]
        order = np.argsort(at[inside], kind="stable")
        return at[inside][order], rows[inside][order]

    at_left, row_left = places(all_left, row_left)
    at_right, row_right = places(all_right, row_right)
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 4096):
        sides = []
        for at, rows, n in ((at_left, row_left, len(left)), (at_right, row_right, len(right))):
            a, b = np.searchsorted(at, [start, start + 4096])
            side = np.zeros((n, 4096), np.float32)
            side[rows[a:b], at[a:b] - start] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total.astype(np.int64)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(hub, id)`` that are similar enough, as edges ``(a, b)``.

    Pairs whose sizes alone rule that out are left out before any set is fetched. Sets are
    joined by sorting, never broadcast, so that plans are alike at every size.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    size = sets.select("id", (F.octet_length("set") / 8).alias("n"))
    sized = pairs.join(size, "id").join(size.toDF("hub", "m"), "hub")
    fitting = sized.where(100 * F.least("n", "m") >= percent * F.greatest("n", "m")).select("hub", "id")
    joined = fitting.join(sets.toDF("id", "x").hint("merge"), "id").join(sets.toDF("hub", "y").hint("merge"), "hub")
    return joined.select(F.col("id").alias("a"), F.col("hub").alias("b"), "x", "y").mapInArrow(check, "a long, b long")


def _links_past_hubs(pairs: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of texts that their hub did not take in with the other texts around that hub.

    Such texts are compared with all others of the hub in blocks of bounded size, one task
    per pair of blocks; only links that join different components are returned.
    """
    around = pairs.join(found.toDF("id", "own"), "id", "left").join(found.toDF("hub", "main"), "hub", "left")
    around = around.select(
        "hub", "id", F.coalesce("own", "id").alias("own"), (F.coalesce("own", "id") != F.coalesce("main", "hub")).alias("stray")
    )
    sizes = around.groupBy("hub").agg(F.count("*").alias("n"), F.count_if("stray").alias("strays")).where("strays > 0 and n > 1")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    around = around.join(sizes.select("hub", blocks("n").alias("all_blocks"), blocks("strays").alias("stray_blocks")), "hub")
    own_block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    strays = around.where("stray").select("hub", "id", "own", "stray", own_block("stray_blocks").alias("i"), every("all_blocks").alias("j"))
    others = around.select("hub", "id", "own", F.lit(False).alias("stray"), every("stray_blocks").alias("i"), own_block("all_blocks").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        stray = group.column("stray").to_numpy()
        ids, own = group.column("id").to_numpy(), group.column("own").to_numpy()
        values = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("set")]
        left, right = np.flatnonzero(stray), np.flatnonzero(~stray)
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        both = _common([values[i] for i in left], [values[i] for i in right])
        n = np.array([len(x) for x in values])
        near = 100 * both >= percent * (n[left][:, None] + n[right] - both)
        near &= own[left][:, None] != own[right]
        a, b = np.nonzero(near)
        # One link from a text to each component is enough.
        _, at = np.unique(np.stack([a, own[right][b]]), axis=1, return_index=True)
        return pa.table({"a": ids[left][a[at]], "b": ids[right][b[at]]})

    rows = strays.union(others).join(sets.hint("merge"), "id")
    return rows.groupBy("hub", "i", "j").applyInArrow(compare, "a long, b long")


def _probably_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose id is in ``wanted``, and a few others, without shuffling ``rows``.

    Ids are marked in a bitmap of 2^26 places, broadcast as at most 2^20 rows of 64 places.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 26)).alias("place")
    word, bit = F.expr("shiftright(place, 6)").alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))")
    marks = wanted.select(place).select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("marked"))
    placed = rows.withColumn("place", place).withColumn("word", word)
    return placed.join(F.broadcast(marks), "word").where(F.col("marked").bitwiseAND(bit) != 0).select(*rows.columns)


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, n_shingles, component_id, kept)`` per row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` per cent of their union; A-Z count as a-z. ``component_id`` is the smallest id
    reachable by links and ``kept`` marks the document that has it. Texts shorter than a
    shingle count as one; null, empty and blank texts have none and are linked with nothing,
    nor are rows with a null id, which are all kept. Rows that share an id count as one
    document. Copies are compared once, whatever their number. Other columns are not read.
    """
    entries = entries_for(percent)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketched = stored(sketches(rows, words, entries), "sketches")
    first = F.min(F.struct("id", "a", "b")).alias("first")
    texts = stored(
        sketched.where("n > 0 and id is not null").groupBy("digest").agg(first).select("digest", "first.*"), "texts"
    )
    pairs = stored(_colliding(texts, entries), "pairs")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                ids, values = zip(*_shingle_sets(part, words))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([x.tobytes() for x in values], pa.binary())], ["id", "set"])

    wanted = pairs.select("id").union(pairs.select("hub")).distinct()
    # Fenced, as Spark would move the exact join below the bitmap and shuffle all texts.
    likely = settled(_probably_in(rows, wanted))
    sets = stored(likely.join(wanted, "id", "left_semi").mapInArrow(to_sets, "id long, set binary"), "sets")
    links = stored(_verified(pairs, sets, percent), "links")
    more = _links_past_hubs(pairs, stored(components(links), "found"), sets, percent)
    found = components(links.union(more))
    classes = texts.select("digest", F.col("id").alias("node")).join(found, "node", "left")
    classes = classes.select("digest", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("n") > 0, F.col("component"))
    out = sketched.select("id", "n", "digest").join(classes, "digest", "left")
    out = out.select("id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce(own, "id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))).withColumnRenamed("id", id_column)
