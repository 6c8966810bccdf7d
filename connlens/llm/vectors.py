"""Near-duplicate vectors by sorted passes over random projections.

In each pass every vector gets a key of random projections' signs; sorted by it, similar vectors
tend to stand together. All vectors with the same key are compared, however many there are, so
the chance to miss a pair depends on its cosine only. Linked vectors are united across passes.
Links are then counted inside each group. Large runs and groups are compared in blocks.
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
from connlens.streaming.storage import stored

#: Chance to miss a pair that is exactly as similar as asked for.
MISS = 1e-3

#: Vectors of a run or group that are compared with as many others at once.
BLOCK = 1024

#: Bits by which keys may be longer than evenly spread vectors need.
MORE_BITS = 6


def passes_for(bits: int, cosine: float) -> int:
    """Passes that keep the chance to miss a pair at ``cosine`` below ``MISS``; it meets where all ``bits`` agree."""
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return 1 if meet >= 1 - MISS else math.ceil(math.log(MISS) / math.log1p(-meet))


def _key_bits(distinct: DataFrame, cosine: float) -> int:
    """The key length with which all passes together move the fewest vectors.

    Longer keys need more passes, shorter ones leave longer runs, whose vectors are sent once
    per block. How long runs get is counted in the first pass. Without any bits all vectors
    are compared in one pass.
    """
    longest = math.ceil(math.log2(max(1, distinct.count() / BLOCK))) + MORE_BITS
    runs = _keys(distinct, 1, longest, with_vectors=False).groupBy("size", "key").agg(F.count("*").alias("n"))
    runs = runs.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(longest))))
    runs = runs.groupBy("size", "bits", F.expr(f"shiftright(key, {longest} - bits)").alias("key")).agg(F.sum("n").alias("n"))
    moved = runs.groupBy("bits").agg(F.sum(F.col("n") * F.ceil(F.col("n") / BLOCK)).alias("rows")).collect()
    return min(((r["rows"] * passes_for(r["bits"], cosine), r["bits"]) for r in moved), default=(0, 0))[1]


def _unit_rows(values: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)
    # Scaling by the largest part first keeps squares of extreme components finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """``(id, digest, vector)`` per row of ``(id, vector)``; digest and vector are null if it cannot be compared."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch.column(1).to_pylist():
                row = np.array(vector if vector and None not in vector else [np.nan], np.float64)
                out.append(row.tobytes() if np.isfinite(row).all() and row.any() else None)
            digest = [x and hashlib.blake2b(x, digest_size=16).digest() for x in out]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digest, pa.binary()), pa.array(out, pa.binary())], ["id", "digest", "vector"])

    return vectors.mapInArrow(encode, "id long, digest binary, vector binary")


def _keys(vectors: DataFrame, passes: int, bits: int, *, with_vectors: bool = True) -> DataFrame:
    """``(pass, key, size)`` and, if asked for, ``(id, vector)``: each vector once per pass with its key."""

    def projections(size: int, number: int) -> np.ndarray:
        return np.random.default_rng([size, number]).standard_normal((size, 64))[:, :bits]

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple[int, int], np.ndarray] = {}
        places = 1 << np.arange(bits, dtype=np.int64)[::-1]
        for batch in batches:
            column = batch.column(1).to_pylist()
            sizes = np.array([len(x) for x in column])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                own = batch.take(pa.array(at)).columns if with_vectors else []
                rows = _unit_rows([column[i] for i in at])
                for number in range(passes):
                    if (size, number) not in planes:
                        planes[size, number] = projections(int(size) // 8, number)
                    key = (rows @ planes[size, number] > 0) @ places
                    filled = [pa.array(np.full(len(at), x, np.int32)) for x in (number, size)]
                    yield pa.RecordBatch.from_arrays([filled[0], pa.array(key), filled[1], *own], ["pass", "key", "size", "id", "vector"][: 3 + len(own)])

    fields = "pass int, key long, size int" + ", id long, vector binary" * with_vectors
    return vectors.select("id", "vector").mapInArrow(hashes, fields)


def _first_reachable(near: np.ndarray) -> np.ndarray:
    """For each row of a square link matrix, the first row that it is connected with."""
    first = np.arange(len(near))
    while True:
        lower = np.where(near, first, len(near)).min(axis=1, initial=len(near))
        lower = np.minimum(first, lower)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Each row once per pair of blocks that its block is in; ``blocks`` says how many its group has."""
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))


def _run_links(distinct: DataFrame, cosine: float) -> DataFrame:
    """Edges ``(a, b)`` that connect the linked vectors of each run of equal keys."""
    bits = _key_bits(distinct, cosine)
    passes = passes_for(bits, cosine)
    run = ["pass", "size", "key"]
    lengths = _keys(distinct, passes, bits, with_vectors=False).groupBy(*run).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    long_runs = stored(lengths.where("blocks > 1"), "long-runs")
    rows = _keys(distinct, passes, bits).join(long_runs, run, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))

    def links(group: pa.Table) -> pa.Table:
        ids, rows = group.column("id").to_numpy(), _unit_rows(group.column("vector").to_pylist())
        near = rows @ rows.T >= cosine
        np.fill_diagonal(near, False)
        linked = np.flatnonzero(near.any(axis=1))
        first = _first_reachable(near[np.ix_(linked, linked)])
        own, more = ids[linked], first != np.arange(len(linked))
        return pa.table({"a": own[more], "b": own[first[more]]})

    # Dealt by pair of blocks; Spark would be content with the join's partitions, which hold whole runs.
    pairs = _block_pairs(rows).select(*run, "low", "high", "id", "vector").repartition(*run, "low", "high")
    return pairs.groupBy(*run, "low", "high").applyInArrow(links, "a long, b long")


def _link_counts(members: DataFrame, cosine: float) -> DataFrame:
    """``(id, n)``: linked vectors, copies included, per vector of ``(component, id, copies, vector)``.

    A large group is dealt to blocks, and each pair of blocks is compared in a task of its own.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = _block_pairs(members.join(sizes, "component"))

    def count(group: pa.Table) -> pa.Table:
        vectors, copies = group.column("vector").to_pylist(), group.column("copies").to_numpy()
        block, ids = group.column("block").to_numpy(), group.column("id").to_numpy()
        sizes = np.array([len(x) for x in vectors])
        n = np.zeros(len(vectors), np.int64)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            rows, own = _unit_rows([vectors[i] for i in at]), block[at]
            near = rows @ rows.T >= cosine
            np.fill_diagonal(near, False)
            if own.min() != own.max():
                near &= own[:, None] != own
            elif group.column("low")[0] != group.column("high")[0]:
                near[:] = False
            n[at] = near @ copies[at]
        return pa.table({"id": ids, "n": n})

    pair = ["component", "low", "high"]
    counted = dealt.select(*pair, "block", "id", "copies", "vector").repartition(*pair).groupBy(*pair)
    return counted.applyInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(vectors: DataFrame, *, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(<id_column>, n_links, component_id, kept)`` per row of ``vectors``.

    Vectors are linked if their cosine in double precision is at least ``cosine``. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the vector that has it. Vectors that are null, empty or zero or
    hold null or non-finite parts are linked with nothing, nor are rows with a null id, which
    are all kept. Only vectors of equal length are compared; equal ones are compared once.
    Rows that share an id are vectors of their own, which can be linked with each other. Other
    columns are not read.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = stored(_usable(rows), "vectors")
    groups = usable.where("digest is not null and id is not null").groupBy("digest")
    distinct = stored(groups.agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("vector").alias("vector")), "distinct")
    found = stored(components(_run_links(distinct, cosine)), "groups")
    members = found.join(distinct, found["node"] == distinct["id"]).select("component", "id", "copies", "vector")
    counts = _link_counts(members, cosine)
    classes = distinct.select("digest", F.col("id").alias("node"), "copies").join(found, "node", "left").join(counts.withColumnRenamed("id", "node"), "node", "left")
    classes = classes.select("digest", F.coalesce("component", "node").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = usable.select("id", F.when(F.col("id").isNotNull(), F.col("digest")).alias("digest")).join(classes, "digest", "left")
    out = out.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))).withColumnRenamed("id", id_column)
