"""Merkle manifests: a root digest for a whole table, and a witness with which each row proves that it is in it.

Rows are leaves, in order within their group; two neighbours become one node until one is left per
group, and the groups' nodes become the root in the same way. Leaves are appended one by one, and
every open subtree keeps partial witnesses for its leaves: when the subtree beside it is complete,
both are joined and their witnesses grow by the other's digest. Aligned blocks of leaves are
appended by tasks of their own. The blocks' roots are then appended like leaves, and what their
witnesses say holds for every leaf of the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connlens.operators.ranks import numbered
from connlens.streaming.storage import stored

#: Levels of the tree that one task builds: it appends up to two to this power of nodes.
LEVELS = 14

#: Steps of a witness: no sibling, or the digest of the one before or after.
ALONE, BEFORE, AFTER = b"\x00", b"\x01", b"\x02"


def joined(*digests: bytes) -> bytes:
    """The SHA-256 digest of the digests in hexadecimal, one after the other."""
    return hashlib.sha256("".join(x.hex() for x in digests).encode()).digest()


class Subtrees:
    """Open subtrees of the leaves appended so far, each with partial witnesses.

    Appending can go on at any time; only ``close`` ends the tree.
    """

    def __init__(self) -> None:
        self.witnesses: list[bytearray] = []
        #: Height, digest and first leaf of each open subtree, from left to right.
        self.open: list[tuple[int, bytes, int]] = []

    def append(self, leaf: bytes) -> None:
        self.open.append((0, leaf, len(self.witnesses)))
        self.witnesses.append(bytearray())
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._join()

    def _extend(self, first: int, end: int, step: bytes) -> None:
        for witness in self.witnesses[first:end]:
            witness += step

    def _join(self) -> None:
        height, right, middle = self.open.pop()
        _, left, first = self.open.pop()
        self._extend(first, middle, AFTER + right)
        self._extend(middle, len(self.witnesses), BEFORE + left)
        self.open.append((height + 1, joined(left, right), first))

    def close(self, height: int = 0) -> bytes:
        """Join what is open, the last subtree alone where it has no sibling, up to ``height`` at least."""
        while len(self.open) > 1 or self.open[-1][0] < height:
            if len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
                self._join()
                continue
            own, digest, first = self.open.pop()
            self._extend(first, len(self.witnesses), ALONE)
            self.open.append((own + 1, joined(digest), first))
        return self.open[0][1]


def steps(witness: bytes) -> list[tuple[bytes, bytes]]:
    """Each step's kind and sibling, from the leaf upwards."""
    out, at = [], 0
    while at < len(witness):
        kind = witness[at : at + 1]
        end = at + 1 + (0 if kind == ALONE else 32)
        out.append((kind, witness[at + 1 : end]))
        at = end
    return out


def fold(leaf: bytes, witness: bytes) -> bytes:
    """The root that follows from a leaf and its witness."""
    for kind, sibling in steps(witness):
        leaf = joined(leaf) if kind == ALONE else joined(sibling, leaf) if kind == BEFORE else joined(leaf, sibling)
    return leaf


def _witnessed(nodes: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with ``witness``, ``subroot`` and ``root``; ``top`` gives these for trees of one node.

    ``nodes`` has ``tree``, ``place``, ``n``, ``node`` and any other columns.
    """
    if nodes.where("n > 1").isEmpty():
        return top(nodes)
    others = [c for c in nodes.columns if c != "n"]
    block = F.shiftright("place", LEVELS).alias("block")

    def height(n: int) -> int:
        return LEVELS if n > 1 << LEVELS else 0

    def root_of(group: pa.Table) -> pa.Table:
        tree = Subtrees()
        for node in group.sort_by("place").column("node").to_pylist():
            tree.append(node)
        first = group.slice(0, 1)
        n = first.column("n")[0].as_py()
        return first.select(["tree", "block"]).append_column("n", pa.array([-(-n >> LEVELS)], pa.int64())).append_column("node", pa.array([tree.close(height(n))], pa.binary()))

    blocks = nodes.select("tree", "place", "n", "node", block).groupBy("tree", "block").applyInArrow(root_of, "tree string, block long, n long, node binary")
    above = _witnessed(stored(blocks.withColumnRenamed("block", "place"), "blocks"), top)

    found = ["witness", "subroot", "root"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.select(others).schema)

    def extend(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")  # The row of the block itself has place -1.
        block, leaves = group.slice(0, 1), group.slice(1)
        tree = Subtrees()
        for node in leaves.column("node").to_pylist():
            tree.append(node)
        tree.close(height(leaves.column("n")[0].as_py()))
        rest, subroot, root = (block.column(c)[0].as_py() for c in found)
        values = [[bytes(x) + rest for x in tree.witnesses], [subroot] * len(leaves), [root] * len(leaves)]
        out = leaves.select(others)
        for name, column in zip(found, values):
            out = out.append_column(name, pa.array(column, pa.binary()))
        return out

    heads = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), *found)
    rows = nodes.withColumn("block", block).unionByName(heads, allowMissingColumns=True)
    return rows.groupBy("tree", "block").applyInArrow(extend, f"{schema}, witness binary, subroot binary, root binary")


def _one_tree(nodes: DataFrame) -> DataFrame:
    """Witnesses of the only nodes of all trees, which together are the leaves of the last one."""
    named = nodes.drop("place", "n").withColumnRenamed("tree", "name").withColumn("tree", F.lit(""))
    last = lambda node: node.select("*", F.lit(b"").alias("witness"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    found = _witnessed(numbered(named, "tree", ["name"]), last)
    kept = [c for c in nodes.columns if c not in ("tree", "place", "n")]
    return found.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), *kept, "witness", F.col("node").alias("subroot"), "root")


def leaf(*columns: Column) -> Column:
    """A row's digest: of ``-`` for each null, else of the value's UTF-8 byte count, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts]).cast("binary"), 256))


def manifest(rows: DataFrame, leaf: Column, *, group_column: str, id_column: str = "doc_id", keep: dict[str, Column] | None = None) -> DataFrame:
    """``(<id_column>, leaf, witness, subroot, root, *keep)`` per row: its place in the tree of all rows.

    ``leaf`` is the row's digest. Rows of a group ascend by id (null first; of equal ids, by
    digest), groups by name (null first). ``subroot`` is the group's digest and ``root`` that of
    the table; ``fold(leaf, witness)`` gives the root. ``keep`` names columns to carry along.
    An empty table has no rows and no root.
    """
    keep = keep or {}
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    named = [column.alias(f"kept_{i}") for i, column in enumerate(keep.values())]
    leaves = rows.select(group.alias("tree"), F.col(id_column).alias("id"), leaf.alias("node"), *named)
    out = _witnessed(numbered(leaves, "tree", ["id", "node"]), _one_tree)
    kept = [F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)]
    return out.select(F.col("id").alias(id_column), F.col("node").alias("leaf"), "witness", "subroot", "root", *kept)


def folded(leaf: Column, witness: Column) -> Column:
    """A struct of the digest of a witness's siblings, and the root that follows from the leaf."""

    @F.arrow_udf("struct<siblings: binary, root: binary>")
    def follow(leaves: pa.Array, witnesses: pa.Array) -> pa.Array:
        witnesses = witnesses.to_pylist()
        siblings = [joined(*[x for kind, x in steps(w) if kind != ALONE]) for w in witnesses]
        roots = [fold(x, w) for x, w in zip(leaves.to_pylist(), witnesses)]
        return pa.StructArray.from_arrays([pa.array(siblings, pa.binary()), pa.array(roots, pa.binary())], ["siblings", "root"])

    return follow(leaf, witness)
