"""Removal of lines that repeat across documents, with levelled sorted runs of line hashes.

A run holds distinct line hashes in order, with the number of documents that hold them and the
largest document id. Each batch of documents is merge-joined with the runs so far: hashes that
no run has become a run of their own, the others are noted as met again. When a level has
``FAN_OUT`` runs they are merged into one of the next level, so few runs remain however many
batches came. Only hashes that repeat are counted up at the end, to tell which lines go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.streaming.storage import stored

#: Runs of a level that are merged into one of the next.
FAN_OUT = 3

_BLANK = " \t\n\r\x0b\x0c"


def line_key(line: str, least: int) -> bytes | None:
    """A 128-bit hash of the line without blanks around it and with A-Z as a-z; null if it is too short."""
    line = line.strip(_BLANK)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= least else None


class LineRuns:
    """Line hashes of all batches so far: ``(key, n_docs, last_id)`` runs by level; each hash is in one run only."""

    _SCHEMA = "key binary, n_docs long, last_id long"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[DataFrame]] = []
        self.again: list[DataFrame] = []

    def known(self) -> DataFrame:
        """The rows of all runs."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else self.spark.createDataFrame([], self._SCHEMA)

    def add(self, lines: DataFrame) -> None:
        """Add a batch's ``(id, key)`` rows, one per document and distinct line."""
        batch = lines.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("id").alias("last_id"))
        before = self.known().select("key", F.col("n_docs").alias("docs_before"), F.col("last_id").alias("id_before"))
        joined = stored(batch.join(before, "key", "left").sortWithinPartitions("key"), "batch")
        self.again.append(joined.where("docs_before is not null"))
        run = joined.where("docs_before is null").select("key", "n_docs", "last_id")
        for level in self.levels:
            level.append(run)
            if len(level) < FAN_OUT:
                return
            run = stored(reduce(DataFrame.union, level).repartition("key").sortWithinPartitions("key"), "run")
            level.clear()
        self.levels.append([run])

    def repeated(self, min_docs: int) -> DataFrame:
        """``(key, last_id)`` of the lines that at least ``min_docs`` documents hold."""
        # What a run says of a hash comes with every later meeting, so it counts once.
        at_once = self.known().where(F.col("n_docs") >= min_docs)
        at_once = at_once.select("key", F.lit(0).cast("long").alias("n_docs"), "last_id", F.col("n_docs").alias("docs_before"), F.col("last_id").alias("id_before"))
        n_docs = F.sum("n_docs") + F.max("docs_before")
        counted = reduce(DataFrame.union, self.again, at_once).groupBy("key")
        counted = counted.agg(n_docs.alias("n_docs"), F.max(F.greatest("last_id", "id_before")).alias("last_id"))
        return counted.where(F.col("n_docs") >= min_docs).select("key", "last_id")

    def dropped(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """``(id, keys)``: the lines that each document of ``(id, key)`` loses to a later one."""
        # Stored, so that Spark can split the join where one line stands in very many documents.
        lost = lines.join(stored(self.repeated(min_docs), "repeated"), "key").where(F.col("id") < F.col("last_id"))
        return lost.groupBy("id").agg(F.collect_list("key").alias("keys"))


def _line_keys(docs: DataFrame, least: int) -> DataFrame:
    """``(id, key)`` per document and distinct line of at least ``least`` characters."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {line_key(x, least) for x in (text.as_py() or "").split("\n") if len(x) >= least}
                found.discard(None)
                ids += [doc] * len(found)
                out += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], ["id", "key"])

    return docs.where("id is not null").select("id", "text").mapInArrow(keys, "id long, key binary")


def _cleaned(docs: DataFrame, lost: DataFrame, least: int) -> DataFrame:
    """``docs`` with ``text`` less its lost lines, and the counts of lines before and dropped."""
    columns = docs.columns
    place = columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, keys in zip(batch.column(place), batch.column(len(columns))):
                text, keys = text.as_py(), set(keys.as_py() or ())
                lines = (text or "").split("\n")
                kept = [x for x in lines if len(x) < least or line_key(x, least) not in keys] if keys else lines
                texts.append("\n".join(kept) if keys else text)
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            out = [batch.column(i) for i in range(len(columns))]
            out[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*out, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], [*columns, "n_lines", "n_dropped"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    rows = docs.join(lost, "id", "left").select(*columns, "keys")
    return rows.mapInArrow(clean, f"{schema}, n_lines long, n_dropped long")


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(<id_column>, <text_column>, *keep, n_lines, n_dropped)`` per row of ``docs``, without repeated lines.

    Lines are compared without blanks around them and with A-Z as a-z. A line of at least
    ``min_chars`` characters that ``min_docs`` documents hold stays only in the document with
    the largest id, as often as it stands there. Other lines stay as they are, joined by line
    feeds. A null or empty text has one empty line and stays null or empty; rows with a null
    id are neither counted nor changed; rows that share an id count as one document. The documents are added to the runs in ``batches`` parts.
    """
    names = [id_column, text_column, *keep]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)])
    lines = stored(_line_keys(rows, min_chars).withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches))), "lines")
    lines = lines.select("batch", "id", "key")
    runs = LineRuns(docs.sparkSession)
    for i in range(batches):
        runs.add(lines.where(F.col("batch") == i).select("id", "key").distinct())
    lost = runs.dropped(lines.select("id", "key"), min_docs)
    return _cleaned(rows, lost, min_chars).toDF(*names, "n_lines", "n_dropped")
