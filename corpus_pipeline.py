"""Prepares a document table for training, stage by stage.

Toxic documents go, then those of low quality; lines that repeat across documents are dropped,
one document of each near-duplicate group stays, and what is left is packed into sequences.
Every stage but the last returns the columns of its input. Rows with null ids or texts pass
through the stages by the rules of the operators they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm import divergence, lines, minhash, packing, toxicity
from connlens.streaming.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the labelled ones, scores under one half."""
    grammar = toxicity.fit_from_tables(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), grammar) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents long and varied enough, and near the histograms of their language."""
    return docs.where(divergence.quality(F.col("text"), divergence.references(docs), lang=F.col("lang"))["kept"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, each line that several share only in the last of them; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = lines.drop_repeated_lines(docs, keep=tuple(others))
    place = {c: f"c{i}" for i, c in enumerate(["doc_id", "text", *others])}
    cleaned = cleaned.toDF(*place.values(), "n_lines", "n_dropped")
    columns = {c: F.col(place[c]) for c in docs.columns}
    if "n_chars" in columns:
        changed = F.col("n_dropped") > 0
        columns["n_chars"] = F.when(changed, F.char_length(place["text"]).cast("long")).otherwise(columns["n_chars"])
    return cleaned.select([column.alias(c) for c, column in columns.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % equal, the one with the smallest id."""
    found = minhash.near_duplicates(docs, words=5, percent=80)
    gone = found.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2,048 to 16,384 bytes."""
    return packing.pack(docs, packing.byte_length(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``, each written and read again before the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
