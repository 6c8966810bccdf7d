"""Corpus jobs over a data root: each takes ``(spark, root)`` and returns a DataFrame.

A data root holds the tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html) as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm import bpe, divergence, licenses, lines, merkle, minhash, packing, resharding, secrets, spelling, toxicity, vectors, warc
from connlens.streaming.storage import new_work_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE tokens of every document: count, digest of the ids, digest of the decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.token_digests(table(spark, root, "documents"), ranks)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by 85 % equal three-word shingles, with the document that each group keeps."""
    return minhash.near_duplicates(table(spark, root, "documents"), words=3, percent=85)


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that later documents repeat: line counts and the digest of what stays."""
    cleaned = lines.drop_repeated_lines(table(spark, root, "documents"), min_chars=20, min_docs=3)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by the clause grammar, learned from the labels that are not held out."""
    docs = table(spark, root, "documents")
    grammar = toxicity.fit_from_tables(docs, table(spark, root, "labels"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is near enough to its language to keep."""
    docs = table(spark, root, "documents")
    judged = docs.select("doc_id", divergence.quality(F.col("text"), divergence.references(docs), lang=F.col("lang")).alias("judged"))
    return judged.select("doc_id", "judged.*")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to a web archive, equal payloads once, and what reading it back restores."""
    folder = new_work_folder(spark, "archive")
    warc.write_archive(table(spark, root, "pages"), folder)
    return warc.archive_index(spark, folder)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2,048 to 16,384 bytes."""
    return packing.pack(table(spark, root, "documents"), packing.byte_length(F.col("text")))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents moved from shards by source, which are uneven, to eight shards of equal bytes."""
    docs = table(spark, root, "documents")
    by_source = docs.withColumn("old_shard", F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(8)))
    moved = resharding.reshard(by_source, new_work_folder(spark, "shards"), old_shard="old_shard", shards=8)
    return moved.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more: links and group of each, and which one the group keeps."""
    return vectors.near_duplicate_vectors(table(spark, root, "embeddings"), cosine=0.9)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and texts found in every document."""
    return licenses.find_licenses(table(spark, root, "documents"))


def owned_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, and how many of their values only one source holds.

    The source counts as owner and each of its documents as a repository.
    """
    found = secrets.find_secrets(table(spark, root, "documents"), owner_column="source", repository_column="doc_id")
    of_kind = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    patterned = F.filter("spans", lambda x: x["kind"] != "opaque")
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secrets.listed(patterned).cast("binary"), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"),
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle tree over all documents by language, and a check of every document against its root.

    In one of seven documents the length is altered before the check, which must then fail.
    """
    docs = table(spark, root, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    checked = merkle.leaf(*[F.when(altered, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else F.col(c) for c in fields])
    found = merkle.manifest(docs, merkle.leaf(*[F.col(c) for c in fields]), group_column="lang", keep={"checked": checked})
    digest = lambda c: F.lower(F.hex(c))
    return found.withColumn("folded", merkle.folded(F.col("checked"), F.col("witness"))).select(
        "doc_id",
        *[digest(c).alias(c) for c in ("leaf", "subroot", "root")],
        digest("folded.siblings").alias("proof_sha256"),
        digest("folded.root").alias("folded_root"),
        (F.col("folded.root") == F.col("root")).alias("verified"),
    )


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words of seven letters or more in all documents, each with the more frequent spelling it stands for.

    One in 31 words of a document loses a letter first, so that there are slips to find.
    """
    counted = spelling.count_words(table(spark, root, "documents"), min_chars=7, change=spelling.drop_a_letter(31))
    return spelling.spelling_variants(counted.where("n >= 2"), times=10)
