"""Decoding jobs over the landed message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.operators import decode
from connlens.operators.shapes import payload_shapes
from connlens.sources import read_table

CSV_TOPIC = "csv_messages"
JSON_TOPIC = "json_messages"


def csv_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV topic records."""
    return read_table(spark, root, CSV_TOPIC)


def json_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON topic records."""
    return read_table(spark, root, JSON_TOPIC)


def wire_events(
    spark: SparkSession,
    root: str,
    outputs: tuple[str, ...],
    wires: tuple[str, ...] = ("csv", "json"),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decoded events of the given wires with only the ``outputs`` event columns and a
    ``wire`` column, for jobs that need no message key: only the payload (and ``keep``)
    columns are read, and only the wanted fields are decoded."""
    parts = []
    for wire in wires:
        topic = CSV_TOPIC if wire == "csv" else JSON_TOPIC
        messages = read_table(spark, root, topic).select("value", *keep)
        if wire == "csv":
            events = decode.decode_csv(messages, keep=list(keep), outputs=outputs)
        else:
            events = decode.decode_json(messages, keep=list(keep), outputs=outputs)
        parts.append(events.select(F.lit(wire).alias("wire"), *events.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def decode_csv_events(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV message as an event, keyed by (topic, partition, offset)."""
    return decode.decode_csv(csv_messages(spark, root))


def decode_csv_keep_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV message decoded the legacy way: the agent keeps its quote characters."""
    return decode.decode_csv(csv_messages(spark, root), keep_quotes=True)


def decode_json_events(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON message as an event, keyed by (topic, partition, offset)."""
    return decode.decode_json(json_messages(spark, root))


def unified_events(spark: SparkSession, root: str) -> DataFrame:
    """Both topics decoded into one event table with a ``wire`` column."""
    return decode.unify(decode_csv_events(spark, root), decode_json_events(spark, root))


def message_events(spark: SparkSession, root: str) -> DataFrame:
    """Both topics decoded, with the broker arrival time as ``arrival``."""
    csv = decode.decode_csv(csv_messages(spark, root).withColumnRenamed("timestamp", "arrival"), keep=["arrival"])
    js = decode.decode_json(json_messages(spark, root).withColumnRenamed("timestamp", "arrival"), keep=["arrival"])
    return decode.unify(csv, js)


def csv_events_with_arrival(spark: SparkSession, root: str) -> DataFrame:
    messages = csv_messages(spark, root).withColumnRenamed("timestamp", "arrival")
    return decode.decode_csv(messages, keep=["arrival"])


def csv_decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """CSV messages that fail validation, with the first reason."""
    return decode.quarantined(decode.csv_reason(csv_messages(spark, root)))


def json_decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """JSON messages that fail validation, with the first reason."""
    return decode.quarantined(decode.json_reason(json_messages(spark, root)))


def malformed_payload_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined message of both topics with the shape of its payload, to find the faulty producer."""
    shapes = [payload_shapes(bad(spark, root)) for bad in (csv_decode_quarantine, json_decode_quarantine)]
    return shapes[0].unionByName(shapes[1]).drop("value")


def write_validated(with_reason: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Write passing events and quarantined messages to their own tables.

    The decoded frame is persisted for the two writes, so the source is read once.
    Streaming jobs call this from ``foreachBatch``, where a frame is one micro-batch.
    """
    with_reason.persist()
    try:
        decode.passed(with_reason).write.mode("append").parquet(events_path)
        decode.quarantined(with_reason).write.mode("append").parquet(quarantine_path)
    finally:
        with_reason.unpersist()


def quarantine_stream(
    messages: DataFrame, wire: str, events_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
):
    """Start a stream that validates messages and writes both outcomes each batch."""
    reason = decode.csv_reason if wire == "csv" else decode.json_reason

    def write(batch: DataFrame, batch_id: int) -> None:
        write_validated(reason(batch), events_path, quarantine_path)

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
