"""Schemas of the data model: topic records, decoded events and the raw archive."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A record of a message topic, as a Kafka source returns it.
MESSAGE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# The JSON wire document. Every field is read as text: numbers, booleans, objects and
# arrays where a string is expected keep their JSON text.
JSON_DOCUMENT = "timestamp string, device_info struct<ip_address: string, browser: string>"

# The common event every metric consumes.
EVENT_COLUMNS = ["timestamp", "ip", "browser", "event_time"]

# The raw archive as headered CSV: the decoded event, read back as text and time.
ARCHIVE = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("ip", StringType()),
        StructField("browser", StringType()),
        StructField("event_time", TimestampType()),
    ]
)

# A file listing of the storage area.
FILE_LISTING = StructType(
    [
        StructField("path", StringType()),
        StructField("length", LongType()),
        StructField("modification_time", TimestampType()),
    ]
)
