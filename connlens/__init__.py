"""connlens: Spark-native analytics for web connection logs.

Connection events (time, client address, user agent) arrive on message topics as CSV
lines or JSON documents. connlens decodes both wire formats into one event schema,
counts connections in batch reports, watermarked streaming windows and running totals,
writes the results to file or transactional sinks, and maintains the storage area that
streaming sinks leave behind (inventory, compaction, recovery).

Every job is expressed with the DataFrame / Structured Streaming API so that Catalyst
plans it and Spark partitions, shuffles and spills it.
"""

__version__ = "0.1.0"
