"""Jobs: each function takes a SparkSession and a data root (a folder holding the
named tables) and returns the job's result DataFrame. Streaming jobs write under the
session's shared checkpoint folder and return what their sinks hold."""
