"""Readers: message topics (Kafka or files standing in for it), the archive, listings."""
from connlens.sources.tables import (
    list_files,
    read_archive,
    read_archive_lines,
    read_table,
)

__all__ = [
    "list_files",
    "read_archive",
    "read_archive_lines",
    "read_table",
]
