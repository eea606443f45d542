"""Table schemas, readers, the change feed and snapshot storage."""

from stallbook.sources.tables import (
    KEYS,
    LINE_KEY,
    REFERENCES,
    SCHEMAS,
    SOURCE_TABLES,
    read_table,
    read_tables,
)

__all__ = [
    "KEYS",
    "LINE_KEY",
    "REFERENCES",
    "SCHEMAS",
    "SOURCE_TABLES",
    "read_table",
    "read_tables",
]
