"""Readers and writers: declared schemas, never inferred."""

from chronoline.sources.records import (
    STREAM_RECORDS_SCHEMA,
    read_stream_records,
    read_stream_records_stream,
    scan_records,
)
from chronoline.sources.tables import (
    CHANGE_ROWS_SCHEMA,
    LANDED_LINES_SCHEMA,
    SHARD_CHECKPOINTS_SCHEMA,
    WINDOW_PARTIALS_SCHEMA,
    read_change_rows,
    read_landed_lines,
    read_shard_checkpoints,
    read_window_partials,
)

__all__ = [
    "CHANGE_ROWS_SCHEMA",
    "LANDED_LINES_SCHEMA",
    "SHARD_CHECKPOINTS_SCHEMA",
    "STREAM_RECORDS_SCHEMA",
    "WINDOW_PARTIALS_SCHEMA",
    "read_change_rows",
    "read_landed_lines",
    "read_shard_checkpoints",
    "read_stream_records",
    "read_stream_records_stream",
    "read_window_partials",
    "scan_records",
]
