"""Column expressions shared by all jobs; all run JVM-side inside codegen."""

from chronoline.functions.codec import (
    LINE_PATTERN,
    decode_payload,
    is_valid_payload,
    parse_line,
    render_text,
    wire_line,
)
from chronoline.functions.time import (
    epoch_ms,
    event_time,
    in_event_time_range,
    window_start,
)

__all__ = [
    "LINE_PATTERN",
    "decode_payload",
    "epoch_ms",
    "event_time",
    "in_event_time_range",
    "is_valid_payload",
    "parse_line",
    "render_text",
    "window_start",
    "wire_line",
]
