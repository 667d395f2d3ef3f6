"""chronoline: put out-of-order change events back in event-time order, on Spark.

Change events arrive as ``id,operation,ts_ms`` payloads, often out of order.
The library reads them from a stream or from landed files, drops malformed
ones, groups them per entity into tumbling windows (by arrival time or by
event time with a watermark) and emits each entity's events in timestamp
order.  Every job is a DataFrame plan: batch jobs backfill whole tables,
streaming jobs run the same expressions per micro-batch.

Modules:

* ``sources``   -- declared schemas and readers/writers for records, files, sinks
* ``functions`` -- column expressions: UTF-8 repair, the line parser, time helpers
* ``operators`` -- DataFrame -> DataFrame building blocks (parse, order, lateness)
* ``plans``     -- whole batch jobs over tables, one function per job
* ``streaming`` -- Structured Streaming versions of the jobs
"""

from chronoline.settings import (
    ARRIVAL_WINDOW_MS,
    EVENT_WINDOW_MS,
    MAX_TS_MS,
    MIN_TS_MS,
    WATERMARK_DELAY_MS,
)

__all__ = [
    "ARRIVAL_WINDOW_MS",
    "EVENT_WINDOW_MS",
    "MAX_TS_MS",
    "MIN_TS_MS",
    "WATERMARK_DELAY_MS",
]
