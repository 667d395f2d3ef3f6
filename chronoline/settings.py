"""Job defaults and where jobs put the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Window sizes and watermark delay of the two reordering jobs.
ARRIVAL_WINDOW_MS = 1000  # processing-time job: 1 s tumbling windows of arrival time
EVENT_WINDOW_MS = 5000  # event-time job: 5 s tumbling windows of event time
WATERMARK_DELAY_MS = 1000  # event-time job: bounded disorder allowed before a window closes

# Event times that map to a timestamp: 0001-01-01T00:00:00.000Z .. 9999-12-31T23:59:59.999Z.
MIN_TS_MS = -62135596800000
MAX_TS_MS = 253402300799999

OUTPUT_DIR_CONF = "chronoline.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, also set on the SparkContext.

    Taken from the SparkContext's checkpoint folder or ``spark.checkpoint.dir``.
    On a cluster a missing setting is an error: every executor must see what
    is written, so no machine-local folder will do.  Only a local-mode session
    without one (a test or a laptop run) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("no checkpoint folder configured: set spark.checkpoint.dir to a shared path")
        root = tempfile.mkdtemp(prefix="chronoline-checkpoints-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``chronoline.output.dir`` when set, else a folder below the checkpoint root.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/chronoline-tables"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``.

    Each run writes to its own folder, so a DataFrame read from an earlier
    run keeps its files while later runs write theirs.
    """
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
