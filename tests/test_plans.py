"""Shape of the physical plans: pushdown, pruning, one parse, no Python in hot paths."""

from pyspark.sql import functions as F

from chronoline.operators.ordering import positions
from chronoline.plans import inputs
from chronoline.plans.reorder import reorder_event_time_rows, with_window
from tests.support import data_dir


def executed(df):
    """The final adaptive plan of ``df`` after running it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_event_time_reorder_shuffles_rows_once_and_stays_jvm_side(spark):
    rows = reorder_event_time_rows(inputs.timed(spark, data_dir("sf0.01")))
    plan = executed(rows)
    assert "ReusedExchange" in plan
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark):
    timed = inputs.timed(spark, data_dir("sf0.01")).select("id", "ts_ms")
    plan = timed._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<data:binary>" in plan


def test_positions_plan_has_one_full_shuffle(spark, scratch_dir):
    built = spark.range(1000).select(
        (F.col("id") % 3).cast("string").alias("g"), (F.col("id") % 7).alias("ts"), F.col("id").alias("seq")
    )
    built.write.parquet(scratch_dir + "/t")
    df = spark.read.parquet(scratch_dir + "/t")
    plan = executed(positions(with_window(df, "ts", 5), ["g"], F.col("ts"), ["seq"]))
    full_shuffles = [ln for ln in plan.splitlines() if "REPARTITION_BY_COL" in ln and "ReusedExchange" not in ln]
    assert len(full_shuffles) == 1
