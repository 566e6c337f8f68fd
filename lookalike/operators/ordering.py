"""Distributed global row numbering.

``row_number()`` over a window without ``partitionBy`` moves every row into one
task. Here the rows are range-partitioned and sorted by Spark, each row gets a
local position from ``monotonically_increasing_id``, and a table with one row per
partition supplies each partition's offset. The sorted rows are checkpointed
first, so positions and offsets come from the same materialised partitions even
if executors are lost and tasks re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.config import checkpoint_dir

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no", kind: str = "int") -> DataFrame:
    """Adds ``name`` = 1, 2, ... in the order given by ``order`` (a total order is expected).

    ``kind`` is the type of the numbers; tables that may pass two billion rows need ``long``.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a single small task computes the offsets.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast(kind))
        .drop("_part", "_mono", "_offset")
    )
