"""Access to the following row of a large sorted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookalike.operators.ordering import number_rows

ROWS_PER_RANGE = 500
BROADCAST_ROWS = 1_000_000


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows by ``key``; the first row follows the last.

    Rows with equal keys follow each other by ``columns``; a null key comes first. The
    keys are cut into ranges of about 500 rows, and the first row of every range is also
    sent to the range before it, so no task sees more than its own ranges.
    """
    low, high, count = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    low, high = (0, 0) if low is None else (low - 1, high)
    width = max(1, (high - low + 1) * ROWS_PER_RANGE // max(count, 1))
    place = F.coalesce(F.col(key).cast("long"), F.lit(low))
    rows = rows.withColumn("_place", place).withColumn("_range", F.floor((F.col("_place") - low) / width))
    firsts = rows.groupBy("_range").agg(F.min("_place").alias("_place"))
    firsts = number_rows(firsts, [F.col("_range")], "_number")
    n_ranges = firsts.count()
    before = firsts.select(
        (F.col("_number") % n_ranges + 1).alias("_number"), F.col("_range").alias("_before"), (F.col("_number") == n_ranges).alias("_wraps")
    )
    sent = firsts.select("_number", "_place").join(before, "_number").drop("_number")
    sent = F.broadcast(sent) if n_ranges <= BROADCAST_ROWS else sent
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"), F.lit(False).alias("wraps"))
    guest = F.struct(F.col("_before").alias("range"), F.lit(True).alias("guest"), F.col("_wraps").alias("wraps"))
    dealt = rows.join(sent, "_place", "left").withColumn(
        "_at", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, guest)))
    )
    order = Window.partitionBy("_at.range").orderBy("_at.wraps", "_place", "_at.guest", *columns)
    found = dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return found.where("not _at.guest").drop("_place", "_range", "_before", "_wraps", "_at")
