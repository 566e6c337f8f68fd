"""Feed tables and the delivery manifest.

A landing area receives CSV deliveries; each row of a feed table carries the
``delivery_id`` of the file it came from. A later delivery of the same path
overwrites the earlier one, so the *current* rows of a feed are those whose
delivery is the latest arrival (largest ``delivery_id``) of its path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookalike.schemas import DELIVERIES, FEED_COLUMNS, FEEDS
from lookalike.sources.storage import read_bronze


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


class Landing:
    """The delivery manifest and the four feed tables of one landing area."""

    def __init__(self, deliveries: DataFrame, feeds: dict[str, DataFrame]):
        missing = [f for f in FEEDS if f not in feeds]
        if missing:
            raise ValueError(f"feed tables missing: {missing}")
        self.deliveries = deliveries
        self.feeds = feeds

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Landing":
        return cls(read_table(spark, folder, "deliveries"), {f: read_table(spark, folder, f) for f in FEEDS})

    @classmethod
    def from_bronze(cls, spark: SparkSession, folder: str) -> "Landing":
        """The CSV files of one crawl, in one folder per feed; all their rows are current."""
        feeds = {
            f: read_bronze(spark, f"{folder.rstrip('/')}/{f}", f).select(F.lit(i).cast("long").alias("delivery_id"), *FEED_COLUMNS[f])
            for i, f in enumerate(FEEDS)
        }
        now = spark.range(1).select(F.current_timestamp()).first()[0]
        return cls(spark.createDataFrame([(i, f, f, now, None) for i, f in enumerate(FEEDS)], DELIVERIES), feeds)

    def before(self, delivery_id: int) -> "Landing":
        """The landing area as it was before a delivery arrived."""
        return Landing(self.deliveries.filter(F.col("delivery_id") < delivery_id), self.feeds)

    def recovered(self) -> "Landing":
        """The landing area with every path at its newest content that has rows.

        Newest means scraped last, then arrived last. A path with only empty files is left out.
        """
        filled = self.deliveries.join(rows_per_delivery(self).select("feed", "delivery_id"), ["feed", "delivery_id"], "left_semi")
        chosen = filled.groupBy("file_name").agg(F.max(F.struct("delivered_at", "delivery_id")).alias("newest"))
        return Landing(self.deliveries.join(chosen.select("newest.delivery_id"), "delivery_id", "left_semi"), self.feeds)

    def feed(self, name: str) -> DataFrame:
        return self.feeds[name]

    def current_deliveries(self) -> DataFrame:
        """The latest arrival of every path: ``delivery_id, feed, file_name, delivered_at``."""
        return current_deliveries(self.deliveries)

    def current(self, name: str) -> DataFrame:
        """Rows of feed ``name`` whose delivery is the current one of its path."""
        ids = self.current_deliveries().filter(F.col("feed") == name).select("delivery_id")
        # The manifest holds one row per file, far smaller than the feed; Spark's
        # size-checked broadcast applies when it fits.
        return self.feeds[name].join(ids, "delivery_id", "left_semi")


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """For every path, the delivery with the largest id (arrival order)."""
    latest = deliveries.groupBy("file_name").agg(
        F.max_by(F.struct("delivery_id", "feed", "delivered_at"), F.col("delivery_id")).alias("d"),
        F.count("*").alias("n_deliveries"),
    )
    return latest.select(
        F.col("d.delivery_id").alias("delivery_id"),
        F.col("d.feed").alias("feed"),
        "file_name",
        F.col("d.delivered_at").alias("delivered_at"),
        "n_deliveries",
    )


def rows_per_delivery(landing: Landing) -> DataFrame:
    """Feed rows per ``(feed, delivery_id)``, counting repeats; partial aggregation per feed."""
    counts = None
    for name in FEEDS:
        part = landing.feed(name).groupBy("delivery_id").agg(F.count("*").alias("n_rows")).withColumn("feed", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def latest_deliveries(landing: Landing) -> DataFrame:
    """State of the landing area: current delivery of each path and its row count."""
    current = landing.current_deliveries()
    counts = rows_per_delivery(landing)
    return (
        current.join(counts, ["feed", "delivery_id"], "left")
        .select(
            "file_name", "feed", "delivery_id", "delivered_at",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.col("n_deliveries").cast("bigint").alias("n_deliveries"),
        )
    )


def previous_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each path's current delivery next to the one before it (paths with two or more)."""
    w = Window.partitionBy("file_name").orderBy(F.col("delivery_id").desc())
    ranked = deliveries.withColumn("arrival_rank", F.row_number().over(w)).filter(F.col("arrival_rank") <= 2)
    cur = ranked.filter(F.col("arrival_rank") == 1).alias("c")
    prev = ranked.filter(F.col("arrival_rank") == 2).alias("p")
    return cur.join(prev, "file_name").select(
        "file_name",
        F.col("c.feed").alias("feed"),
        F.col("c.delivery_id").alias("delivery_id"),
        F.col("p.delivery_id").alias("prev_delivery_id"),
        F.col("c.delivered_at").alias("delivered_at"),
        F.col("p.delivered_at").alias("prev_delivered_at"),
    )
