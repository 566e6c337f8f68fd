"""Composed jobs: bronze to silver, silver to gold, gold to serving, and the weekly run.

Each stage writes its layer and the next stage reads what was written, which
cuts the lineage between stages and lets a failed run restart from the last
good layer. Checks stop the run where the pipeline must not continue.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lookalike.operators import catalog, quality, serving, similarity
from lookalike.plans.extraction import pages_to_bronze
from lookalike.schemas import BUDGET, PREMIUM
from lookalike.sources import storage
from lookalike.sources.feeds import Landing

log = logging.getLogger(__name__)

# The weekly run: Mondays at 07:00 UTC, as a cron expression for the scheduler.
WEEKLY_SCHEDULE_CRON = "0 7 * * 1"
SCHEDULE_TIMEZONE = "UTC"


@dataclass
class SilverResult:
    silver_path: str
    quarantine_path: str
    report: list[dict]


def bronze_to_silver(landing: Landing, silver_path: str, quarantine_path: str | None = None) -> SilverResult:
    """Current bronze rows of both retailers to silver, written partitioned by source.

    Before writing, fails when a feed has no delivery. Reports rows read, rows
    after the join and rows without ingredients per source, and writes the rows
    whose price text does not parse beside silver.
    """
    quality.require_all_feeds(landing.deliveries)
    quality.warn_on_audit(quality.audit_deliveries(landing))
    report = [r.asDict() for r in quality.missing_ingredient_report(landing).collect()]
    for r in report:
        log.info("silver input %s", r)
    silver = catalog.build_silver(landing)
    storage.write_silver(silver, silver_path)
    quarantine_path = quarantine_path or silver_path.rstrip("/") + "_price_quarantine"
    quality.price_parse_quarantine(landing).write.mode("overwrite").parquet(quarantine_path)
    return SilverResult(silver_path, quarantine_path, report)


def find_dupes(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    k: int = similarity.DEFAULT_K,
    ceiling: float = similarity.DEFAULT_CEILING,
    plan: similarity.JoinPlan = similarity.JoinPlan(),
) -> dict:
    """Silver to gold: writes the pair table, fails when it is empty, returns the run summary."""
    silver = storage.read_silver(spark, silver_path, sources=[PREMIUM, BUDGET])
    gold = similarity.find_dupes(silver, k, ceiling, plan)
    storage.write_gold(gold, gold_path)
    written = storage.read_gold(spark, gold_path)
    quality.require_non_empty(written, "gold")
    summary = serving.match_summary(written).collect()[0].asDict()
    log.info("gold summary %s", summary)
    return summary


def load_serving(spark: SparkSession, gold_path: str, serving_path: str) -> DataFrame:
    """Gold to serving: nest, write a new version, verify that version against gold, then serve it.

    Returns the verification row. A failed check leaves the served version as it was.
    """
    gold = storage.read_gold(spark, gold_path)
    quality.require_non_empty(gold, "gold")
    items = serving.nest_matches(gold)
    reports = []
    storage.publish_serving(
        items, serving_path, lambda stored: reports.append(quality.require_passed(quality.verify_load(gold, items, stored), "serving load"))
    )
    return reports[0]


def build_layers(landing: Landing, output_dir: str) -> DataFrame:
    """Silver, gold and serving of a landing area under ``output_dir``, stopping at the first failed stage or check.

    A failed run leaves the served table as it was. Returns the served table.
    """
    out, spark = output_dir.rstrip("/"), landing.deliveries.sparkSession
    bronze_to_silver(landing, f"{out}/silver")
    find_dupes(spark, f"{out}/silver", f"{out}/gold")
    load_serving(spark, f"{out}/gold", f"{out}/serving")
    return storage.read_serving(spark, f"{out}/serving")


def weekly_refresh(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The scheduled run over the manifest and the feed tables in ``input_dir``; see :func:`build_layers`."""
    return build_layers(Landing.from_folder(spark, input_dir), output_dir)


def crawl_to_serving(pages: DataFrame, output_dir: str) -> DataFrame:
    """Stored pages of a fresh crawl to bronze CSV files, and from these to the served table."""
    bronze_dir = f"{output_dir.rstrip('/')}/bronze"
    pages_to_bronze(pages, bronze_dir)
    return build_layers(Landing.from_bronze(pages.sparkSession, bronze_dir), output_dir)


def recover_bad_uploads(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Rebuild all layers where uploads were empty or older than what they replaced.

    Every path goes back to its newest stored content; the stored deliveries stay as they are.
    """
    return build_layers(Landing.from_folder(spark, input_dir).recovered(), output_dir)
