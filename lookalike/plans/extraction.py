"""Extraction job: stored pages to the four bronze feeds, written as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.operators import extract
from lookalike.sources import storage

log = logging.getLogger(__name__)


def extraction_counts(detail: DataFrame) -> DataFrame:
    """Of stored detail rows, pages that yielded a brand, name or ingredients, and pages that failed."""
    ok = F.coalesce("brand", "product_name", "ingredients").isNotNull()
    return detail.agg(F.count_if(ok).alias("n_success"), F.count_if(~ok).alias("n_failed"))


def pages_to_bronze(pages: DataFrame, out_dir: str) -> DataFrame:
    """Write ``premium_listing``, ``premium_detail``, ``budget_tiles`` and ``budget_detail``
    under ``out_dir`` in their fixed column orders; returns rows written per feed."""
    feeds = {
        "premium_listing": extract.extract_listing_cards(pages),
        "premium_detail": extract.extract_premium_detail(pages),
        "budget_tiles": extract.extract_search_tiles(pages),
        "budget_detail": extract.extract_budget_detail(pages),
    }
    counts = []
    for feed, df in feeds.items():
        path = f"{out_dir.rstrip('/')}/{feed}"
        # Each extractor parses only the pages of its own kind, once.
        storage.write_bronze(df, path, feed)
        written = storage.read_bronze(pages.sparkSession, path, feed)
        if feed.endswith("_detail"):
            log.info("%s extraction: %s", feed, extraction_counts(written).collect()[0].asDict())
        counts.append((feed, written.count()))
    return pages.sparkSession.createDataFrame(counts, "feed string, rows_written bigint")
