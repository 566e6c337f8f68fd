"""Cross-catalog look-alike search on Spark.

The package matches a premium retailer's skincare catalog against a budget
drugstore's catalog by ingredient lists. It extracts product fields from stored
pages, cleans prices and free-text ingredient lists into ranked tokens, weights
the tokens by position and rarity, runs an exact top-k cosine similarity join
from one catalog to the other, and serves the result with search, savings and
data-quality reports.

Layout:

- ``functions``: column expressions (prices, ingredient tokenizer, ratings, links).
- ``sources``: feed tables, bronze CSV, silver, gold and serving storage.
- ``operators``: ``DataFrame -> DataFrame`` steps (catalog, similarity, serving,
  quality reports, page extraction).
- ``plans``: composed jobs (bronze to silver, find dupes, load serving, weekly
  refresh) and one query function per report.
- ``streaming``: Structured Streaming refresh and audit jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
