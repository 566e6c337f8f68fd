"""Materialised layers of one input folder, shared by the reports over it.

The tokens of all products and gold are computed once per session and state of the input
folder and stored, so the many reports over them do not re-run the ETL and the similarity
join. When a table changes, they are computed anew. Silver and its weights have a row per
product and ingredient; they are derived from the tokens wherever they are read, which costs
less than storing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookalike.operators import catalog, serving, similarity
from lookalike.schemas import FEEDS
from lookalike.sources.feeds import Landing
from lookalike.sources.storage import modification_times, stored

_CACHE: dict[tuple[int, str], tuple[tuple[int, ...], "Workspace"]] = {}


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.landing = Landing.from_folder(spark, data_dir)
        self._layers: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        key, state = (id(spark), data_dir), modification_times(spark, [f"{data_dir}/{name}.parquet" for name in ("deliveries", *FEEDS)])
        if key not in _CACHE or _CACHE[key][0] != state:
            _CACHE[key] = (state, cls(spark, data_dir))
        return _CACHE[key][1]

    @staticmethod
    def clear() -> None:
        _CACHE.clear()

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._layers:
            self._layers[name] = build()
        return self._layers[name]

    def _materialise(self, name: str, build) -> DataFrame:
        return self._once(name, lambda: stored(build(), name))

    @property
    def silver(self) -> DataFrame:
        """Silver, with all rows of a product in one task."""
        return self._once("silver", lambda: catalog.build_silver(self.landing))

    @property
    def weights(self) -> DataFrame:
        return self._once("weights", lambda: similarity.tfidf_weights(self.silver))

    @property
    def unit(self) -> DataFrame:
        return self._once("unit", lambda: similarity.normalize_vectors(self.weights))

    @property
    def dimension(self) -> DataFrame:
        return self._materialise("dimension", lambda: similarity.product_dimension(self.silver))

    @property
    def numbers(self) -> DataFrame:
        return self._materialise("numbers", lambda: similarity.number_products(self.dimension))

    @property
    def keyed(self) -> DataFrame:
        return similarity.keyed_vectors(self.unit, self.numbers)

    @property
    def gold(self) -> DataFrame:
        return self._materialise("gold", lambda: similarity.find_dupes(self.silver))

    @property
    def items(self) -> DataFrame:
        """Served items as the loader builds them (decimal prices and scores)."""
        return self._materialise("items", lambda: serving.nest_matches(self.gold))

    @property
    def items_double(self) -> DataFrame:
        return serving.items_as_double(self.items)
