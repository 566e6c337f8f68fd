"""Scores of premium with budget products, block by block.

Both catalogs are cut into blocks of products, and every premium block meets every budget
block in a task of its own. Scores are added up in arrays there, so of the many pairs that
share an ingredient only those that are asked for ever leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.operators.ordering import number_rows
from lookalike.schemas import BUDGET, PREMIUM
from lookalike.sources.storage import stored

# Most premium products of a task.
PREMIUM_BLOCK = 32768
# Budget products that are scored at once. Their scores fit the processor's cache.
BUDGET_BLOCK = 16384
# Tasks among which the budget products are dealt out, and the most that one of them gets.
BUDGET_PARTS = 32
BUDGET_MOST = 131072
# Most premium products of a task that returns every pair.
EVERY_PAIR_BLOCK = 512
# Scores that are looked at together in the search for the best.
_TOGETHER = 32
# Scores are summed in different orders, and ranks compare them at 9 decimals.
_MARGIN = 1e-8

Pairs = Iterator[tuple[int, np.ndarray, np.ndarray]]


class Vectors:
    """The products of a block with their ingredients and weights, one after the other."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("product_no").combine_chunks()
        self.no, self.brand = table["product_no"].to_numpy(), table["brand_no"].to_numpy()
        sizes = table["size"].to_numpy()
        self.start = np.concatenate([[0], np.cumsum(sizes)])
        self.ingredient, self.weight = (
            np.concatenate([np.asarray(part.flatten()) for part in table[name].chunks]) for name in ("ingredients", "weights")
        )


class Index:
    """The budget products of a block by ingredient, the heaviest products first."""

    def __init__(self, budget: Vectors):
        self.budget, self.n = budget, len(budget.no)
        product = np.repeat(np.arange(self.n), np.diff(budget.start))
        order = np.lexsort((-budget.weight, budget.ingredient))
        self.product, self.weight = product[order], budget.weight[order]
        self.ingredients, first = np.unique(budget.ingredient[order], return_index=True)
        self.start, self.peak = np.append(first, len(order)), self.weight[first]
        self.columns = {}
        for i in np.flatnonzero(np.diff(self.start) * 8 > self.n):
            self.columns[i] = np.zeros(self.n)
            self.columns[i][self.product[self.start[i] : self.start[i + 1]]] = self.weight[self.start[i] : self.start[i + 1]]
        self.by_brand = np.argsort(budget.brand, kind="stable")
        self.brands = budget.brand[self.by_brand]
        self.looked_up = np.zeros(int(self.ingredients[-1]) + 1)
        self.part = np.empty(self.n)

    def add(self, scores: np.ndarray, place: int, weight: float) -> None:
        """Add what the ingredient at ``place`` gives to the scores of all products."""
        if place in self.columns:
            np.multiply(self.columns[place], weight, out=self.part)
            np.add(scores, self.part, out=scores)
        else:
            found = slice(self.start[place], self.start[place + 1])
            scores[self.product[found]] += weight * self.weight[found]

    def of_brand(self, brand: int) -> np.ndarray:
        return self.by_brand[slice(*np.searchsorted(self.brands, [brand, brand + 1]))]

    def scores(self, products: np.ndarray, ingredients: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Whole scores of some budget products with one premium product."""
        if not len(products):
            return np.empty(0)
        start, size = self.budget.start[products], self.budget.start[products + 1] - self.budget.start[products]
        ends = np.cumsum(size)
        places = np.arange(ends[-1]) + np.repeat(start - ends + size, size)
        self.looked_up[ingredients] = weights
        parts = self.looked_up[self.budget.ingredient[places]] * self.budget.weight[places]
        self.looked_up[ingredients] = 0
        return np.add.reduceat(parts, ends - size)


class Shared:
    """What premium products share with a block, for each the ingredient first that can add most."""

    def __init__(self, premium: Vectors, index: Index):
        owner = np.repeat(np.arange(len(premium.no)), np.diff(premium.start))
        place = np.minimum(np.searchsorted(index.ingredients, premium.ingredient), len(index.ingredients) - 1)
        most = premium.weight * index.peak[place]
        order = np.lexsort((-most, owner))
        order = order[(index.ingredients[place] == premium.ingredient)[order]]
        self.place, self.weight, most = place[order], premium.weight[order], most[order]
        self.start = np.searchsorted(owner[order], np.arange(len(premium.no) + 1))
        ends = np.repeat(self.start[1:], np.diff(self.start))

        def from_here(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0.0], np.cumsum(values)])
            return np.maximum(total[ends] - total[:-1], 0)

        # The most that an ingredient and all after it can add to any score.
        self.left = np.minimum(from_here(most), np.sqrt(from_here(self.weight**2))) + _MARGIN / 10


def _kth(scores: np.ndarray, k: int, below: float) -> float:
    """A score below ``below`` that at least ``k`` products reach, or 0."""
    tops = scores.reshape(_TOGETHER, -1).max(axis=0)
    tops[tops >= below] = 0
    return float(np.partition(tops, -k)[-k]) if len(tops) >= k else 0.0


def best_of_block(premium: Vectors, index: Index, k: int, ceiling: float, slack: float, floors: np.ndarray) -> Pairs:
    """Each premium product's ``k`` best budget products of another brand below the ceiling.

    ``floors`` has the score that ``k`` products of earlier blocks reach, or 0; what stays below
    is left out. Without a floor, where the block has fewer than ``k``, those at or above the
    ceiling come too. A first look leaves out the ingredients that add at most ``slack``
    together; the others follow until few products can still be among the best.
    """
    shared = Shared(premium, index)
    # Filled up to whole groups of _TOGETHER.
    room = np.zeros(-(-index.n // _TOGETHER) * _TOGETHER)
    scores = room[: index.n]
    for i, brand in enumerate(premium.brand):
        at, end, floor = shared.start[i], shared.start[i + 1], floors[i]
        if at == end or shared.left[at] < floor:
            continue
        room.fill(0)
        own, reach = index.of_brand(brand), max(slack, floor / 2) if floor else slack
        while True:
            while at < end and shared.left[at] > reach:
                index.add(scores, shared.place[at], shared.weight[at])
                at += 1
            # A product of the own brand has 0 here and so stays out.
            scores[own] = 0
            if at == end:
                break
            rest = shared.left[at]
            floor = floor or _kth(room, k, ceiling - rest - _MARGIN) - _MARGIN
            if floor > rest:
                products = np.flatnonzero(scores >= floor - rest)
                if len(products) * 64 <= index.n + 4096:
                    break
            if not floors[i]:
                floor = 0.0
            reach = reach / 2 if reach > 0.1 else 0.0
        if at < end:
            mine = slice(premium.start[i], premium.start[i + 1])
            known = premium.ingredient[mine] < len(index.looked_up)
            whole = index.scores(products, premium.ingredient[mine][known], premium.weight[mine][known])
            kept = (whole < ceiling) & (whole >= floor)
            products, whole = products[kept], whole[kept]
        else:
            above = np.flatnonzero(scores >= ceiling)
            above_scores = scores[above]
            scores[above] = 0
            floor = max(floor, _kth(room, k, ceiling) - _MARGIN)
            products = np.flatnonzero(scores >= floor if floor > 0 else scores > 0)
            whole = scores[products]
            if len(products) < k and not floors[i]:
                yield i, above, above_scores
        best = np.lexsort((products, -np.round(whole, 9)))[:k]
        yield i, products[best], whole[best]


def near_equal_of_block(premium: Vectors, index: Index, least: float) -> Pairs:
    """Each premium product's budget products of any brand that score ``least`` or more.

    No weight of such a pair differs by more than ``sqrt(2 - 2 * least)``, since no vector is
    longer than 1. So only products with nearly its weight of its heaviest ingredient are scored.
    """
    apart = (2 - 2 * least + _MARGIN) ** 0.5
    for i in range(len(premium.no)):
        mine = slice(premium.start[i], premium.start[i + 1])
        ingredients, weights = premium.ingredient[mine], premium.weight[mine]
        heaviest = weights.argmax()
        place = np.searchsorted(index.ingredients, ingredients[heaviest])
        if place == len(index.ingredients) or index.ingredients[place] != ingredients[heaviest]:
            continue
        carriers = slice(index.start[place], index.start[place + 1])
        near = slice(*np.searchsorted(-index.weight[carriers], [-weights[heaviest] - apart, -weights[heaviest] + apart]))
        products, known = index.product[carriers][near], ingredients < len(index.looked_up)
        scores = index.scores(products, ingredients[known], weights[known])
        yield i, products[scores >= least], scores[scores >= least]


def every_pair_of_block(premium: Vectors, index: Index) -> Pairs:
    """Each premium product's budget products of any brand that share an ingredient with it."""
    shared, scores = Shared(premium, index), np.empty(index.n)
    for i in range(len(premium.no)):
        scores.fill(0)
        for at in range(shared.start[i], shared.start[i + 1]):
            index.add(scores, shared.place[at], shared.weight[at])
        products = np.flatnonzero(scores)
        yield i, products, scores[products]


def search_blocks(
    keyed: DataFrame, k: int, ceiling: float, slack: float, premium_block: int = PREMIUM_BLOCK, budget_parts: int = BUDGET_PARTS
) -> DataFrame:
    """Pairs of different brands with each premium product's ``k`` best ones below the ceiling.

    For a premium product with fewer of them, these are all pairs that share an ingredient.
    """

    def search(premium: pa.Table, budget: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        products = Vectors(premium)
        floors, best = np.zeros(len(products.no)), np.zeros((len(products.no), k))
        budget = budget.sort_by("product_no")
        for first in range(0, len(budget), BUDGET_BLOCK):
            block = Vectors(budget.slice(first, BUDGET_BLOCK))
            for i, found, scores in best_of_block(products, Index(block), k, ceiling, slack, floors):
                yield np.full(len(found), products.no[i]), block.no[found], scores
                below = scores[scores < ceiling]
                if len(below):
                    best[i] = np.sort(np.append(best[i], below))[-k:]
            floors = np.maximum(best[:, 0] - _MARGIN, 0)

    return _by_blocks(keyed, search, premium_block, budget_parts)


def near_equal_blocks(keyed: DataFrame, least: float) -> DataFrame:
    """Pairs of any brand that score ``least`` or more."""

    def search(premium: pa.Table, budget: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        products = Vectors(premium)
        for first in range(0, len(budget), BUDGET_BLOCK):
            block = Vectors(budget.slice(first, BUDGET_BLOCK))
            for i, found, scores in near_equal_of_block(products, Index(block), least):
                yield np.full(len(found), products.no[i]), block.no[found], scores

    return _by_blocks(keyed, search)


def every_pair_blocks(keyed: DataFrame) -> DataFrame:
    """All pairs that share an ingredient, with ``same_brand``.

    Each task holds the pairs of two small blocks, and they leave it with their whole scores.
    """

    def search(premium: pa.Table, budget: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        products, block = Vectors(premium), Vectors(budget)
        for i, found, scores in every_pair_of_block(products, Index(block)):
            yield np.full(len(found), products.no[i]), block.no[found], scores, block.brand[found] == products.brand[i]

    return _by_blocks(keyed, search, EVERY_PAIR_BLOCK, budget_most=BUDGET_BLOCK, with_brands=True)


def _by_blocks(
    keyed: DataFrame,
    search: Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]],
    premium_block: int = PREMIUM_BLOCK,
    at_least: int = BUDGET_PARTS,
    budget_most: int = BUDGET_MOST,
    with_brands: bool = False,
) -> DataFrame:
    """Run ``search`` on every premium block with every budget block.

    It gives premium numbers, budget numbers and scores and, ``with_brands``, whether the brands are equal.
    """
    fields = [("premium_no", pa.int32()), ("budget_no", pa.int32()), ("score", pa.float64()), ("same_brand", pa.bool_())]
    fields = pa.schema(fields if with_brands else fields[:3])
    # Stored, so that Spark knows their size and can send them to the vectors.
    numbers = stored(number_rows(keyed.select("ingredient").distinct(), [F.col("ingredient")], "ingredient_no"), "ingredient-numbers")
    items = keyed.join(numbers, "ingredient").groupBy("source", "product_no", "brand_no").agg(
        F.array_sort(F.collect_list(F.struct("ingredient_no", "unit_weight"))).alias("items")
    )
    vectors = stored(
        items.select(
            "source", "product_no", "brand_no", F.size("items").alias("size"),
            F.col("items.ingredient_no").alias("ingredients"), F.col("items.unit_weight").alias("weights"),
        ),
        "packed-vectors",
    )
    n = {row["source"]: row["n"] for row in vectors.groupBy("source").agg(F.count("*").alias("n")).collect()}
    # Some dozens of groups keep a cluster busy; larger ones need fewer copies of the other side.
    premium_parts = -(-n.get(PREMIUM, 0) // premium_block) or 1
    budget_parts = min(-(-n.get(BUDGET, 0) // BUDGET_BLOCK), max(at_least, -(-n.get(BUDGET, 0) // budget_most))) or 1

    def side(source: str, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        # Renaming gives the columns of each side an identity of their own.
        rows = vectors.toDF(*vectors.columns).filter(F.col("source") == source).drop("source").withColumn(own, F.col("product_no") % parts)
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))
        return rows.repartition(2 * premium_parts * budget_parts, "premium_part", "budget_part").groupBy("premium_part", "budget_part")

    def compare(premium: pa.Table, budget: pa.Table) -> pa.Table:
        found = list(search(premium.combine_chunks(), budget.combine_chunks())) if len(premium) and len(budget) else []
        return pa.table([pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), fields.types)], schema=fields) if found else fields.empty_table()

    premium = side(PREMIUM, "premium_part", premium_parts, "budget_part", budget_parts)
    budget = side(BUDGET, "budget_part", budget_parts, "premium_part", premium_parts)
    return premium.cogroup(budget).applyInArrow(
        compare, "premium_no int, budget_no int, score double" + ", same_brand boolean" * with_brands
    )
