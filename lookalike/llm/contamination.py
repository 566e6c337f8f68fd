"""Benchmark passages in training text, found by latent semantic retrieval.

Every text is read as overlapping passages. Passages and benchmark items become TF-IDF
vectors over the benchmark's words, and a randomised singular value decomposition of the
passages of all texts, summed up task by task, gives a small space in which related
wordings lie close together. Every passage is searched in it. Items near a passage by
cosine are candidates; long items are compared part by part. A candidate is looked for
around the passage, as far as the item is long. It counts
as a leak if the longest common subsequence covers most of the item, or a good part of it
together with the item's ending, where the answer stands; rare words weigh more than
common ones. That also finds reworded items.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import texts as tx
from lookalike.llm.main_text import common_lines
from lookalike.llm.tables import read_table, store

SEGMENT_WORDS = 20
CONTEXT_WORDS = 60
PART_WORDS = 60
DIMENSIONS = 64
MIN_COSINE = 0.25
MIN_WORDS = 3
MOST_COMMON = 0.2
COPIED = 0.7
REWORDED = 0.45
ANSWER_PART = 0.25
ANSWERED = 0.6
GROUP_BYTES = 1 << 20
BATCH_WORDS = 200_000
# Rows that are added up one by one; longer runs are summed in pieces.
RUN_ROWS = 32
# Neighbouring segments whose surroundings are checked together before each is compared alone.
SEGMENTS_TOGETHER = 8
BATCH_CELLS = 4_000_000

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def _plain(word: str) -> str:
    return word.lower() if word.isalnum() else _EDGES.sub("", word).lower()


@dataclass
class Items:
    """Benchmark items as sequences of word numbers; words that many items share are left out."""

    ids: list[int]
    words: dict[str, int]
    sequences: list[list[int]]
    context: np.ndarray  # how many words before and after a passage may belong to the item


def read_items(rows: list[tuple[int, str]]) -> Items:
    split = [[word for word in map(_plain, (text or "").split()) if word] for _, text in rows]
    shared = Counter(word for words in split for word in set(words))
    most = max(3, MOST_COMMON * len(rows))
    kept = [[w for w in words if shared[w] <= most] for words in split]
    kept = [own if len(own) > MIN_WORDS else words for own, words in zip(kept, split, strict=True)]
    number = {word: i for i, word in enumerate(sorted({word for words in kept for word in words}))}
    lengths = np.array([len((text or "").split()) for _, text in rows])
    # Few different values, so that items of similar length share the words around a passage.
    context = CONTEXT_WORDS << np.ceil(np.log2(np.maximum(lengths / CONTEXT_WORDS, 1))).astype(np.int64)
    return Items([i for i, _ in rows], number, [[number[w] for w in words] for words in kept], context)


def run_sums(matrix: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sums of ``matrix[rows]`` over the runs of ``rows`` that begin at ``starts``.

    Adds the first rows of all runs, then the second ones and so on, which is many times
    faster than ``np.add.reduceat`` over short runs.
    """
    sizes = np.diff(starts, append=len(rows))
    pieces = -(-sizes // RUN_ROWS)
    if pieces.max(initial=0) > 1:
        first = np.cumsum(pieces) - pieces
        inside = np.arange(pieces.sum()) - np.repeat(first, pieces)
        sums = run_sums(matrix, rows, np.repeat(starts, pieces) + inside * RUN_ROWS)
        return run_sums(sums, np.arange(len(sums)), first)
    longest_first = np.argsort(-sizes, kind="stable")
    starts, longer = starts[longest_first], len(sizes) - np.cumsum(np.bincount(sizes))
    sums = matrix[rows[starts]]
    for place, n in enumerate(longer[1:-1].tolist(), 1):
        sums[:n] += matrix[rows[starts[:n] + place]]
    out = np.empty_like(sums)
    out[longest_first] = sums
    return out


@dataclass
class Segments:
    """The benchmark words of a batch, cut into segments of equal length."""

    text: np.ndarray  # of each segment
    number: np.ndarray
    starts: np.ndarray  # first word of each segment
    word: np.ndarray

    def vectors(self, matrix: np.ndarray) -> np.ndarray:
        """For each segment the sum of its words' rows of ``matrix``."""
        return run_sums(matrix, self.word, self.starts)

    def follows(self) -> np.ndarray:
        """For each segment but the last whether the next one follows it in the text."""
        return (self.text[1:] == self.text[:-1]) & (self.number[1:] == self.number[:-1] + 1)


def segments(batch: pa.RecordBatch) -> Segments:
    codes, places = batch.column("codes"), batch.column("places")
    text = np.repeat(np.arange(len(codes)), np.diff(codes.offsets.to_numpy()))
    number = places.flatten().to_numpy() // SEGMENT_WORDS
    starts = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (number[1:] != number[:-1])]))
    return Segments(text[starts], number[starts], starts, codes.flatten().to_numpy())


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part has few words, or one text."""
    for batch in batches:
        offsets = batch.column("codes").offsets.to_numpy()
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_WORDS, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def _summed(found: DataFrame, function, size: int) -> np.ndarray:
    """Sum the arrays that ``function`` makes of each batch, over all tasks."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in _small(batches):
            total += function(batch).ravel()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": used, "value": total[used]})

    out = np.zeros(size)
    for cell, value in found.mapInArrow(add_up, "cell long, value double").groupBy("cell").agg(F.sum("value")).toLocalIterator():
        out[cell] = value
    return out


def _leaks_of(docs: DataFrame, rows: list[tuple[int, str]]) -> DataFrame:
    spark = docs.sparkSession
    items = read_items(rows)
    size = len(items.words)
    shared = spark.sparkContext.broadcast(items)

    def find_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.words
        for batch in batches:
            for part, texts in tx.slices(batch):
                words = tx.words(texts)
                listed = np.array([number.get(_plain(w.decode("utf-8")), -1) for w in words.distinct.to_pylist()], dtype=np.int32)
                codes = listed[words.codes] if len(words.codes) else np.zeros(0, dtype=np.int32)
                hits = np.flatnonzero(codes >= 0)
                bounds = np.searchsorted(hits, words.bounds)
                places = hits - np.repeat(words.bounds[:-1], np.diff(bounds))
                offsets = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(offsets, pa.array(codes[hits], pa.int32())),
                        pa.ListArray.from_arrays(offsets, pa.array(places, pa.int32())),
                    ],
                    ["doc_id", "codes", "places"],
                )

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find_words, "doc_id long, codes array<int>, places array<int>")
    found = store(found.where("size(codes) > 0"), "benchmark-words")

    seen = _summed(found, lambda batch: np.bincount(batch.column("codes").flatten().to_numpy(), minlength=size), size)
    rarity = np.log((seen.sum() + 1) / (seen + 1))
    idf = rarity + 1
    space = np.random.default_rng(5).normal(size=(size, min(DIMENSIONS, size)))
    for _ in range(2):  # the second round sharpens the leading directions

        def project(batch: pa.RecordBatch, weighted: np.ndarray = (space * idf[:, None]).astype(np.float32)) -> np.ndarray:
            own = segments(batch)
            segment = np.repeat(np.arange(len(own.starts)), np.diff(own.starts, append=len(own.word)))
            order = np.argsort(own.word, kind="stable")
            words, first = np.unique(own.word[order], return_index=True)
            out = np.zeros((size, weighted.shape[1]))
            out[words] = run_sums(own.vectors(weighted), segment[order], first) * idf[words, None]
            return out

        space = np.linalg.qr(_summed(found, project, space.size).reshape(space.shape) + 1e-9 * space)[0]

    def unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    weighted = (space * idf[:, None]).astype(np.float32)
    # Rare words count for more, so a row of common words in the right order is no leak.
    weights = [rarity[sequence] + 1e-9 for sequence in items.sequences]
    needed = REWORDED * np.array([weight.sum() for weight in weights])
    item_words, item_weights = np.concatenate(items.sequences).astype(np.int32), np.concatenate(weights)
    item_starts = np.cumsum([0, *map(len, items.sequences[:-1])])
    parts = [np.array_split(sequence, -(-len(sequence) // PART_WORDS)) for sequence in items.sequences]
    targets = unit(np.stack([weighted[part].sum(axis=0) for own in parts for part in own]))
    first_parts = np.cumsum([0, *map(len, parts[:-1])])

    def near_items(own: Segments) -> Iterator[tuple[int, np.ndarray]]:
        """Segments that lie close to an item, alone or with the next one, with the cosine of every item."""
        alone = own.vectors(weighted)
        follows = np.append(own.follows(), False)
        both = alone.copy()
        both[follows] += alone[1:][follows[:-1]]
        lengths = [np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12) for vectors in (alone, both)]
        step = max(1, BATCH_CELLS // len(targets))
        for low in range(0, len(alone), step):
            # A passage's product with an item is the sum of those of its two segments.
            product = alone[low : low + step + 1] @ targets.T
            size = min(step, len(alone) - low)
            passage = product[:size].copy()
            joined = np.flatnonzero(follows[low : low + size])
            passage[joined] += product[joined + 1]
            cosine = np.maximum(product[:size] / lengths[0][low : low + size], passage / lengths[1][low : low + size])
            cosine = np.maximum.reduceat(cosine, first_parts, axis=1) if len(targets) > len(first_parts) else cosine
            for row in np.flatnonzero(cosine.max(axis=1) >= MIN_COSINE).tolist():
                yield low + row, cosine[row]

    def together(own: Segments, near: Iterator[tuple[int, np.ndarray]]) -> Iterator[list[tuple[int, np.ndarray]]]:
        """Neighbouring segments of one text."""
        group: list[tuple[int, np.ndarray]] = []
        for at, cosine in near:
            if group and (own.text[at] != own.text[group[0][0]] or own.number[at] - own.number[group[0][0]] >= SEGMENTS_TOGETHER):
                yield group
                group = []
            group.append((at, cosine))
        if group:
            yield group

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = shared.value.sequences
        present = np.zeros(size, dtype=bool)
        for batch in _small(batches):
            own = segments(batch)
            best: dict[tuple[int, int], tuple[float, float, int]] = {}
            offsets, places = batch.column("codes").offsets.to_numpy(), batch.column("places").flatten().to_numpy()
            offsets = offsets - offsets[0]
            for group in together(own, near_items(own)):
                text = int(own.text[group[0][0]])
                inside = places[offsets[text] : offsets[text + 1]]
                near = np.logical_or.reduce([cosine >= MIN_COSINE for _, cosine in group])

                def around(first: int, last: int, context: int, inside: np.ndarray = inside, text: int = text) -> tuple[int, int]:
                    ends = [own.number[first] * SEGMENT_WORDS - context, (own.number[last] + 2) * SEGMENT_WORDS + context]
                    return tuple((np.searchsorted(inside, ends) + offsets[text]).tolist())

                for context in np.unique(shared.value.context[near]).tolist():
                    low, high = around(group[0][0], group[-1][0], context)
                    # No common subsequence holds more than the item's words that occur at all.
                    present[own.word[low:high]] = True
                    possible = np.add.reduceat(item_weights * present[item_words], item_starts)
                    present[own.word[low:high]] = False
                    items_left = np.flatnonzero((possible >= needed) & near & (shared.value.context == context))
                    for at, cosine in group if len(items_left) else ():
                        low, high = around(at, at, context)
                        present[own.word[low:high]] = True
                        some = [i for i in items_left[cosine[items_left] >= MIN_COSINE].tolist() if weights[i] @ present[sequences[i]] >= needed[i]]
                        present[own.word[low:high]] = False
                        for i in some:
                            weight = weights[i]
                            common = common_lines(sequences[i], own.word[low:high].tolist())
                            matched = [a for a, _ in common]
                            answer = len(weight) - max(1, round(len(weight) * ANSWER_PART))
                            covered = float(weight[matched].sum() / weight.sum())
                            answered = weight[[a for a in matched if a >= answer]].sum() / weight[answer:].sum()
                            if len(common) >= MIN_WORDS and (covered >= COPIED or covered >= REWORDED and answered >= ANSWERED):
                                start = int(places[low + common[0][1]])
                                best[text, i] = max(best.get((text, i), (0.0, 0.0, 0)), (covered, float(cosine[i]), start))
            ids = batch.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([ids[text] for text, _ in best], pa.int64()),
                    "item_id": pa.array([shared.value.ids[i] for _, i in best], pa.int64()),
                    "covered": pa.array([c for c, _, _ in best.values()], pa.float64()),
                    "cosine": pa.array([c for _, c, _ in best.values()], pa.float64()),
                    "first_word": pa.array([s for *_, s in best.values()], pa.int64()),
                }
            )

    return found.mapInArrow(search, LEAKS)


LEAKS = "doc_id long, item_id long, covered double, cosine double, first_word long"


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that stand in the texts of ``docs`` (``doc_id``, ``text``).

    One row for each text and item in it: ``doc_id``, ``item_id``, ``covered`` (share of
    the item's words in common order, by weight), ``cosine`` and ``first_word`` (place of the first
    common word). Texts and items that are null or empty match nothing. The benchmark is
    held in memory; one of more than 1 MB is taken in several parts.
    """
    benchmark = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // GROUP_BYTES + 1
    leaks = docs.sparkSession.createDataFrame([], LEAKS)
    for part in range(parts):
        rows = sorted(map(tuple, benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).distinct().collect()))
        rows = [(item, text) for item, text in rows if any(map(_plain, text.split()))]
        if rows:
            leaks = leaks.union(_leaks_of(docs, rows)) if part else _leaks_of(docs, rows)
    return leaks


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items they hold."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
