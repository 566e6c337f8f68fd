"""Stretches of text that repeat themselves with a fixed period.

A run is a stretch of words in which words ``period`` places apart are equal, at least
``MIN_TURNS`` periods long. Runs are looked for at dyadic scales: for periods from
``size`` to ``2 * size - 1``, blocks of ``size`` words are compared with the words that
follow them, at all distances at once. The sum of squared differences at every distance
comes from one convolution, computed exactly in whole numbers modulo a prime. A sum of
zero is a seed, which is then extended in both directions.

Everything happens where a text is read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.llm import texts as tx

MIN_TURNS = 4
MIN_WORDS = 6
SLICE_BYTES = 2 << 20
CELLS_AT_ONCE = 1 << 19

# A prime whose field has roots of unity for 2**30 places, more than the words of any string.
PRIME = np.uint64(3 * 2**30 + 1)
GENERATOR = 5
HASH_BASE = 1_234_567_891
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _mod(values: np.ndarray) -> np.ndarray:
    return values - values // PRIME * PRIME


@lru_cache(maxsize=64)
def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo the prime."""
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < count:
        step = np.uint64(pow(base, len(powers), int(PRIME)))
        powers = np.concatenate([powers, _mod(powers * step)])
    return powers[:count]


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row, in place.

    The result of the forward transform is in bit-reversed order, which the inverse expects.
    """
    places = rows.shape[1]
    halves = [places >> k for k in range(1, places.bit_length())]
    for half in reversed(halves) if inverse else halves:
        root = pow(GENERATOR, (int(PRIME) - 1) // (2 * half), int(PRIME))
        factors = _powers(pow(root, -1, int(PRIME)) if inverse else root, half)
        pairs = rows.reshape(len(rows), -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        if inverse:
            second = _mod(second * factors)
        total, gap = _mod(first + second), _mod(first + PRIME - second)
        pairs[:, :, 0], pairs[:, :, 1] = total, gap if inverse else _mod(gap * factors)
    return _mod(rows * np.uint64(pow(places, -1, int(PRIME)))) if inverse else rows


def equal_distances(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occur again ``size`` to ``2 * size - 1`` places later: starts and distances.

    ``words`` needs ``3 * size`` entries from each start on.
    """
    found = []
    for first in range(0, len(starts), max(1, CELLS_AT_ONCE // size)):
        some = starts[first : first + max(1, CELLS_AT_ONCE // size)]
        block = words[some[:, None] + np.arange(size)]
        after = words[some[:, None] + np.arange(size, 3 * size)]
        squares = np.zeros((len(some), 2 * size + 1), dtype=np.uint64)
        np.cumsum(_mod(after * after), axis=1, out=squares[:, 1:])
        squares = squares[:, size:-1] - squares[:, :size] + _mod(block * block).sum(axis=1, keepdims=True)
        mirrored = np.zeros_like(after)
        mirrored[:, 0], mirrored[:, size + 1 :] = block[:, 0], block[:, :0:-1]
        products = _transform(_mod(_transform(mirrored) * _transform(after)), inverse=True)[:, :size]
        at, distance = np.nonzero(_mod(squares) == _mod(products + products))
        found.append((some[at], distance + size))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (starts, starts)


class Extender:
    """Finds how far two places of a text read alike, by hashes of all beginnings of the text."""

    def __init__(self, words: np.ndarray) -> None:
        self.powers = _powers(HASH_BASE, 1 << len(words).bit_length())
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_mod(words * self.powers[: len(words)]))])

    def alike(self, start: np.ndarray, size: int, distance: np.ndarray) -> np.ndarray:
        here, there = (_mod(self.sums[at + size] - self.sums[at]) for at in (start, start + distance))
        return _mod(here * self.powers[distance]) == there

    def reach(self, start: np.ndarray, distance: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``start`` on (before it, if ``step`` is -1) equal those ``distance`` later, up to ``most``."""
        length = np.zeros_like(start)
        for size in (1 << k for k in reversed(range(int(most.max(initial=0)).bit_length()))):
            open_ = np.flatnonzero(length + size <= most)
            at = start[open_] + length[open_] if step > 0 else start[open_] - length[open_] - size
            length[open_[self.alike(at, size, distance[open_])]] += size
        return length


def _distance_to_next(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places from each word to its next occurrence in the same text; a huge number if there is none."""
    count = len(codes)
    order = np.sort(codes.astype(np.int64) * count + np.arange(count))
    place, code = order % count, order // count
    following = np.full(count, np.iinfo(np.int64).max // 2)
    same = code[1:] == code[:-1]
    following[place[:-1][same]] = place[1:][same]
    return np.where(following < ends, following - np.arange(count), np.iinfo(np.int64).max // 2)


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of texts laid end to end, as rows of start, end and period, by start and period.

    Text ``i`` has the words ``codes[bounds[i]:bounds[i + 1]]``. Starts and ends count from
    the first text's first word.
    """
    count, longest = len(codes), int(np.diff(bounds).max(initial=0))
    if longest < MIN_WORDS:
        return np.zeros((0, 3), dtype=np.int64)
    lengths = np.diff(bounds)
    begins, ends = np.repeat(bounds[:-1], lengths), np.repeat(bounds[1:], lengths)
    known_end = np.zeros(count, dtype=np.int64)  # of the known runs through a place, the furthest end
    places = 1 << (count - 1).bit_length()
    words = np.zeros(places + 3 * longest, dtype=np.uint64)
    words[:count] = codes
    words[:count] += np.uint64(1)
    # A block inside a run has only words that return within the period. `furthest` holds the
    # largest distance to the next occurrence for each block of the present size.
    furthest = np.full(places, np.iinfo(np.int64).max // 2)
    furthest[:count] = _distance_to_next(codes, ends)
    extender, runs, size = None, set(), 1
    while MIN_TURNS * size <= longest:
        # Every run of four periods holds a block that starts at a multiple of two sizes, and its repetition.
        starts = 2 * size * np.flatnonzero(furthest[::2] < 2 * size)
        starts = starts[known_end[starts] < starts + 3 * size]
        at, period = equal_distances(words, starts, size)
        # Inside a known run, which has a shorter period, a longer one is a multiple of it and tells nothing new.
        new = (at + period + size <= ends[at]) & (known_end[at] < at + period + size)
        at, period = at[new], period[new]
        if len(at):
            extender = extender or Extender(words[:count])
            start = at - extender.reach(at, period, at - begins[at], -1)
            end = at + period + extender.reach(at, period, ends[at] - at - period, 1)
            long = end - start >= np.maximum(MIN_WORDS, MIN_TURNS * period)
            _, one_each = np.unique(np.stack([start, end, period])[:, long], axis=1, return_index=True)
            for a, s, e, p in zip(*(x[long][one_each].tolist() for x in (at, start, end, period)), strict=True):
                # Equal hashes are not yet equal words: compare the words themselves.
                differ = s + np.flatnonzero(codes[s : e - p] != codes[s + p : e])
                s = max(s, int(differ[differ < a].max(initial=-1)) + 1)
                e = min(e, int(differ[differ >= a].min(initial=e)) + p)
                if e - s >= max(MIN_WORDS, MIN_TURNS * p):
                    runs.add((s, e, p))
                    known_end[s:e] = np.maximum(known_end[s:e], e)
        furthest = np.maximum(furthest[::2], furthest[1::2])
        size *= 2
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), dtype=np.int64).reshape(-1, 3)


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``; columns of these names are replaced, all others and all rows stay.

    ``runs`` lists every run of the whole ``text``: first word (from 0), words and period.
    It has the shortest period of its stretch, at least four periods and six words, and no
    neighbouring word continues it. ``collapsed`` is the text with only the first period
    of each run, its words joined by one blank. Words are parted by ASCII white space. A
    null or empty text has no runs and an empty ``collapsed``.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in tx.slices(batch, size=SLICE_BYTES):
                pieces = tx.words(texts)
                runs = find_runs(pieces.codes, pieces.bounds)
                kept = np.ones(len(pieces.codes), dtype=bool)
                for start, end, period in runs.tolist():
                    kept[start + period : end] = False
                owner = np.searchsorted(pieces.bounds, runs[:, 0], side="right") - 1
                values = [runs[:, 0] - pieces.bounds[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
                values = pa.StructArray.from_arrays([pa.array(v) for v in values], fields=list(RUN_TYPE))
                of_text = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), values)
                cuts = np.concatenate([[0], np.cumsum(kept)])[pieces.bounds]
                words = pieces.distinct.cast(pa.string()).take(pa.array(pieces.codes[kept]))
                joined = pc.binary_join(pa.ListArray.from_arrays(cuts.astype(np.int32), words), " ")
                yield pa.RecordBatch.from_arrays([*rows.columns, of_text, joined], [*rows.schema.names, "runs", "collapsed"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(collapse, f"{columns}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def repetition_report(docs: DataFrame) -> DataFrame:
    """For each document, its number of runs, the one with the most periods, and digests of all runs and the collapsed text.

    Among runs of equally many periods the first counts, then the shorter period.
    ``exponent_milli`` is a thousand times the number of periods, rounded down.
    """
    run = "struct<start:bigint,length:bigint,period:bigint>"
    found = collapse_repeats(docs.select("doc_id", "text"))
    best = F.reduce(
        "runs",
        F.lit(None).cast(run),
        lambda best, next_: F.when(best.isNull() | (next_.length * best.period > best.length * next_.period), next_).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
