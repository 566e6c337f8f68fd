"""Quality scores from document statistics.

Every text is described by a few statistics: shares of character kinds, word lengths,
repetition. Random Fourier features approximate a Gaussian kernel over them, so a
linear ridge regression on those features can bend around odd kinds of text. Each
task sums its part of the normal equations, the sums are added up by Spark, and the
small system is solved once. Isotonic regression then turns raw scores into the share
of good documents among texts with such a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import texts as tx
from lookalike.llm.samples import held_out
from lookalike.llm.tables import read_table, store

FOURIER_FEATURES = 160
KERNEL_WIDTH = 4.0
RIDGE = 1.0
SCORE_STEPS = 500
THRESHOLD = 0.3
STATISTICS = 18


def _group(signs: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(signs.encode())] = True
    return table


_GROUPS = [
    _group("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _group("abcdefghijklmnopqrstuvwxyz"),
    _group("0123456789"),
    _group(" "),
    _group("\n"),
    _group(".,"),
    _group("!?"),
    _group("*#$%&@^~+=_"),
    _group("|/\\<>[]{}"),
    np.arange(256) >= 0x80,
]


def text_statistics(texts: tx.Texts) -> np.ndarray:
    """One row of ``STATISTICS`` numbers for each text; an empty text has zeros."""
    size = np.diff(texts.bounds)
    words = tx.words(texts)
    n_words = np.diff(words.bounds)
    shares = []
    for group in _GROUPS:
        total = np.concatenate([[0], np.cumsum(group[texts.data])])
        shares.append((total[texts.bounds[1:]] - total[texts.bounds[:-1]]) / np.maximum(size, 1))
    kinds = max(len(words.distinct), 1)
    owner = np.repeat(np.arange(len(texts)), n_words)

    def distinct(code: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((code, of)) if len(texts) * kinds**2 >= 1 << 62 else np.argsort(of * kinds**2 + code)
        code, of = code[order], of[order]
        new = np.ones(len(code), dtype=bool)
        new[1:] = (code[1:] != code[:-1]) | (of[1:] != of[:-1])
        return np.bincount(of[new], minlength=len(texts))

    code = words.codes.astype(np.int64)
    pairs = code[:-1] * kinds + code[1:]
    within = owner[:-1] == owner[1:]
    same = np.bincount(owner[:-1][within & (code[:-1] == code[1:])], minlength=len(texts))
    lengths = np.array([len(word) for word in words.distinct.to_pylist()], dtype=np.float64)[words.codes]
    total = np.concatenate([[0], np.cumsum(lengths)])
    squares = np.concatenate([[0], np.cumsum(lengths**2)])
    many = np.maximum(n_words, 1)
    mean = (total[words.bounds[1:]] - total[words.bounds[:-1]]) / many
    spread = np.sqrt(np.maximum((squares[words.bounds[1:]] - squares[words.bounds[:-1]]) / many - mean**2, 0))
    repeats = [
        distinct(code, owner) / many,
        distinct(pairs[within], owner[:-1][within]) / np.maximum(n_words - 1, 1),
        same / many,
    ]
    return np.column_stack([*shares, mean, spread, np.log1p(mean), np.log1p(n_words), *repeats, np.log1p(size)])


def _fourier(points: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, with a constant last."""
    random = np.random.default_rng(7)
    directions = random.normal(size=(STATISTICS, FOURIER_FEATURES)) / KERNEL_WIDTH
    shift = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
    waves = np.cos(np.clip((points - centre) / scale, -8, 8) @ directions + shift) * np.sqrt(2 / FOURIER_FEATURES)
    return np.column_stack([waves, np.ones(len(points))])


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, n = blocks.pop()
            before = blocks[-1]
            before[0] = (before[0] * before[1] + value * weight) / (before[1] + weight)
            before[1] += weight
            before[2] += n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` (0 to 1, higher is better).

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (0 or
    1) and decides alone what is learned. One row is returned for each row of ``docs``,
    null and empty texts included. Repeated label rows count each time. Without usable
    labels every score is 0.5.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in tx.slices(batch):
                found = text_statistics(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, STATISTICS), pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "stats"])

    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, stats array<double>")
    measured = store(measured, "text-statistics")
    taught = measured.join(
        labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("label")), "doc_id"
    )
    taught = store(taught, "labelled-statistics")
    moments = taught.select(*(f(F.col("stats")[i]) for i in range(STATISTICS) for f in (F.mean, F.stddev_pop))).first()
    if moments[0] is None:
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    centre = np.array(moments[0::2])
    scale = np.maximum(np.array(moments[1::2]), 1e-6)
    size = FOURIER_FEATURES + 1

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            waves = _fourier(_points(batch.column("stats")), centre, scale)
            total += waves.T @ np.column_stack([waves, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    cells = taught.mapInArrow(normal_equations, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    solved = np.zeros(size * (size + 1))
    for cell, value in cells.collect():
        solved[cell] = value
    solved = solved.reshape(size, size + 1)
    penalty = RIDGE * np.eye(size)
    penalty[-1, -1] = 1e-9
    weights = np.linalg.solve(solved[:, :-1] + penalty, solved[:, -1])

    def raw_scores(batch: pa.RecordBatch) -> np.ndarray:
        return np.clip(_fourier(_points(batch.column("stats")), centre, scale) @ weights, -0.5, 1.5)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.round(raw_scores(batch) * SCORE_STEPS).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"step": step, "label": batch.column("label")})

    counted = taught.mapInArrow(steps, "step int, label double").groupBy("step").agg(F.avg("label"), F.count("*")).orderBy("step").collect()
    at, share, count = (np.array(column, dtype=np.float64) for column in zip(*counted, strict=True))
    calibrated = isotonic(share, count)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.interp(raw_scores(batch) * SCORE_STEPS, at, calibrated)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.clip(found, 0, 1))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one fifth of the labelled documents teach nothing."""
    out = held_out(F.col("doc_id"), 5, 0)
    labels = read_table(spark, data_dir, "labels").where(~out & F.col("doc_id").isNotNull())
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
