"""Toxic spans by a linear-chain conditional random field.

Labels say which documents are toxic, not which words. So the words that set toxic
documents apart are found first, by a likelihood-ratio test over the different places
in which a word stands; near copies of one document repeat a place and add nothing. In
toxic documents those words are labelled toxic tokens, and a two-state field (ordinary,
toxic) is fitted on windows of tokens.

Scoring runs forward-backward over the whole text. All words outside the learned list
have the same potentials, so a stretch of them is one power of one 2 x 2 matrix, and
the cost follows the number of listed words, not the length of the text. The score of
a document is the largest marginal of its tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import texts as tx
from lookalike.llm.samples import bounded_sample, held_out
from lookalike.llm.tables import read_table, store

SAMPLE_ROWS = 20_000
MOST_WORDS = 2000
MIN_EVIDENCE = 30.0
WINDOW = 12
STEPS = 400
THRESHOLD = 0.5

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def plain_words(distinct: pa.Array) -> list[str]:
    """Distinct words in lower case without signs around them."""
    words = [word.decode("utf-8").lower() for word in distinct.to_pylist()]
    return [word if word.isalnum() else _EDGES.sub("", word) for word in words]


def _evidence(bad: Column, good: Column, share: float) -> Column:
    """Likelihood-ratio statistic for a word that occurs more often in toxic texts than their ``share`` of all."""
    total = bad + good

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return F.when(bad > total * share, 2 * (part(bad, total * share) + part(good, total * (1 - share)))).otherwise(0.0)


@dataclass
class ToxicField:
    """Log potentials: of each listed word for the toxic state (index 0 is any other word), and of state pairs."""

    words: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def marginals(self, at: np.ndarray, code: np.ndarray, length: int) -> np.ndarray:
        """Toxic marginals of the listed words at positions ``at`` of a text with ``length`` words."""
        if not len(at):
            return np.array([self.ordinary()])
        step = np.exp(self.transition)
        other = step * np.exp([0.0, self.emission[0]])
        values, vectors = np.linalg.eig(other)
        values, vectors = values.real / np.abs(values.real).max(), vectors.real
        inverse = np.linalg.inv(vectors)

        def stretch(n: int) -> np.ndarray:
            return np.maximum((vectors * values**n) @ inverse, 0)

        gaps = np.diff(np.concatenate([[-1], at, [length]])) - 1
        weight = [np.array([1.0, np.exp(self.emission[c])]) for c in code]
        ahead = np.array([1.0, np.exp(self.emission[0])]) if gaps[0] else np.ones(2)
        forward = []
        for i, own in enumerate(weight):
            if i or gaps[0]:
                ahead = ahead @ stretch(gaps[i] - (i == 0)) @ step
            ahead = ahead * own
            ahead /= ahead.sum()
            forward.append(ahead)
        behind, found = np.ones(2), np.zeros(len(at))
        for i in range(len(at) - 1, -1, -1):
            behind = stretch(gaps[i + 1]) @ behind
            both = forward[i] * behind
            found[i] = both[1] / both.sum()
            behind = step @ (weight[i] * behind)
            behind /= behind.sum()
        return found

    def ordinary(self) -> float:
        """Toxic marginal of a word in a long text without listed words."""
        other = np.exp(self.transition) * np.exp([0.0, self.emission[0]])
        values, right = np.linalg.eig(other)
        left = np.linalg.eig(other.T)
        ahead, behind = np.abs(left[1][:, left[0].real.argmax()].real), np.abs(right[:, values.real.argmax()].real)
        return float(ahead[1] * behind[1] / (ahead @ behind))


def fit_field(words: list[str], windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> ToxicField:
    """Fit by gradient ascent on windows, given by length.

    For each length: word codes and toxic states, both (windows, length), and how often each occurs.
    """
    emission, transition = np.zeros(len(words) + 1), np.zeros((2, 2))
    emission[0] = -3.0
    seen_words, seen_pairs = np.zeros_like(emission), np.zeros((2, 2))
    for codes, states, count in windows:
        length = codes.shape[1]
        seen_words += np.bincount(codes.ravel(), weights=np.repeat(count, length) * states.ravel(), minlength=len(emission))
        np.add.at(seen_pairs, (states[:, :-1].ravel(), states[:, 1:].ravel()), np.repeat(count, length - 1))
    square = [np.zeros_like(emission), np.zeros_like(transition)]
    for _ in range(STEPS):
        step = np.exp(transition)
        expected_words, expected_pairs = np.zeros_like(emission), np.zeros_like(transition)
        for codes, _, count in windows:
            length = codes.shape[1]
            own = np.stack([np.ones_like(codes, dtype=float), np.exp(emission)[codes]], axis=-1)
            forward, behind = np.empty_like(own), np.ones_like(own)
            forward[:, 0] = own[:, 0]
            for i in range(1, length):
                forward[:, i] = (forward[:, i - 1] @ step) * own[:, i]
                forward[:, i] /= forward[:, i].sum(axis=1, keepdims=True)
            for i in range(length - 2, -1, -1):
                behind[:, i] = (own[:, i + 1] * behind[:, i + 1]) @ step.T
                behind[:, i] /= behind[:, i].sum(axis=1, keepdims=True)
            both = forward * behind
            toxic = (both[..., 1] / both.sum(axis=-1)).ravel()
            joint = forward[:, :-1, :, None] * step * (own * behind)[:, 1:, None, :]
            expected_words += np.bincount(codes.ravel(), weights=np.repeat(count, length) * toxic, minlength=len(emission))
            expected_pairs += np.einsum("nlij,n->ij", joint / joint.sum(axis=(2, 3), keepdims=True), count)
        slopes = (seen_words - expected_words - 0.5 * emission, seen_pairs - expected_pairs - 0.5 * transition)
        for values, slope, past in zip((emission, transition), slopes, square, strict=True):
            past += slope**2
            values += 0.5 * slope / np.sqrt(past + 1e-12)
    return ToxicField({word: i + 1 for i, word in enumerate(words)}, emission, transition)


def learn_field(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicField | None:
    """Learn from about ``sample_rows`` rows of ``labels`` (``doc_id``, ``toxic``) and their texts in ``docs``.

    Returns None if no word sets toxic texts apart.
    """
    taught = bounded_sample(labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")), "doc_id", sample_rows)
    sample = store(docs.where("text is not null").join(F.broadcast(taught), "doc_id").select("toxic", "text"), "toxicity-sample")
    share = sample.agg(F.avg("toxic")).first()[0]
    if not share:
        return None

    def places(wanted: set[str] | None) -> DataFrame:
        """Words and their evidence; with ``wanted``, only those and by the different words around them."""

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in tx.slices(batch):
                    words = tx.words(texts)
                    plain = np.array([*plain_words(words.distinct), ""], dtype=object)
                    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
                    if wanted is None:
                        pairs = np.unique(owner * len(plain) + words.codes)
                        owner, code, around = pairs // len(plain), pairs % len(plain), None
                    else:
                        hits = np.flatnonzero(np.array([word in wanted for word in plain])[words.codes])
                        padded = np.concatenate([[len(plain) - 1], words.codes, [len(plain) - 1]])
                        owner, code = owner[hits], words.codes[hits]
                        around = plain[padded[hits]] + " " + plain[padded[hits + 2]]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "toxic": rows.column("toxic").take(pa.array(owner)),
                            "word": pa.array(plain[code], pa.string()),
                            "around": pa.nulls(len(code), pa.string()) if around is None else pa.array(around, pa.string()),
                        }
                    )

        found = sample.mapInArrow(find, "toxic int, word string, around string").where("word != ''")
        found = found if wanted is None else found.distinct()
        bad, good = F.sum("toxic"), F.sum(1 - F.col("toxic"))
        counted = found.groupBy("word").agg(_evidence(bad, good, share).alias("evidence"))
        return counted.where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(MOST_WORDS)

    likely = {r.word for r in places(None).collect()}
    chosen = [r.word for r in places(likely).collect()] if likely else []
    if not chosen:
        return None
    number = {word: i + 1 for i, word in enumerate(chosen)}

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in tx.slices(batch):
                words = tx.words(texts)
                codes = np.array([number.get(word, 0) for word in plain_words(words.distinct)], dtype=np.int32)[words.codes]
                for label, low, high in zip(rows.column("toxic").to_pylist(), words.bounds, words.bounds[1:], strict=False):
                    own = codes[low:high]
                    whole = own[: len(own) // WINDOW * WINDOW].reshape(-1, WINDOW)
                    last = own[whole.size :]
                    kept = whole[whole.any(axis=1)].tolist() + whole[:1].tolist()  # and how ordinary text goes
                    if last.any() or len(last) and not len(whole):
                        kept.append(last.tolist())
                    yield pa.RecordBatch.from_pydict({"toxic": pa.array([label] * len(kept), pa.int32()), "codes": pa.array(kept, pa.list_(pa.int32()))})

    found = sample.mapInArrow(windows, "toxic int, codes array<int>")
    found = sorted(map(tuple, found.groupBy("toxic", "codes").agg(F.count("*").alias("n")).collect()))
    by_length = []
    for length in sorted({len(codes) for _, codes, _ in found}):
        own = [row for row in found if len(row[1]) == length]
        codes = np.array([codes for _, codes, _ in own], dtype=np.int64)
        states = (codes > 0) & np.array([toxic for toxic, _, _ in own], dtype=bool)[:, None]
        by_length.append((codes, states.astype(np.int64), np.array([n for *_, n in own], dtype=float)))
    return fit_field(chosen, by_length)


def tag_toxic_spans(docs: DataFrame, field: ToxicField | None) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``score`` (0 to 1) and ``spans``.

    ``spans`` lists start and end of each toxic word in characters, the end exclusive.
    One row is returned for each input row. A null or empty text, and every text if
    there is no field, scores 0 and has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        base = field.ordinary() if field else 0.0
        for batch in batches:
            for rows, texts in tx.slices(batch):
                words = tx.words(texts)
                listed = [field.words.get(word, 0) for word in plain_words(words.distinct)] if field else []
                codes = np.array(listed, dtype=np.int64)[words.codes] if listed else np.zeros(len(words.codes), dtype=np.int64)
                score = np.where(np.diff(words.bounds) > 0, base, 0.0)
                spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
                hits = np.flatnonzero(codes)
                owner = np.searchsorted(words.bounds, hits, side="right") - 1
                for i in np.unique(owner):
                    at = hits[owner == i]
                    low, high = words.bounds[i], words.bounds[i + 1]
                    toxic = field.marginals(at - low, codes[at], int(high - low))
                    score[i] = max(base, float(toxic.max()))
                    flagged = set((at - low)[toxic >= THRESHOLD].tolist())
                    if flagged:
                        text = texts.text_bytes(i).decode("utf-8")
                        places = re.finditer(r"[^ \t-\r]+", text)
                        spans[i] = [{"start": m.start(), "end": m.end()} for n, m in enumerate(places) if n in flagged]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tag, "doc_id long, score double, spans array<struct<start:int,end:int>>"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document; one fifth of the labelled documents teach nothing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 5, 0)
    labels = read_table(spark, data_dir, "labels").where(~out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    scored = tag_toxic_spans(docs, learn_field(docs, labels))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
