"""Language identification with a string kernel.

Two texts are similar by the share of character n-grams (1 to 3 signs) that occur in
both; how often an n-gram occurs does not matter. A few labelled texts per language
serve as landmarks. The Nyström method turns the similarities to the landmarks into
coordinates, and one ridge regression per language separates it from the others. Both
steps together are one matrix, so a batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import texts as tx
from lookalike.llm.samples import held_out, share_hash, share_limit
from lookalike.llm.tables import read_table

SAMPLE_ROWS = 4000
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-3
SLICE_BYTES = 1 << 20  # the arrays of n-grams take some fifty times as much
UNDETERMINED = "und"

# Signs: white space, digits, other ASCII signs, letters without case, then the bytes of other characters.
_SIGN = np.full(256, 2, dtype=np.int64)
_SIGN[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_SIGN[ord("0") : ord("9") + 1] = 1
for _base in (ord("A"), ord("a")):
    _SIGN[_base : _base + 26] = np.arange(3, 29)
_SIGN[0x80:] = np.arange(29, 157)
_SIGNS = 157
_GRAMS = _SIGNS + _SIGNS**2 + _SIGNS**3


def _grams(texts: tx.Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, 3: the numbers of all n-grams and the texts that hold them."""
    sign = _SIGN[texts.data]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.bounds))
    code, first = sign, 0
    for n in (1, 2, 3):
        if n > 1:
            code = code[:-1] * _SIGNS + sign[n - 1 :]
        whole = owner[: len(code)] == owner[n - 1 :] if len(code) else np.zeros(0, dtype=bool)
        yield first + code[whole], owner[: len(code)][whole]
        first += _SIGNS**n


def gram_sets(texts: tx.Texts) -> list[np.ndarray]:
    """The distinct n-grams of each text."""
    found = np.unique(np.concatenate([owner.astype(np.int64) * _GRAMS + grams for grams, owner in _grams(texts)]))
    owner, grams = np.divmod(found, _GRAMS)
    return np.split(grams.astype(np.int32), np.searchsorted(owner, np.arange(1, len(texts))))


@dataclass
class LanguageModel:
    """Known n-grams and the matrices that turn their presence into one score per language."""

    languages: list[str]
    feature: np.ndarray  # of each possible n-gram: its column, or the number of columns
    landmarks: np.ndarray  # n-gram presence of the landmarks, scaled to length 1
    weights: np.ndarray  # landmark similarities to language scores
    offset: np.ndarray

    def similarities(self, texts: tx.Texts) -> np.ndarray:
        columns = self.landmarks.shape[1]
        present = np.zeros((len(texts), columns + 1), dtype=np.float32)
        for grams, owner in _grams(texts):
            present[owner, self.feature[grams]] = 1
        present = present[:, :columns]
        length = np.sqrt(present.sum(axis=1, keepdims=True))
        return present @ self.landmarks.T / np.maximum(length, 1)

    def scores(self, texts: tx.Texts) -> np.ndarray:
        return np.clip(self.similarities(texts) @ self.weights + self.offset, 0, 1)


def fit_language_model(grams: list[np.ndarray], labels: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE) -> LanguageModel:
    """Fit on the n-gram sets of labelled texts. The first ``landmarks`` texts of each language are its landmarks."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros(0, dtype=np.int32), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    target = np.array([[label == language for language in languages] for label in labels], dtype=np.float64)
    chosen = np.concatenate([np.flatnonzero(column)[:landmarks] for column in target.T])
    found = np.unique(np.concatenate([grams[i] for i in chosen]))
    feature = np.full(_GRAMS, len(found), dtype=np.int32)
    feature[found] = np.arange(len(found))
    marks = np.zeros((len(chosen), len(found)), dtype=np.float32)
    for mark, i in zip(marks, chosen, strict=True):
        mark[feature[grams[i]]] = 1 / np.sqrt(max(len(grams[i]), 1))
    model = LanguageModel(languages, feature, marks, np.zeros(0), np.zeros(0))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    by_gram = np.ascontiguousarray(marks.T)
    known = [own[own < len(found)] for own in (feature[own] for own in grams)]
    similar = np.stack([by_gram[own].sum(axis=0) / np.sqrt(max(len(own), 1)) for own in known])
    points = similar.astype(np.float64) @ nystroem
    # Every language weighs the same, however many texts it has.
    weight = (target / target.sum(axis=0)).sum(axis=1, keepdims=True) / len(languages)
    mean, offset = (points * weight).sum(axis=0), (target * weight).sum(axis=0)
    centred = (points - mean) * np.sqrt(weight)
    solved = np.linalg.solve(centred.T @ centred + RIDGE * np.eye(centred.shape[1]), centred.T @ ((target - offset) * np.sqrt(weight)))
    model.weights, model.offset = nystroem @ solved, offset - mean @ solved
    return model


def _has_letter(texts: tx.Texts) -> np.ndarray:
    sign = _SIGN[texts.data]
    ascii_letters = np.concatenate([[0], np.cumsum((sign >= 3) & (sign < 29))])
    found = ascii_letters[texts.bounds[1:]] > ascii_letters[texts.bounds[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in texts.text_bytes(i).decode("utf-8"))
    return found


def labelled_grams(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[np.ndarray], list[str]]:
    """N-gram sets and languages of about ``sample_rows`` different texts, the same number for each language.

    A language with fewer texts gives all of them, and each may give as many as it needs
    for its landmarks. The tasks reduce whole texts of any length to their n-grams.
    """
    known = labelled.where("lang is not null and octet_length(text) > 0").select("lang", "text", F.xxhash64("text").alias("key"))
    totals = known.select("lang", "key").distinct().groupBy("lang").count().collect()
    if not totals:
        return [], []
    share = max(LANDMARKS_PER_LANGUAGE, sample_rows // len(totals))
    chosen = F.create_map(*(F.lit(value) for lang, total in totals for value in (lang, share_limit(share, total))))
    sample = known.where(share_hash("key") < chosen[F.col("lang")]).distinct()

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in tx.slices(batch, size=SLICE_BYTES):
                grams = pa.array([own.tobytes() for own in gram_sets(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("lang"), grams], ["key", "lang", "grams"])

    found = sorted(map(tuple, sample.mapInArrow(reduce_texts, "key long, lang string, grams binary").collect()))
    return [np.frombuffer(grams, dtype=np.int32) for *_, grams in found], [lang for _, lang, _ in found]


def identify_languages(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to ``docs``, from the whole ``text``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; the model learns from about
    ``sample_rows`` of its different texts, shared equally among the languages. Rows
    without a label or text teach nothing. A text that is null or has no letter gets
    ``und`` and score 0, as does every text if nothing was learned. Columns named
    ``lang_pred`` or ``lang_score`` are replaced; all others are kept as they are.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(*labelled_grams(labelled, sample_rows)))
    columns = [c for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")]
    docs = docs.select(*(F.col(f"`{c}`") for c in columns))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array([*model.value.languages, UNDETERMINED])
        for batch in batches:
            for rows, texts in tx.slices(batch, size=SLICE_BYTES):
                best = np.full(len(texts), len(languages) - 1)
                score = np.zeros(len(texts))
                if model.value.languages:
                    scores = model.value.scores(texts)
                    letters = _has_letter(texts)
                    best = np.where(letters, scores.argmax(axis=1), best)
                    score = np.where(letters, scores.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, languages.take(pa.array(best)), pa.array(score)], [*rows.schema.names, "lang_pred", "lang_score"]
                )

    return docs.mapInArrow(identify, _ddl(docs) + ", lang_pred string, lang_score double")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one third of the documents teach nothing."""
    docs = read_table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 3, 1)
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~out & F.col("doc_id").isNotNull()))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
