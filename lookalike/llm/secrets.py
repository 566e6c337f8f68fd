"""Finding secrets in text by patterns and by how random a string looks.

Three patterns find assigned credentials, access keys and long hexadecimal strings.
Other secrets have no fixed form but are random, so two Markov models over characters
compare every long string: one learned from random strings (the secrets that the
patterns find), one from ordinary words. A string that the first explains much better
than the second is reported as ``random``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import texts as tx
from lookalike.llm.samples import bounded_sample
from lookalike.llm.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")
SAMPLE_ROWS = 20_000
MIN_LENGTH = 20
MIN_RATIO = 25.0  # of log-likelihoods, over a whole string
MIN_RATIO_PER_SIGN = 1.0
REPLACEMENT = "[secret]"

# Signs of a string without case: other, letters, digits, then + / _ - =
_SIGN = np.zeros(256, dtype=np.int64)
for _base in (ord("A"), ord("a")):
    _SIGN[_base : _base + 26] = np.arange(1, 27)
_SIGN[ord("0") : ord("9") + 1] = np.arange(27, 37)
_SIGN[[ord(c) for c in "+/_-="]] = np.arange(37, 42)
_SIGNS = 42
_HEX = np.zeros(256, dtype=bool)
_HEX[list(b"0123456789abcdef")] = True


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of everything that a pattern finds."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text) if m.end() - m.start() >= 16]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _outside(first: int, last: int, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The parts of a string from ``first`` to ``last`` that no span covers; spans are sorted by start."""
    parts, at = [], first
    for start, end, _ in spans:
        if at < min(start, last):
            parts.append((at, min(start, last)))
        at = max(at, end)
    return [*parts, (at, last)] if at < last else parts


def _runs(inside: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of at least ``length`` marked bytes within one text."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    long = ends - starts >= length
    return starts[long], ends[long]


def fit_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every pair of signs, random against ordinary, from labelled strings.

    ``samples`` has ``value`` and ``is_random`` (0 or 1). The pairs are counted by Spark.
    Unseen pairs count a little, so without samples all ratios are 0.

    Equal strings are gathered first. That shuffle also parts the counting from the Python
    function that may have made the strings; in one stage, each would keep a process per core.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _SIGNS * _SIGNS))
        for batch in batches:
            texts = tx.from_column(batch.column("value"))
            sign = _SIGN[texts.data]
            owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
            within = owner[:-1] == owner[1:]
            owner = owner[:-1][within]
            label, times = (batch.column(name).to_numpy()[owner] for name in ("is_random", "times"))
            np.add.at(total, (label, (sign[:-1] * _SIGNS + sign[1:])[within]), times)
        yield pa.RecordBatch.from_pydict(
            {"is_random": np.repeat([0, 1], _SIGNS * _SIGNS).astype(np.int32), "pair": np.tile(np.arange(_SIGNS * _SIGNS, dtype=np.int32), 2), "n": total.ravel()}
        )

    strings = samples.groupBy("value", F.col("is_random").cast("int").alias("is_random")).agg(F.count("*").alias("times"))
    counted = strings.mapInArrow(pairs, "is_random int, pair int, n double")
    total = np.full((2, _SIGNS * _SIGNS), 0.5)
    for row in counted.where("n > 0").groupBy("is_random", "pair").agg(F.sum("n").alias("n")).collect():
        total[row.is_random, row.pair] += row.n
    total = total.reshape(2, _SIGNS, _SIGNS)
    chance = total / total.sum(axis=2, keepdims=True)
    return np.log(chance[1] / chance[0])


def sample_strings(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Labelled strings of about ``rows`` texts: secrets found by a pattern, and words of letters around them."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                spans = base_spans(text)
                secret = [text[a:b] if kind != "assign" else ASSIGN.match(text, a)[2] for a, b, kind in spans]
                secret = [value for value in secret if not value.isdigit()]
                words = set(re.findall(r"[A-Za-z][A-Za-z_-]{5,}", text)) if secret or len(text) % 8 == 0 else set()
                values = secret + [w for w in words if not any(w in s for s in secret)]
                yield pa.RecordBatch.from_pydict(
                    {"value": pa.array(values, pa.string()), "is_random": pa.array([1] * len(secret) + [0] * (len(values) - len(secret)), pa.int32())}
                )

    return bounded_sample(docs.where("text is not null"), "doc_id", rows).select("text").mapInArrow(strings, "value string, is_random int")


class Scanner:
    """Finds all spans in the texts of a slice."""

    def __init__(self, ratio: np.ndarray) -> None:
        self.ratio = ratio.ravel()

    def random_runs(self, texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Byte spans of long strings that look random."""
        sign = _SIGN[texts.data]
        starts, ends = _runs(sign > 0, texts.bounds, MIN_LENGTH)
        if not len(starts):
            return starts, ends
        size = ends - starts
        first = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(first - starts, size)
        step = self.ratio[sign[at[:-1]] * _SIGNS + sign[at[1:]]]
        step[first[1:] - 1] = 0  # from one string to the next
        total = np.add.reduceat(np.append(step, 0), first)
        random = (total >= MIN_RATIO) & (total >= MIN_RATIO_PER_SIGN * size)
        return starts[random], ends[random]

    def leans_random(self, value: str) -> bool:
        """Whether part of a random string is itself more likely random than ordinary; a name before a key is not."""
        sign = _SIGN[np.frombuffer(value.encode("ascii"), dtype=np.uint8)]
        return bool(self.ratio[sign[:-1] * _SIGNS + sign[1:]].sum() > 0)

    def scan(self, texts: tx.Texts) -> list[list[tuple[int, int, str]]]:
        """Spans in characters, by start and kind, for each text."""
        found: list[list[tuple[int, int, str]]] = [[] for _ in range(len(texts))]
        starts, ends = self.random_runs(texts)
        owner = np.searchsorted(texts.bounds, starts, side="right") - 1
        hex_owner = np.searchsorted(texts.bounds, _runs(_HEX[texts.data], texts.bounds, 16)[0], side="right") - 1
        marks = np.flatnonzero((texts.data == ord("=")) | (texts.data == ord(":")) | (texts.data == ord("K")))
        marked = np.searchsorted(texts.bounds, marks, side="right") - 1
        for i in np.unique(np.concatenate([owner, hex_owner, marked])):
            raw = texts.text_bytes(i)
            text = raw.decode("utf-8")
            patterns = base_spans(text)
            spans = list(patterns)
            for start, end in zip(starts[owner == i] - texts.bounds[i], ends[owner == i] - texts.bounds[i], strict=True):
                first = len(raw[:start].decode("utf-8"))
                last = first + int(end - start)
                for part in _outside(first, last, patterns):
                    if part == (first, last) or self.leans_random(text[slice(*part)]):
                        spans.append((*part, "random"))
            found[i] = sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))
        return found


def find_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Add ``secret_spans`` to ``docs``: start and end (exclusive) in characters, and kind.

    All other columns are kept; one named ``secret_spans`` is replaced. A null or empty
    text has no spans. Pattern spans may overlap each other; ``random`` ones never
    overlap a pattern span.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "secret_spans"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(ratio)
        for batch in batches:
            for rows, texts in tx.slices(batch):
                spans = [[{"start": a, "end": b, "kind": k} for a, b, k in own] for own in scanner.scan(texts)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(spans, kind)], [*rows.schema.names, "secret_spans"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(find, f"{columns}, secret_spans array<struct<start:int,end:int,kind:string>>")


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with a fixed word in place of each span; overlapping spans count as one."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``docs`` with a fixed word in place of every secret in ``text``; all columns and rows are kept."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(ratio)
        for batch in batches:
            for rows, texts in tx.slices(batch):
                changed = {i: redact(texts.text_bytes(i).decode("utf-8"), spans) for i, spans in enumerate(scanner.scan(texts)) if spans}
                at = rows.schema.get_field_index("text")
                column = rows.column(at)
                if changed:
                    column = pa.array([changed.get(i, text) for i, text in enumerate(column.to_pylist())], column.type)
                yield rows.set_column(at, "text", column)

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_ratio(sample_strings(docs))).select("doc_id", "secret_spans")
    base = F.filter("secret_spans", lambda s: s.kind != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secret_spans")).alias("spans"))
