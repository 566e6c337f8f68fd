"""Token counts for a sentence-piece BPE vocabulary, with most words never merged.

Two facts are read from the vocabulary itself before anything is counted:

* No piece holds another character followed by a word mark, and none holds a line
  feed. Merges therefore never cross the start of a run of blanks or a line feed, so
  a text's token count is the sum over the parts between those places.
* Some vocabulary strings encode alone as exactly one token. A part that equals such
  a string counts as one, without merging.

Only the remaining parts are merged, each distinct one once per slice of texts. The
work is done where the text is read, with no shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import texts as tx
from lookalike.llm.tables import read_table

WORD_MARK = "▁"
TOKEN_LIMIT = 4096
REMEMBERED_WORDS = 500_000
JOINED_PARTS = 1000


class PartCounter:
    """Counts the tokens of text parts that start at a run of blanks or a line feed."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self._special(i)]
        for piece in pieces:
            if "\n" in piece or any(a != WORD_MARK and b == WORD_MARK for a, b in zip(piece, piece[1:], strict=False)):
                raise ValueError(f"the piece {piece!r} crosses a word boundary, so parts can't be counted alone")
        self.feed = self.model.encode("\n")[-1]
        strings = [piece.replace(WORD_MARK, " ") for piece in pieces]
        self.single = {s.encode() for s, n in zip(strings, self.merge(strings), strict=True) if n == 1}
        self.single.add(b"\n")
        self.merged: dict[bytes, int] = {}

    def _special(self, i: int) -> bool:
        return self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)

    def merge(self, parts: list[str]) -> list[int]:
        """Token counts by real encoding of many parts at once, with a line feed before each.

        No merge crosses a line feed, so the tokens between two of them are those of one part.
        """
        counts: list[int] = []
        for first in range(0, len(parts), JOINED_PARTS):
            ids = np.array(self.model.encode("\n" + "\n".join(parts[first : first + JOINED_PARTS]) + "\n", num_threads=1))
            counts += (np.diff(np.flatnonzero(ids == self.feed)) - 1).tolist()
        return counts

    def count(self, parts: list[bytes]) -> np.ndarray:
        """Token counts of distinct parts."""
        rest = [part for part in parts if part not in self.single and part not in self.merged]
        if len(self.merged) + len(rest) > REMEMBERED_WORDS:
            self.merged = {}
            rest = [part for part in parts if part not in self.single]
        self.merged.update(zip(rest, self.merge([part.decode("utf-8") for part in rest]), strict=True))
        return np.array([1 if part in self.single else self.merged[part] for part in parts], dtype=np.int64)


@lru_cache(maxsize=1)
def part_counter(model: bytes) -> PartCounter:
    """One counter for each worker process."""
    return PartCounter(model)


def split_parts(texts: tx.Texts) -> tx.Pieces:
    """Cut the texts at line feeds, after them, and before each run of blanks."""
    data = texts.data
    if not len(data):
        return tx.Pieces(np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64), pa.array([], pa.binary()))
    blank, feed = data == 0x20, data == 0x0A
    starts = feed | blank
    starts[1:] &= ~blank[:-1] | feed[1:]
    starts[1:] |= feed[:-1]
    starts[texts.bounds[:-1][texts.bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(starts)
    codes, distinct = tx.encode(data, np.append(starts, len(data)))
    return tx.Pieces(codes, np.searchsorted(starts, texts.bounds), distinct)


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    Reads ``doc_id`` and ``text`` and returns one row for each input row: ``doc_id``,
    ``n_bytes``, ``n_tokens``, ``over_limit``. The count is that of the model's own
    encoder without begin or end tokens. A null or empty text has 0 bytes and 0 tokens.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = part_counter(model.value)
        for batch in batches:
            # The encoder reads a blank as a word mark and puts one before every text.
            text = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            size = pc.binary_length(text)
            marked = pc.replace_substring(text, WORD_MARK, " ")
            empty, blank = (pa.scalar(value, pa.large_string()) for value in ("", " "))
            marked = pc.if_else(pc.equal(size, 0), empty, pc.binary_join_element_wise(blank, marked, empty))
            rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), size.cast(pa.int64()), marked], ["doc_id", "n_bytes", "text"])
            for part, texts in tx.slices(rows):
                pieces = split_parts(texts)
                tokens = counter.count(pieces.distinct.to_pylist())[pieces.codes] if len(pieces.codes) else np.zeros(0, dtype=np.int64)
                total = np.concatenate([[0], np.cumsum(tokens)])
                n_tokens = total[pieces.bounds[1:]] - total[pieces.bounds[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(n_tokens), pa.array(n_tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model)
