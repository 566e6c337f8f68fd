"""Byte-level BPE encoding and decoding by a global table of distinct words.

A text is split into pre-tokens by the vocabulary's split pattern. Encoding works
on distinct pre-tokens ("words"), because merging is the costly part and the same
words come back all the time:

1. Each task numbers the words of a block of texts and keeps every text as the
   sequence of its word numbers. That sequence holds the positions.
2. The blocks' words are dealt out by a hash of the word, so the same word of all
   blocks meets in one task and is encoded there once, whatever number of texts hold it.
3. The ids are joined back to the blocks, and each block puts its texts together
   again by position.

Only the distinct words of each block are shuffled, packed by hash, so a frequent word
costs no more than a rare one. Decoding looks the ids up in the table of token bytes,
whose size is that of the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import texts as tx
from lookalike.llm.tables import read_table, store

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 8 << 20
BLOCK_BYTES = 40 << 20
REMEMBERED_WORDS = 1_000_000

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_classes: np.ndarray | None = None


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _character_classes() -> np.ndarray:
    """For every code point: white space, letter, number or other."""
    global _classes
    if _classes is None:
        kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
        every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, f"[{_WHITE_SPACE}]+")):
            for run in regex.finditer(pattern, every):
                first, last = ord(run[0][0]), ord(run[0][-1])
                kinds[first : last + 1] = kind
        kinds[0xD800:0xE000] = _OTHER
        _classes = kinds
    return _classes


def pre_token_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Marks the characters at which a pre-token of ``SPLIT_PATTERN`` begins.

    ``chars`` holds the code points of all texts end to end. A pre-token is a run of
    letters, numbers or other signs with at most one blank before it, a contraction
    such as ``'re``, or white space. A run of white space before a word leaves its
    last character to what follows: a blank joins the word, any other stands alone.
    """
    n = len(chars)
    kind = _character_classes()[chars]
    edge = np.zeros(n + 1, dtype=bool)
    edge[text_starts] = True
    edge[n] = True
    first = edge[:n].copy()  # of a run of one class
    first[1:] |= kind[1:] != kind[:-1]
    last = np.ones(n, dtype=bool)
    last[:-1] = first[1:]
    space = kind == _SPACE
    before_word = space & last & ~edge[1:]
    blank = before_word & (chars == 0x20)
    starts = first | before_word
    starts[1:] &= ~blank[:-1]
    quote = np.flatnonzero((chars == 0x27) & first & last & starts & ~edge[1:])
    if len(quote):
        after = np.concatenate([chars, np.zeros(2, dtype=chars.dtype)])
        one, two = after[quote + 1], after[quote + 2]
        short = np.isin(one, np.frombuffer("stmd".encode("utf-32-le"), dtype=np.uint32))
        pair = (one == ord("r")) & (two == ord("e")) | (one == ord("v")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        pair &= ~short & ~edge[np.minimum(quote + 2, n)]
        starts[quote[short | pair] + 1] = False
        for found, length in ((quote[short], 2), (quote[pair], 3)):
            after_it = found + length
            starts[after_it[after_it < n]] = _starts_after(after_it[after_it < n], starts, kind, edge)
    return starts


def _starts_after(at: np.ndarray, starts: np.ndarray, kind: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """What follows a contraction begins a pre-token: the rest of a word, or what began there anyway."""
    return starts[at] | (kind[at] == _LETTER) | edge[at]


def split_texts(texts: tx.Texts) -> tx.Pieces:
    """The pre-tokens of every text, numbered by their distinct bytes."""
    if not len(texts.data):
        return tx.Pieces(np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64), pa.array([], pa.binary()))
    char_at = np.flatnonzero((texts.data & 0xC0) != 0x80)
    chars = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    text_starts = np.searchsorted(char_at, texts.bounds[:-1])
    starts = char_at[pre_token_starts(chars, text_starts[text_starts < len(chars)])]
    codes, distinct = tx.encode(texts.data, np.append(starts, len(texts.data)))
    return tx.Pieces(codes, np.searchsorted(starts, texts.bounds), distinct)


def _pack_words(words: list[bytes]) -> bytes:
    """Words end to end, with their lengths before them, compressed."""
    head = np.array([len(words), *map(len, words)], dtype="<u4").tobytes()
    return zstandard.ZstdCompressor(level=9).compress(head + b"".join(words))


def _unpack_words(packed: bytes) -> list[bytes]:
    raw = zstandard.ZstdDecompressor().decompress(packed)
    n = int(np.frombuffer(raw, dtype="<u4", count=1)[0])
    ends = (4 + 4 * n + np.cumsum(np.frombuffer(raw, dtype="<u4", count=n, offset=4), dtype=np.int64)).tolist()
    return [raw[start:end] for start, end in zip([4 + 4 * n, *ends], ends, strict=False)]


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Small numbers, stored byte plane by byte plane, compressed."""
    return zstandard.ZstdCompressor(level=3).compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8)
    return planes.reshape(4, -1).T.copy().view("<u4").ravel()


def _word_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: its sequences of word numbers, and its words in ``parts`` parts by hash."""
    task, number = TaskContext.get().partitionId(), 0
    doc_ids: list[int | None] = []
    gathered: list[tx.Pieces] = []
    size = 0
    for batch in batches:
        for rows, texts in tx.slices(batch, size=SLICE_BYTES):
            if gathered and size + len(texts.data) > BLOCK_BYTES:
                yield _word_block((task << 32) + number, doc_ids, gathered, parts)
                number, size, doc_ids, gathered = number + 1, 0, [], []
            doc_ids += rows.column("doc_id").to_pylist()
            gathered.append(split_texts(texts))
            size += len(texts.data)
    if gathered:
        yield _word_block((task << 32) + number, doc_ids, gathered, parts)


def _word_block(block: int, doc_ids: list[int | None], gathered: list[tx.Pieces], parts: int) -> pa.RecordBatch:
    coded = pa.chunked_array([pa.DictionaryArray.from_arrays(pa.array(p.codes, pa.int32()), p.distinct) for p in gathered])
    coded = coded.unify_dictionaries()
    codes = np.concatenate([chunk.indices.to_numpy(zero_copy_only=False) for chunk in coded.chunks])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.bounds) for p in gathered]))])
    words = coded.chunk(coded.num_chunks - 1).dictionary.to_pylist()
    # Frequent words get small numbers, which pack better.
    falling = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")
    number = np.empty(len(falling), dtype=np.int64)
    number[falling] = np.arange(len(falling))
    codes, words = number[codes], [words[i] for i in falling]
    part = np.array([zlib.crc32(word) for word in words], dtype=np.int64) % parts
    order = np.argsort(part, kind="stable")
    packed = []
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
        chosen = [words[i] for i in own]
        packed.append({"part": int(part[own[0]]), "words": _pack_words(chosen)})
    return pa.RecordBatch.from_pydict(
        {
            "block": pa.array([block], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "bounds": pa.array([bounds], pa.list_(pa.int64())),
            "codes": pa.array([_pack_numbers(codes)], pa.binary()),
            "part_of": pa.array([_pack_numbers(part)], pa.binary()),
            "parts": pa.array([packed], pa.list_(pa.struct([("part", pa.int32()), ("words", pa.binary())]))),
        }
    )


def encode_corpus(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode the whole texts of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns one row per input row: ``doc_id``, ``ids`` (token ids as little-endian
    unsigned 32-bit integers, see ``unpack_ids``) and ``decoded`` (the bytes that the
    ids stand for). A null or empty text has no ids. Repeated rows and repeated ids
    are kept as they are. No special token is added or recognised.
    """
    return _assembled(docs, ranks_path, "doc_id long, ids binary, decoded binary", False)


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Like ``encode_corpus``, with the number of tokens and SHA-256 digests in place of ids and bytes."""
    return _assembled(docs, ranks_path, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", True)


def _assembled(docs: DataFrame, ranks_path: str, schema: str, digests: bool) -> DataFrame:
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(load_ranks(ranks_path))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = store(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches: _word_blocks(batches, parts),
            "block long, doc_ids array<long>, bounds array<long>, codes binary, part_of binary, parts array<struct<part:int,words:binary>>",
        ),
        "word-blocks",
    )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            packed = []
            for words in batch.column("words").to_pylist():
                found = []
                for word in _unpack_words(words):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = array("I", encoding.encode_ordinary(word.decode("utf-8"))).tobytes()
                    found.append(ids)
                lengths = np.array(list(map(len, found))) // 4
                packed.append({"lengths": _pack_numbers(lengths), "ids": _pack_numbers(np.frombuffer(b"".join(found), dtype="<u4"))})
                if len(known) > REMEMBERED_WORDS:
                    known = {}
            found = pa.array(packed, pa.struct([("lengths", pa.binary()), ("ids", pa.binary())])).flatten()
            yield pa.RecordBatch.from_arrays([batch.column("of_block"), batch.column("part"), *found], ["of_block", "part", "lengths", "ids"])

    spread = blocks.select(F.col("block").alias("of_block"), F.inline("parts")).repartition(parts, "part")
    encoded = spread.sortWithinPartitions("part").mapInArrow(encode_words, "of_block long, part int, lengths binary, ids binary")
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])

    def assemble(block: pa.Table, encoded: pa.Table) -> pa.Table:
        token_bytes = [b""] * (max(ranks.value.values(), default=-1) + 1)
        for token, rank in ranks.value.items():
            token_bytes[rank] = token
        table = pa.array(token_bytes, pa.large_binary())
        out: dict[str, list] = {name: [] for name in fields.names}
        for row in block.to_pylist():
            found = sorted(encoded.to_pylist(), key=lambda part: part["part"])
            lengths = [np.zeros(1, dtype=np.int64), *(_unpack_numbers(part["lengths"]) for part in found)]
            ids = [np.zeros(0, dtype="<u4"), *(_unpack_numbers(part["ids"]) for part in found)]
            # The words came back part by part; a stable sort by part gives the place of each.
            order = np.argsort(_unpack_numbers(row["part_of"]), kind="stable")
            ends = np.cumsum(np.concatenate(lengths))
            by_part = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
            place = np.empty(len(order), dtype=np.int64)
            place[order] = np.arange(len(order))
            codes, bounds = place[_unpack_numbers(row["codes"])], row["bounds"]
            for doc_id, low, high in zip(row["doc_ids"], bounds, bounds[1:], strict=False):
                ids_of_text = by_part.take(pa.array(codes[low:high])).flatten()
                packed = ids_of_text.to_numpy(zero_copy_only=False).astype("<u4").tobytes()
                text = _joined(table.take(ids_of_text))
                if digests:
                    values = (doc_id, len(ids_of_text), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text).hexdigest())
                else:
                    values = (doc_id, packed, text)
                for column, value in zip(out.values(), values, strict=True):
                    column.append(value)
        return pa.table(out, schema=fields)

    texts = blocks.select("block", "doc_ids", "bounds", "codes", "part_of")
    return texts.groupBy("block").cogroup(encoded.groupBy("of_block")).applyInArrow(assemble, schema)


def _joined(tokens: pa.Array) -> bytes:
    """The bytes of all tokens end to end."""
    data = tokens.buffers()[2]
    return data.to_pybytes() if data is not None and len(tokens) else b""


def unpack_ids(packed: bytes) -> np.ndarray:
    """Token ids from their packed form."""
    return np.frombuffer(packed, dtype="<u4")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, id digest and decoded-text digest of every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return encoding_digests(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
