"""The trie of shared beginnings of conversations.

Each conversation's beginnings get digests that are running sums over its turns, so a
long conversation is summed in blocks by many tasks. A count-min sketch of all digests
then screens them. The sketch never counts too few: an estimate of one proves that a
beginning belongs to one conversation only. Such nodes, mostly the long tails of the
trie, are finished where they stand. Only beginnings that may be shared are shuffled and
grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.llm.tables import store
from lookalike.operators.ordering import number_rows

TURNS_PER_BLOCK = 1000
IDS_PER_PART = 4096

SKETCH_ROWS = 2
CELLS_PER_ENTRY = 8
# A sketch never has more cells than this, two bits each. With far more beginnings than cells,
# more of them go through the exact grouping; the result stays the same.
MOST_CELLS = 1 << 27
BLOCK_CELLS = 1 << 15
SKETCH_TASKS = 1000

_HALF = (1 << 31) - 1


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns, from 0 to all.

    ``a`` and ``b`` are the digest of these turns, ``before_a`` and ``before_b`` that of one
    turn less, ``chars`` the characters of the last turn's text, ``total`` those of all, and
    ``last`` tells whether the conversation ends here.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("one"),
        F.xxhash64(F.lit(2), role, text).alias("two"),
        F.char_length(text).cast("long").alias("chars"),
    )
    turns = number_rows(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("one"), F.col("two")], "row_no", "long")
    sizes = turns.groupBy("conv_id").agg(F.min("row_no").alias("first"), F.count("*").alias("turns"))
    turns = turns.join(sizes, "conv_id").withColumn("depth", (F.col("row_no") - F.col("first") + 1).cast("long"))
    # Digests depend on a turn's place and are summed in halves of 31 bits, so that sums can't overflow.
    mixed = {k: F.xxhash64("depth", v) for k, v in (("a", "one"), ("b", "two"))}
    halves = {f"{k}{i}": F.shiftrightunsigned(v, 33 * i).bitwiseAND(F.lit(_HALF)) for k, v in mixed.items() for i in (0, 1)}
    turns = turns.select("conv_id", "depth", "chars", (F.col("depth") == F.col("turns")).alias("last"), *(v.alias(k) for k, v in halves.items()))
    turns = turns.withColumn("block", F.floor((F.col("depth") - 1) / TURNS_PER_BLOCK))
    summed = ["chars", *halves]
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    inside = turns.select("*", *(F.sum(c).over(so_far).alias(f"sum_{c}") for c in summed))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.join(sizes.where(F.col("turns") > TURNS_PER_BLOCK), "conv_id", "leftsemi").groupBy("conv_id", "block")
    blocks = blocks.agg(*(F.sum(c).alias(c) for c in summed)).select("conv_id", "block", *(F.sum(c).over(earlier).alias(f"add_{c}") for c in summed))
    found = inside.join(blocks, ["conv_id", "block"], "left")
    total = {c: F.col(f"sum_{c}") + F.coalesce(f"add_{c}", F.lit(0)) for c in summed}

    def digest(name: str, less: int) -> Column:
        high, low = ((total[f"{name}{i}"] - less * F.col(f"{name}{i}")).bitwiseAND(F.lit(_HALF)) for i in (1, 0))
        return F.shiftleft(high, 31).bitwiseOR(low)

    found = found.select(
        "conv_id",
        "depth",
        digest("a", 0).alias("a"),
        digest("b", 0).alias("b"),
        digest("a", 1).alias("before_a"),
        digest("b", 1).alias("before_b"),
        "chars",
        total["chars"].alias("total"),
        "last",
    )
    roots = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(sizes, "conv_id", "left")
    zero = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "before_a", "before_b", "chars", "total")]
    return found.unionByName(roots.select("conv_id", *zero, F.col("turns").isNull().alias("last")))


def _cells(a: np.ndarray, b: np.ndarray, width: int) -> list[np.ndarray]:
    """The cell of each digest in every row of the sketch, which are laid end to end; ``width`` is a power of two."""
    return [(a + i * b & width - 1) + i * width for i in range(SKETCH_ROWS)]


def crowded_cells(rows: DataFrame, count: int) -> np.ndarray:
    """The count-min sketch of the digests ``a``, ``b``, packed to one bit per cell: whether its count is above one.

    Each task counts its own rows up to two. Equal blocks of cells of all tasks are then added up.
    """
    width = 1 << max(12, min(MOST_CELLS // SKETCH_ROWS, count * CELLS_PER_ENTRY // SKETCH_ROWS).bit_length() - 1)
    size = min(BLOCK_CELLS, width)

    def count_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = (np.zeros(SKETCH_ROWS * width, dtype=bool) for _ in range(2))
        for batch in batches:
            for cells in _cells(batch.column("a").to_numpy(), batch.column("b").to_numpy(), width):
                cells, counts = np.unique(cells, return_counts=True)
                again[cells[seen[cells] | (counts > 1)]] = True
                seen[cells] = True
        for block in np.flatnonzero(seen.reshape(-1, size).any(axis=1)).tolist():
            packed = [np.packbits(bits[block * size : (block + 1) * size]).tobytes() for bits in (seen, again)]
            yield pa.RecordBatch.from_pydict({"block": [block], "seen": packed[:1], "again": packed[1:]})

    def add_up(block: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = (np.zeros(size // 8, dtype=np.uint8) for _ in range(2))
        for part in parts:
            for one, two in zip(part.column("seen").to_pylist(), part.column("again").to_pylist(), strict=True):
                one, two = (np.frombuffer(bits, dtype=np.uint8) for bits in (one, two))
                again |= two | seen & one
                seen |= one
        yield pa.RecordBatch.from_pydict({"block": [block[0].as_py()], "again": [again.tobytes()]})

    parts = rows.select("a", "b").coalesce(SKETCH_TASKS).mapInArrow(count_own, "block long, seen binary, again binary")
    crowded = np.zeros(SKETCH_ROWS * width // 8, dtype=np.uint8)
    # At most MOST_CELLS bits, whatever the number of rows.
    for row in parts.groupBy("block").applyInArrow(add_up, "block long, again binary").toLocalIterator():
        crowded[row.block * size // 8 : (row.block + 1) * size // 8] = np.frombuffer(row.again, dtype=np.uint8)
    return crowded


def screen(rows: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Add ``alone`` and ``before_alone``: whether the sketch proves that a beginning, or the one a turn shorter, is not shared."""
    sketch = rows.sparkSession.sparkContext.broadcast(crowded)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        width = len(bits) * 8 // SKETCH_ROWS
        for batch in batches:
            flags = []
            for a, b in (("a", "b"), ("before_a", "before_b")):
                cells = _cells(batch.column(a).to_numpy(), batch.column(b).to_numpy(), width)
                flags.append(np.logical_or.reduce([bits[c >> 3] >> (7 - (c & 7)) & 1 == 0 for c in cells]))
            own, before = flags
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own | before), pa.array(before)], [*batch.schema.names, "alone", "before_alone"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(estimate, f"{columns}, alone boolean, before_alone boolean")


def digest_of_ids(members: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ``conv_id`` of each beginning ``a``, ``b``, as ``ends_sha256``.

    Ids are first joined in ranges of ``IDS_PER_PART``. The hash reads one part after the
    other, so a beginning with very many ids needs no more memory than any other.
    """
    import hashlib

    part = members.groupBy("a", "b", F.floor(F.col("conv_id") / IDS_PER_PART).alias("part"))
    parts = part.agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) != key:
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield result(done)
        if key is not None:
            yield result([(*key, state.hexdigest())])

    def result(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return parts.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids").mapInArrow(read, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in ``turns``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may list ids that have no turns. Turns are ordered by ``turn``, null
    first; those with an equal ``turn`` come in a fixed order that depends on their role and
    text, and repeated rows are repeated turns. Null role or text counts as empty. Rows
    without ``conv_id`` are ignored. Without conversations there are no rows.

    * ``conv_id``: smallest conversation that starts with the node's turns; ``depth``: their number
    * ``parent_conv_id``: the same for the node with one turn less; null for the root
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations, next nodes and childless nodes below, itself included
    * ``saved_tokens``: characters that need no second pass when each node of the subtree is read once
    * ``ends_sha256``: digest of the sorted ids of the conversations that end here
    """
    turns = turns.withColumn("conv_id", F.col("conv_id").cast("long"))
    rows = store(beginnings(turns, turns if conversations is None else conversations), "beginnings")
    rows = store(screen(rows, crowded_cells(rows, rows.count())), "screened")
    alone, shared = rows.where("alone"), rows.where("not alone")
    key = ["a", "b"]

    # What may be shared is grouped exactly.
    nodes = shared.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.bool_and("last").alias("leaf"),
        *(F.first(c).alias(c) for c in ("depth", "before_a", "before_b", "chars", "total")),
    )
    nodes = store(nodes, "nodes")

    # A conversation's turns are a saving as far as a smaller conversation starts with them too.
    # It leaves that common path at the first node of which it is the smallest member.
    heads = alone.where("not before_alone")
    leaving = [
        heads.select("conv_id", (F.col("total") - F.col("chars")).alias("common"), F.lit(1).alias("leaf")),
        nodes.select("conv_id", (F.col("total") - F.col("chars")).alias("common"), F.col("leaf").cast("int")),
        shared.where("last").select("conv_id", F.col("total").alias("common"), F.lit(0).alias("leaf")),
    ]
    paths = leaving[0].union(leaving[1]).union(leaving[2]).groupBy("conv_id").agg(F.min("common").alias("common"), F.max("leaf").alias("leaf"))
    below = shared.select(*key, "conv_id").join(paths, "conv_id").groupBy(*key)
    below = below.agg(F.sum("common").alias("common"), F.sum("leaf").alias("n_leaves"))
    smallest = nodes.select(*key, "conv_id").join(paths.select("conv_id", F.col("common").alias("own")), "conv_id").drop("conv_id")

    # Parents: tails hang on shared nodes, and shared nodes on each other.
    before = [F.col("before_a").alias("a"), F.col("before_b").alias("b")]
    children = heads.where("depth > 0").select(*before).union(nodes.where("depth > 0").select(*before)).groupBy(*key).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("before_a"), F.col("b").alias("before_b"), F.col("conv_id").alias("parent_conv_id"))
    ends = digest_of_ids(shared.where("last").select(*key, "conv_id"))

    grouped = nodes.drop("leaf").join(below, key).join(smallest, key).join(children, key, "left").join(ends, key, "left")
    saved = F.col("common") - F.col("own") - (F.col("n_convs") - 1) * (F.col("total") - F.col("chars"))
    names = ["conv_id", "depth", "before_a", "before_b", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nothing = F.sha2(F.lit(""), 256)
    grouped = grouped.withColumns(
        {"n_children": F.coalesce("n_children", F.lit(0)), "saved_tokens": saved, "ends_sha256": F.coalesce("ends_sha256", nothing)}
    ).select(names)
    single = {
        "n_convs": F.lit(1),
        "n_children": (~F.col("last")).cast("int"),
        "n_leaves": F.lit(1),
        "saved_tokens": F.lit(0),
        "ends_sha256": F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing),
    }
    hanging = heads.withColumns(single).select(names).union(grouped).join(parents, ["before_a", "before_b"], "left")
    tails = alone.where("before_alone").withColumns(single).withColumn("parent_conv_id", F.col("conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *names[4:]]
    found = hanging.select(columns).union(tails.select(columns))
    return found.select(*(F.col(c).cast("long") for c in columns[:-1]), "ends_sha256").withColumn(
        # A node without a shared parent continues a tail of its own conversation.
        "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    )
