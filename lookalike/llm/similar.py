"""Groups of near-duplicate texts by an exact Jaccard join over word shingles.

Texts with the same set of shingles are one class from the start. Between classes, the
PartEnum scheme finds every pair that can reach the threshold: sets are put into bands
of nearly equal size, where two similar sets differ in at most k shingles. The domain of
all shingles is divided into about k / 2 parts of three cells each. At most one shingle
differs in at least one part, so two of its three cells are equal, and each choice of two
cells is a signature. Sets that share a signature are candidates.

Candidates are not expanded into pairs. The sets of a signature are tied to the smallest
of them, its hub, so any two candidates are tied to a common hub. Around each hub, sketches
rule out most sets that only share a passage: a sketch holds for every hash bucket whether
the number of shingles in it is odd, and two sketches never differ in more places than the
sets do. What stays connected is a cluster. Each cluster is compared exactly, a large one in
blocks, and only links that connect groups not yet connected are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookalike.llm import texts as tx
from lookalike.llm.tables import read_table, store
from lookalike.operators.components import connected_components

SHINGLE_WORDS = 3
SIMILARITY = 90  # per cent
BLOCK_SHINGLES = 3_000_000
BLOCK_SKETCHES = 20_000
MIN_SKETCH_BITS = 256
BROADCAST_ROWS = 1_000_000
REMEMBERED_SETS = 2_000_000
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = values + _MIX[0]
    values = (values ^ (values >> np.uint64(30))) * _MIX[1]
    values = (values ^ (values >> np.uint64(27))) * _MIX[2]
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: tx.Texts, size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; fewer words than ``size`` make one shingle."""
    words = tx.words(tx.lower(texts))
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words.distinct.to_pylist()], dtype=np.uint64)[words.codes]
    joined = np.zeros(max(len(hashes) - size + 1, 0), dtype=np.uint64)
    for i in range(size):
        joined = _mix(joined ^ hashes[i : len(hashes) - size + 1 + i])
    found = []
    for low, high in zip(words.bounds, words.bounds[1:], strict=False):
        if high - low >= size:
            found.append(np.unique(joined[low : high - size + 1]))
        elif high > low:
            found.append(np.array([xxhash.xxh3_64_intdigest(hashes[low:high].tobytes(), seed=1)], dtype=np.uint64))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found


def set_name(elements: np.ndarray) -> int | None:
    """A 64-bit name for a set; None for the empty one."""
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63) if len(elements) else None


def size_bands(largest: int, similarity: int) -> np.ndarray:
    """First sizes of the bands; sets that can be similar lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // similarity + 1)
    return np.array([*edges, edges[-1] * 100 // similarity + 1], dtype=np.int64)


def signatures(elements: np.ndarray, similarity: int) -> np.ndarray:
    """PartEnum signatures of one set, for its own size band and the next larger one."""
    if not len(elements):
        return np.zeros(0, dtype=np.uint64)
    edges = size_bands(len(elements), similarity)
    band = int(np.searchsorted(edges, len(elements), side="right")) - 1
    found = []
    for name in (band, band + 1):
        top = int(edges[band + 1]) - 1 if name == band else int(edges[band + 1]) * 100 // similarity
        # Sets of up to ``top`` elements that reach the threshold differ in at most this many.
        differ = 2 * top * (100 - similarity) // (100 + similarity)
        if not differ:
            continue  # only equal sets are similar
        parts = differ // 2 + 1
        cell = _mix(elements ^ np.uint64(name + 1)) % np.uint64(3 * parts)
        sums = np.zeros(3 * parts, dtype=np.uint64)
        np.add.at(sums, cell.astype(np.int64), _mix(elements))
        sums = sums.reshape(-1, 3)
        place = np.arange(parts, dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(name)
        for left, right in ((0, 1), (0, 2), (1, 2)):
            found.append(_mix(_mix(_mix(sums[:, left]) + sums[:, right]) ^ (place * np.uint64(3) + np.uint64(left + right))))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def sketch(elements: np.ndarray) -> bytes:
    """One bit for each hash bucket: whether an odd number of elements falls into it."""
    bits = max(MIN_SKETCH_BITS, 1 << max(len(elements) - 1, 0).bit_length())
    odd = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _fold(packed: bytes, width: int) -> np.ndarray:
    """A sketch over fewer buckets, made from a larger one."""
    return np.bitwise_xor.reduce(np.frombuffer(packed, dtype=np.uint64).reshape(-1, width // 8), axis=0)


def close_pairs(sizes: np.ndarray, sketches: list[bytes], similarity: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets which can be similar by their sizes and sketches.

    Similar sets of sizes a and b differ in at most (a + b) (100 - s) / (100 + s) elements.
    """
    width = min(map(len, sketches))
    folded = np.stack([_fold(packed, width) for packed in sketches])
    left, reached, found = np.arange(len(sizes)), [], []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
        at = reached.pop()
        apart = np.bitwise_count(folded[left] ^ folded[at]).sum(axis=1, dtype=np.int64)
        close = (100 + similarity) * apart <= (100 - similarity) * (sizes[left] + sizes[at])
        new = left[close].tolist()
        found += [(at, other) for other in new]
        reached += new
        left = left[~close]
    return found


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, from batches in which equal values follow each other."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if kept and kept[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        for low, high in zip(cuts, cuts[1:], strict=False):
            kept.append(batch.slice(low, high - low))
            if high < len(keys):
                yield pa.Table.from_batches(kept)
                kept = []
    if kept:
        yield pa.Table.from_batches(kept)


def _meetings(block: str, blocks: str) -> Column:
    """Every block meets every other one, and itself, once; ``low`` and ``high`` name the meeting."""
    others = F.sequence(F.lit(0), F.col(blocks) - 1)
    return F.transform(others, lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))


def close_ties(ties: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """Keep of the candidates around each hub the connections that sketches allow.

    ``ties`` has a hub ``a`` and a set ``b``, ``classes`` has ``set_id``, ``size`` and
    ``sketch``. Returns ``a`` and ``b``, so that any two similar sets with a common hub
    stay connected. A hub with many sets is dealt with in blocks.
    """
    ties = store(ties.distinct(), "candidate-ties")
    members = ties.select(F.col("a").alias("hub"), F.col("b").alias("set_id")).union(ties.select("a", "a").distinct())
    counts = ties.groupBy("a").agg(F.ceil((F.count("*") + 1) / BLOCK_SKETCHES).cast("int").alias("blocks"))
    members = members.join(counts.withColumnRenamed("a", "hub"), "hub").join(classes.select("set_id", "size", "sketch"), "set_id")
    members = members.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    dealt = members.select("hub", "set_id", "size", "sketch", F.inline(_meetings("block", "blocks")))
    dealt = dealt.select(F.xxhash64("hub", "low", "high").alias("meeting"), "set_id", "size", "sketch")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, "meeting"):
            names = group.column("set_id").to_numpy()
            pairs = close_pairs(group.column("size").to_numpy(), group.column("sketch").to_pylist(), similarity)
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_pydict({"a": names[a], "b": names[b]})

    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long")


def _find(parent: list[int], node: int) -> int:
    while parent[node] != node:
        parent[node] = parent[parent[node]]
        node = parent[node]
    return node


def linking_pairs(sets: list[np.ndarray], first_side: int, similarity: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    With ``first_side`` below the number of sets, only sets on different sides of that
    place are compared.
    """
    size = np.array([len(elements) for elements in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(np.concatenate(sets), kind="stable")
    elements, owner = np.concatenate(sets)[order], owner[order]
    parent, found = list(range(len(sets))), []
    for i in range(len(sets) if first_side == len(sets) else first_side):
        low, high = np.searchsorted(elements, sets[i], side="left"), np.searchsorted(elements, sets[i], side="right")
        count = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        similar = 100 * common >= similarity * (size + size[i] - common)
        similar[: i + 1 if first_side == len(sets) else first_side] = False
        for j in np.flatnonzero(similar):
            a, b = _find(parent, i), _find(parent, int(j))
            if a != b:
                parent[a] = b
                found.append((i, int(j)))
    return found


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) by links between similar texts.

    Two texts are linked if their sets of distinct ``words``-word shingles have a Jaccard
    similarity of at least ``similarity`` per cent. Words are separated by ASCII white
    space, A-Z count as a-z; a shorter text is one shingle. Returns for each input row
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    lead to. A text that is null or has no word is linked with nothing.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in tx.slices(batch):
                sets = shingle_sets(texts, words)
                columns = [
                    rows.column("doc_id"),
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array(list(map(set_name, sets)), pa.int64()),
                    pa.array(list(map(sketch, sets)), pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "sketch"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            for _, texts in tx.slices(batch):
                gathered: list[tuple[int, np.ndarray]] = []
                for elements in shingle_sets(texts, words):
                    name = set_name(elements)
                    if name not in seen:
                        seen.add(name)
                        found = signatures(elements, similarity).view(np.int64)
                        if len(found):
                            gathered.append((name, found))
                if gathered:
                    names = np.repeat([name for name, _ in gathered], [len(found) for _, found in gathered])
                    yield pa.RecordBatch.from_pydict({"set_id": names, "signature": np.concatenate([found for _, found in gathered])})
                seen = {None} if len(seen) > REMEMBERED_SETS else seen

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = store(docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, sketch binary"), "shingle-sets")
    # Signatures outweigh the texts, so they are only shuffled, never stored.
    signed = docs.select("text").mapInArrow(sign, "set_id long, signature long")
    least = F.min("set_id").over(Window.partitionBy("signature"))
    ties = signed.select("set_id", least.alias("a")).where("a != set_id").select("a", F.col("set_id").alias("b"))
    # One text stands for all with its set.
    classes = described.where("set_id is not null").groupBy("set_id")
    classes = classes.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    clusters = connected_components(close_ties(ties, classes, similarity))

    # The text of each candidate class, with its cluster and a block within it.
    chosen = classes.join(clusters.withColumnRenamed("node", "set_id"), "set_id")
    room = Window.partitionBy("component")
    blocks = F.ceil(F.sum("size").over(room) / BLOCK_SHINGLES).cast("int")
    chosen = chosen.withColumn("blocks", blocks).withColumn("block", F.pmod("set_id", "blocks").cast("int"))
    chosen = store(chosen.select("set_id", "doc_id", "component", "blocks", "block"), "candidate-sets")
    small = chosen.count() <= BROADCAST_ROWS
    wanted = docs.join(F.broadcast(chosen) if small else chosen, "doc_id")
    wanted = wanted.select("set_id", "component", "block", F.inline(_meetings("block", "blocks")), "text")

    def compare(meeting: pa.Table) -> pa.Table:
        low, high = meeting.column("low")[0].as_py(), meeting.column("high")[0].as_py()
        members: dict[int, tuple[int, np.ndarray]] = {}
        elements = shingle_sets(tx.from_column(meeting.column("text")), words)
        for name, block, own in zip(meeting.column("set_id").to_pylist(), meeting.column("block").to_pylist(), elements, strict=True):
            if set_name(own) == name:  # else another text with the same doc_id
                members[name] = (block, own)
        names = sorted(members, key=lambda name: (members[name][0], name))
        first = len(names) if low == high else sum(members[name][0] == low for name in names)
        pairs = linking_pairs([members[name][1] for name in names], first, similarity) if low == high or 0 < first < len(names) else []
        return pa.table(
            {"a": pa.array([names[i] for i, _ in pairs], pa.int64()), "b": pa.array([names[j] for _, j in pairs], pa.int64())}
        )

    links = wanted.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    joined = classes.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = joined.join(lowest, "component").select("set_id", "component_id")
    return described.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, similarity of 90 % and more."""
    return similar_groups(read_table(spark, data_dir, "documents"))
