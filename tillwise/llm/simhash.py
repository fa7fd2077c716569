"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint has a bit for each of 64 hash bits, set if more than half of the
text's word shingles have it set. Fingerprints that differ in at most
``DISTANCE`` bits are linked; connected documents form a group.

The search for links partitions distinct fingerprints by their Hamming distance
from vantage points: those within a radius go inside, the others outside. Two
fingerprints within ``DISTANCE`` bits have distances to any vantage point that
differ by no more than that (triangle inequality), so only fingerprints near
the radius are also sent, as visitors, to the other side. The upper levels of
the tree deal the fingerprints out to shards; each shard splits its part
further in the same way and compares the small leaves exactly. Shards return a
spanning forest of their links, never all pairs of a group.

Null and empty texts have fingerprint zero and are linked like any other.
Documents without an id take part but cannot name a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.materialize import materialize
from tillwise.llm.components import components
from tillwise.llm.text import record_batch, slices, text_bytes, unused

SHINGLE = 3
DISTANCE = 3
#: Fingerprints of a shard, without visitors, that one task splits further.
SHARD_ROWS = 1 << 15
#: Fingerprints that the driver sees to place the vantage points of one shard.
SAMPLE_PER_SHARD = 64
_LEAF = 192
_PAIRS = 1 << 22
_HASHES = 1 << 15


def fingerprints(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """Unsigned 64-bit fingerprints; A-Z count as a-z.

    Shingles are hashed and counted ``_HASHES`` at a time, however long a text is."""
    ones, counts = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    hashes: list[int] = []
    owners: list[int] = []
    firsts: list[int] = []
    hashed = xxhash.xxh64_intdigest

    def tally() -> None:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones[owners] += np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
        for held in (hashes, owners, firsts):
            held.clear()

    for i, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts, ends = np.r_[0, ends[:-shingle]], ends[min(shingle, len(words)) - 1 :] - 1
        counts[i] = len(starts)
        for part in range(0, len(starts), _HASHES):
            span = slice(part, part + _HASHES)
            owners.append(i)
            firsts.append(len(hashes))
            hashes += [hashed(joined[s:e], 42) for s, e in zip(starts[span].tolist(), ends[span].tolist(), strict=True)]
            if len(hashes) >= _HASHES:
                tally()
    if hashes:
        tally()
    return np.packbits(2 * ones > counts[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprint_documents(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Columns ``doc_id`` and ``fingerprint`` (the 64 bits as a signed integer)."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = fingerprints(batch.column("text").to_pylist(), shingle)
            yield record_batch(schema, batch.column("doc_id"), found.view(np.int64))

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _apart(points: np.ndarray, others) -> np.ndarray:
    return np.bitwise_count(points ^ others).astype(np.int16)


def _sides(apart: np.ndarray, radius, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Who goes inside, who goes outside, and who is at home there.

    Points at home inside visit the outside if a partner may be there; visitors
    go wherever a partner may be at home."""
    inside = np.where(home, apart <= radius, apart <= radius + distance)
    outside = apart > radius - distance
    return inside, outside, home & (apart > radius)


def vantage_tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a balanced tree, in heap order."""
    points, radii = np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, 31, np.int16)
    parts = {0: sample}
    for node in range(len(points)):
        part = parts.pop(node, sample[:0])
        if len(part):
            points[node] = part[0]
            apart = _apart(part, part[0])
            radii[node] = np.median(apart)
            parts[2 * node + 1], parts[2 * node + 2] = part[apart <= radii[node]], part[apart > radii[node]]
    return points, radii


def route(values: np.ndarray, tree: tuple[np.ndarray, np.ndarray], distance: int) -> tuple[np.ndarray, ...]:
    """Shard, index into ``values`` and whether it is at home, for each place a value goes to."""
    points, radii = tree
    node, index, home = np.zeros(len(values), np.int64), np.arange(len(values)), np.ones(len(values), bool)
    for _ in range(int(np.log2(len(points) + 1))):
        inside, outside, home_out = _sides(_apart(values[index], points[node]), radii[node], home, distance)
        node = np.r_[2 * node[inside] + 1, 2 * node[outside] + 2]
        home = np.r_[home[inside], home_out[outside]]
        index = np.r_[index[inside], index[outside]]
    return node - len(points), index, home


class Forest:
    """Joins of indices, kept as one link per index."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            differ = a != b
            a, b = a[differ], b[differ]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def link(values: np.ndarray, home: np.ndarray, distance: int) -> np.ndarray:
    """For each value the index of a value linked with it, directly or not, or itself.

    Covers every pair within ``distance`` bits of which one is at home at least."""
    forest = Forest(len(values))
    left = [(np.flatnonzero(home), np.flatnonzero(~home))]
    while left:
        own, guests = left.pop()
        if not len(own) or len(own) + len(guests) < 2:
            continue
        if len(own) > _LEAF:
            apart = _apart(values[own], values[own[len(own) // 2]])
            radius = int(np.median(apart))
            radius -= radius == apart.max()
            if radius >= apart.min():
                every = np.r_[own, guests]
                at_home = np.arange(len(every)) < len(own)
                apart = np.r_[apart, _apart(values[guests], values[own[len(own) // 2]])]
                inside, outside, home_out = _sides(apart, radius, at_home, distance)
                left.append((every[inside & at_home], every[inside & ~at_home]))
                left.append((every[outside & home_out], every[outside & ~home_out]))
                continue
        every = np.r_[own, guests]
        for start in range(0, len(own), max(1, _PAIRS // len(every))):
            some = own[start : start + max(1, _PAIRS // len(every))]
            a, b = np.nonzero(np.bitwise_count(values[some][:, None] ^ values[every][None, start:]) <= distance)
            forest.join(some[a], every[start:][b])
    return forest.root


def fingerprint_links(values: DataFrame, distance: int = DISTANCE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values
    within ``distance`` bits of each other."""
    n = values.count()
    depth = max(0, int(np.ceil(np.log2(max(1, n) / shard_rows))))
    wanted = SAMPLE_PER_SHARD << depth
    taken = values.orderBy(F.xxhash64("fingerprint")).limit(wanted).collect() if depth else []
    tree = vantage_tree(np.array([r[0] for r in taken], np.int64).view(np.uint64), depth)
    placed = pa.schema([("shard", pa.int64()), ("fingerprint", pa.int64()), ("home", pa.bool_())])
    linked = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            shard, index, home = route(own, tree, distance)
            yield record_batch(placed, shard, own[index].view(np.int64), home)

    def compare(table: pa.Table) -> pa.Table:
        own = table["fingerprint"].to_numpy()
        root = link(own.view(np.uint64), table["home"].to_numpy(), distance)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table([own[moved], own[root[moved]]], schema=linked)

    dealt = values.select("fingerprint").mapInArrow(place, "shard bigint, fingerprint bigint, home boolean")
    return dealt.groupBy("shard").applyInArrow(compare, "a bigint, b bigint")


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``near_duplicates`` with ``root``, one fingerprint of each group."""
    found = materialize(fingerprint_documents(docs, shingle))
    smallest = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(fingerprint_links(smallest.select("fingerprint"), distance))
    members = smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(groups, "root").select("fingerprint", "component_id", "root")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest id of its group (null if no document of the group has an id)."""
    return _grouped(docs, shingle, distance).drop("root")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Keep one document of each group, that with the smallest id.

    Rows that share an id are told apart by their fingerprints, so that each follows
    its own group. Documents without an id stay, as nothing can refer to them."""
    groups = _grouped(docs, shingle, distance)
    extra = groups.filter("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().filter("doc_id is not null and count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs.join(extra, "doc_id", "left_anti")
    repeated = materialize(repeated)
    single = docs.join(repeated, "doc_id", "left_anti").join(extra, "doc_id", "left_anti")
    place = unused(docs, "place")
    several = materialize(docs.join(repeated, "doc_id", "left_semi").withColumn(place, F.monotonically_increasing_id()))
    prints = fingerprint_documents(several.select(F.col(place).alias("doc_id"), "text"), shingle)
    rows = several.select("doc_id", F.col(place).alias("place"), F.xxhash64("text").alias("hash"))
    rows = rows.join(prints.withColumnRenamed("doc_id", "place"), "place")
    first = groups.filter("doc_id = component_id").select("doc_id", "fingerprint", "root").distinct()
    chosen = rows.join(first, ["doc_id", "fingerprint"]).groupBy("root").agg(F.min(F.struct("fingerprint", "hash", "place")).alias("row"))
    kept = several.join(chosen.select(F.col("row.place").alias(place)), place, "left_semi")
    return single.unionByName(kept.drop(place))
