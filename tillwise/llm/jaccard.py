"""Groups of documents with similar word shingles, by an exact Jaccard join.

A document is the set of its distinct word shingles, A-Z counting as a-z. Two
documents link if their shingles' intersection is at least ``percent`` of their
union; connected documents form a group. Shingles and whole sets are compared by
64-bit hashes.

The join indexes prefixes of the sets in one global order. A shingle that few
sets have is an index key by itself. Shingles that many sets share, such as those
of a text with thousands of near copies, come last in the order; from these the
prefix is extended, and each combination of two that follow one another is a key.
If a set with ``n`` shingles, of which ``m`` may be missing from a partner, has
``c`` rare ones in its prefix, then ``m + 1`` rare shingles, or ``2m + 2 - 2c``
common ones beside fewer, leave at least one key that every partner has too:
a missing shingle breaks one single key or two combinations, an added one breaks
one combination.

Before that, sets without a partner are dropped, as most are: if more of a set's
lowest hashes than may be missing occur in no other set, nothing links to it.
This count moves only a fifth of the hashes.

Sets that share a key are candidates if the shingles not yet ruled out suffice.
First each set meets the most typical one under its keys. The links verified there
join large groups, and afterwards only sets of different groups meet, so copies of
one text never form all their pairs. Equal sets count as one throughout.

Texts with fewer words than a shingle are one shingle as a whole. Null texts and
texts without words have no shingles and link with nothing; neither do documents
without an id. Rows with one id are separate documents of the same name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.materialize import materialize
from tillwise.llm.components import components
from tillwise.llm.text import record_batch, slices, text_bytes, window_hashes

WORDS, PERCENT = 5, 80
#: Shingles that so many sets of one batch share count as common, the most frequent first.
COMMON, MOST_COMMON = 4, 1 << 20
#: So many document ids at most are sent to all executors; beyond, texts are joined by id.
BROADCAST_IDS = 1 << 20
#: Candidates that a task compares at a time.
_PAIRS = 1 << 21


def shingles(text: bytes, words: int) -> np.ndarray:
    """Distinct shingles of a text as ascending hashes."""
    found = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    return np.unique(window_hashes(hashes, min(words, len(found))).view(np.int64)) if len(found) else np.empty(0, np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.LargeListArray.from_arrays(ends, np.concatenate(rows)).cast(pa.list_(pa.int64()))


def _sets(docs: DataFrame, words: int, share: int) -> DataFrame:
    """Columns ``doc_id``, ``size``, ``key`` (a hash of the whole set, null if empty) and
    ``hashes``: the lowest ``share`` percent of them, and two more."""
    schema = pa.schema([*((c, pa.int64()) for c in ("doc_id", "size", "key")), ("hashes", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [shingles(text, words) for text in batch.column("text").to_pylist()]
            keys = [xxhash.xxh3_64_intdigest(x.tobytes()) - (1 << 63) if len(x) else None for x in found]
            lowest = _lists([x[: len(x) * share // 100 + 2] for x in found])
            yield record_batch(schema, batch.column("doc_id"), list(map(len, found)), keys, lowest)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, size bigint, key bigint, hashes array<bigint>")


def _with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """Columns ``key`` and ``doc_id`` of sets that may have a partner."""
    hashes = sets.select("key", F.explode("hashes").alias("hash"))
    owners = hashes.groupBy("hash").agg(F.min("key").alias("key"), F.max("key").alias("last"))
    alone = owners.filter("key = last").groupBy("key").agg(F.count("*").alias("alone"))
    distinct = sets.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"))
    possible = F.coalesce("alone", F.lit(0)) * 100 <= F.col("size") * (100 - percent)
    return distinct.join(alone, "key", "left").filter(possible).select("key", "doc_id")


def _common(sets: DataFrame) -> np.ndarray:
    """Hashes that many sets share, ascending."""
    schema = pa.schema([("hash", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, n = np.unique(batch.column("hashes").flatten().to_numpy(), return_counts=True)
            yield record_batch(schema, hashes[n >= COMMON], n[n >= COMMON])

    counts = sets.select("hashes").mapInArrow(run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n"), "hash").limit(MOST_COMMON).select("hash").toArrow()
    return np.sort(found["hash"].to_numpy())


def index_keys(hashes: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of a set, and for each how many of the set's hashes a partner can
    share that has no earlier key in common with it."""
    often = np.zeros(len(hashes), bool)
    if len(common):
        often = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
    rare, size, missing = hashes[~often], len(hashes), len(hashes) * (100 - percent)
    if len(rare) > missing // 100:
        rare = rare[: missing // 100 + 1]
        return rare, size - np.arange(len(rare))
    last = hashes[often][: max(0, 2 * missing // 100 + 2 - 2 * len(rare))]
    pairs = window_hashes(last.view(np.uint64), 2).view(np.int64)
    return np.r_[rare, pairs], np.r_[size - np.arange(len(rare)), np.full(len(pairs), size - len(rare))]


_INDEX = "index_key bigint, key bigint, size bigint, left bigint"


def _index(sets: DataFrame, percent: int) -> DataFrame:
    common = sets.sparkSession.sparkContext.broadcast(_common(sets))
    schema = pa.schema([(c, pa.int64()) for c in ("index_key", "key", "size", "left")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, hashes in zip(batch.column("key").to_pylist(), batch.column("hashes"), strict=True):
                hashes = hashes.values.to_numpy()
                keys, left = index_keys(hashes, common.value, percent)
                parts.append(np.array([keys, np.full(len(keys), key), np.full(len(keys), len(hashes)), left]))
            yield record_batch(schema, *np.concatenate(parts, axis=1))

    return sets.select("key", "hashes").mapInArrow(run, _INDEX)


def _whole_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, cut so that rows with one index key stay together."""
    held = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        held = columns if held is None else [np.r_[a, b] for a, b in zip(held, columns, strict=True)]
        cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if cut:
            yield [c[:cut] for c in held]
            held = [c[cut:] for c in held]
    if held is not None and len(held[0]):
        yield held


def typical_pairs(index_key, key, size, left, group, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each set with the one under the same index key that has most left to share."""
    order = np.lexsort((key, size - left, index_key))
    first = np.r_[True, np.diff(index_key[order]) != 0]
    leader = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    yield order, leader


def group_pairs(index_key, key, size, left, group, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sets of different groups under the same index key that may have enough in common.

    ``size`` ascends for each index key, so possible partners are a range. Sets in the
    group of the most typical one don't look for partners; the others find them."""
    number = np.cumsum(np.r_[0, np.diff(index_key) != 0]).astype(np.int64) << 32
    order = np.lexsort((key, size - left, index_key))
    first = order[np.r_[True, np.diff(index_key[order]) != 0]]
    seeking = np.flatnonzero(group != group[first][number >> 32])
    own, reach = size[seeking], (100 + percent) * left[seeking] // percent - size[seeking]
    start = np.searchsorted(number + size, number[seeking] + -(-own * percent // 100))
    end = np.searchsorted(number + size, number[seeking] + np.minimum(reach, own * 100 // percent), side="right")
    counts = np.maximum(end - start, 0)
    part = np.cumsum(counts) // _PAIRS
    for some in np.split(np.arange(len(seeking)), np.flatnonzero(np.diff(part)) + 1):
        n = counts[some]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(seeking[some], n), np.repeat(start[some], n) + place


def _candidates(index: DataFrame, pairs, percent: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of set keys; ``index`` has a column ``group``."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _whole_keys(batches):
            _, key, size, left, group = columns
            for one, other in pairs(*columns, percent):
                enough = (100 + percent) * np.minimum(left[one], left[other]) >= percent * (size[one] + size[other])
                one, other = (x[enough & (group[one] != group[other])] for x in (one, other))
                yield record_batch(schema, np.minimum(key[one], key[other]), np.maximum(key[one], key[other]))

    met = index.repartition("index_key").sortWithinPartitions("index_key", "size")
    return met.select("index_key", "key", "size", "left", "group").mapInArrow(run, "a bigint, b bigint").distinct()


def parities(hashes: np.ndarray) -> bytes:
    """For each remainder of the hashes by a power of two, twice their number or more,
    whether an odd number of hashes has it. Two sets have at least as many hashes that
    only one of them holds as these bits differ."""
    bits = max(8, 1 << (2 * len(hashes) - 1).bit_length())
    return np.packbits(np.bincount(hashes & (bits - 1), minlength=bits) & 1).tobytes()


def parity_distance(one: bytes, other: bytes) -> int:
    """How many parities differ, after folding the longer ones to the shorter."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def _parity_table(sets: DataFrame) -> DataFrame:
    schema = pa.schema([("key", pa.int64()), ("size", pa.int64()), ("bits", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [x.values.to_numpy() for x in batch.column("hashes")]
            yield record_batch(schema, batch.column("key"), list(map(len, lists)), list(map(parities, lists)))

    return sets.select("key", "hashes").mapInArrow(run, "key bigint, size bigint, bits binary")


def _linked(pairs: DataFrame, sets: DataFrame, parity: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar enough. Most others show it by their parities, a small
    fraction of the sets, so few whole sets are moved."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, one, other, size = (c.to_pylist() for c in batch.columns)
            near = [(100 + percent) * parity_distance(x, y) <= (100 - percent) * n for x, y, n in zip(one, other, size, strict=True)]
            yield record_batch(schema, *(list(compress(x, near)) for x in (a, b)))

    one, other = (parity.select(F.col("key").alias(c), F.col("bits").alias(f"{c}_bits"), F.col("size").alias(f"{c}_size")) for c in "ab")
    met = materialize(pairs).join(one, "a").join(other, "b")
    met = met.select("a", "b", "a_bits", "b_bits", (F.col("a_size") + F.col("b_size")).alias("size"))
    near = materialize(met.mapInArrow(run, "a bigint, b bigint"))
    one, other = (
        sets.select(F.col("key").alias(c), F.col("hashes").alias(f"{c}_hashes")).join(near.select(c).distinct(), c, "left_semi")
        for c in "ab"
    )
    shared = F.size(F.array_intersect("a_hashes", "b_hashes"))
    enough = (100 + percent) * shared >= percent * (F.size("a_hashes") + F.size("b_hashes"))
    return near.join(one, "a").join(other, "b").filter(enough).select("a", "b")


def set_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets, given by ``key`` and ascending ``hashes``."""
    index, parity = materialize(_index(sets, percent)), materialize(_parity_table(sets))
    first = _linked(_candidates(index.withColumn("group", F.col("key")), typical_pairs, percent), sets, parity, percent)
    first = materialize(first)
    groups = components(first).withColumnsRenamed({"node": "key", "root": "group"})
    grouped = index.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    return first.union(_linked(_candidates(grouped, group_pairs, percent), sets, parity, percent))


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id of its group (null without an id). ``percent`` is 75 or more: below, small sets
    would have too few shingles for the index."""
    every = materialize(_sets(docs, words, 100 - percent + 5))
    filled = every.filter("key is not null and doc_id is not null")
    chosen = materialize(_with_partners(filled, percent))
    wanted = chosen.select("doc_id").distinct()
    wanted = F.broadcast(wanted) if chosen.count() <= BROADCAST_IDS else wanted
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    sets = materialize(_sets(texts, words, 100).filter("key is not null").select("key", "hashes"))
    roots = components(set_links(sets, percent)).withColumnRenamed("node", "key")
    first = filled.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    # Only sets with a link, or with copies, belong to another document's group.
    named = first.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "root").select("key", "component_id")
    kept = filled.join(named, "key").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    rest = every.filter("key is null or doc_id is null")
    return kept.union(rest.select("doc_id", "size", "doc_id"))
