"""Hard negatives: rows of another label that score close below an anchor's positives.

Scores are exact inner products of vectors quantised to whole numbers,
``floor(256 * x)``, computed in a residue number system. Every component is
reduced modulo several small primes; the residues are multiplied as float32
matrices, whose sums stay small enough to be exact; and mixed-radix digits of
the remainders give back the signed score (Chinese remaindering). How many primes
are needed follows from the largest components, so no score can overflow on the
way. Scores beyond 64 bits come out as the nearest 64-bit number.

Anchors and rows meet in blocks, twice: first each block returns an anchor's
best rows of the same label, the positives; then, with their scores known, its
best rows of other labels within the window below each positive. A block returns
a few rows for each anchor, and windows choose among those.

Rows take no part if their id, label, vector or a component is null, or a
component is not finite as a 32-bit float. Shorter vectors count as padded with zeros. A row given
several times counts once. Rows with the anchor's id are not its candidates, and
different anchors with one id are mined one by one. Equal scores go to the
smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.materialize import materialize

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these shares (percent) of its positive's score.
LOWEST, HIGHEST = 50, 95
#: Rows, and anchors, that meet in one task, and anchors multiplied at a time.
BLOCK, ANCHOR_BLOCK, STEP = 1 << 13, 1 << 15, 1 << 8
#: Odd primes below 256, from the largest.
PRIMES = [p for p in range(255, 2, -2) if all(p % d for d in range(3, 16, 2) if d < p)]
#: So many products of two residues sum up exactly in float32.
_EXACT = (1 << 24) // (PRIMES[0] // 2) ** 2
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def quantised(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of whole numbers in float64, padded with zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * lists.flatten().to_numpy().astype(np.float64))
    return out


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from minus to plus half the prime."""
    rest = np.fmod(x, prime)
    return rest - prime * np.rint(rest / prime)


class Residues:
    """Inner products of two blocks of vectors, a few rows at a time."""

    def __init__(self, one: np.ndarray, other: np.ndarray) -> None:
        width = max(one.shape[1], other.shape[1])
        one, other = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (one, other))
        reach = 2 * width * int(np.abs(one).max(initial=0)) * int(np.abs(other).max(initial=0)) + 1
        self.primes, self.product = [], 1
        while self.product <= reach:
            self.primes.append(PRIMES[len(self.primes)])
            self.product *= self.primes[-1]
        self.one, self.other = ([_balanced(x, p).astype(np.float32) for p in self.primes] for x in (one, other))
        self.shape = len(one), len(other)

    def scores(self, rows: slice) -> np.ndarray:
        """Scores of some rows of the first block with all of the second."""
        total, weight, digits = np.zeros((len(range(*rows.indices(self.shape[0]))), self.shape[1]), np.int64), 1, []
        if self.product > _MOST:
            total = total.astype(object)
        for prime, one, other in zip(self.primes, self.one, self.other, strict=True):
            rest = np.zeros(total.shape, np.float32)
            for start in range(0, one.shape[1], _EXACT):
                part = slice(start, start + _EXACT)
                rest = _balanced(rest + _balanced(one[rows, part] @ other[:, part].T, prime), prime)
            # What the digits so far leave over, divided by their weight, is the next digit.
            place = 1
            for known, smaller in zip(digits, self.primes, strict=False):
                rest = _balanced(rest - known * np.float32(place), prime)
                place = place * smaller % prime
            digits.append(_balanced(rest * np.float32(pow(place, -1, prime)), prime))
            total += digits[-1].astype(np.int64).astype(total.dtype) * weight
            weight *= prime
        return np.clip(total, _LEAST, _MOST).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores, the first of equals."""
    if scores.shape[1] > k:
        least = np.partition(np.where(allowed, scores, _LEAST), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, ~scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def window_below(positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of a negative, by the positive's score, without overflow."""
    whole, rest = positive // 100, positive % 100
    return whole * LOWEST - (-rest * LOWEST // 100), whole * HIGHEST + rest * HIGHEST // 100


_ANCHOR = [("anchor_id", pa.int64()), ("anchor", pa.int64())]
_FOUND = {
    "positives": pa.schema([*_ANCHOR, ("positive_id", pa.int64()), ("positive_score", pa.int64())]),
    "negatives": pa.schema([*_ANCHOR, ("place", pa.int64()), ("negative_id", pa.int64()), ("negative_score", pa.int64())]),
}


def _positives(anchors: pa.Table, ids: np.ndarray, scores: np.ndarray, same: np.ndarray) -> Iterator[tuple]:
    row, column = best(scores, same, POSITIVES)
    yield row, ids[column], scores[row, column]


def _negatives(anchors: pa.Table, ids: np.ndarray, scores: np.ndarray, same: np.ndarray) -> Iterator[tuple]:
    positives = anchors["positive_scores"].to_pylist()
    for place in range(max(map(len, positives))):
        known = np.array([len(p) > place for p in positives])
        lowest, highest = window_below(np.array([p[place] if len(p) > place else 0 for p in positives]))
        inside = (scores >= lowest[:, None]) & (scores <= highest[:, None])
        row, column = best(scores, inside & ~same & known[:, None], NEGATIVES)
        yield row, np.full(len(row), place), ids[column], scores[row, column]


def _miner(kind: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    schema, choose = _FOUND[kind], {"positives": _positives, "negatives": _negatives}[kind]

    def mine(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return schema.empty_table()
        rows = rows.sort_by([("id", "ascending"), ("hash", "ascending")])
        ids, hashes, labels = (rows[c].to_numpy() for c in ("id", "hash", "label"))
        new = np.r_[True, (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])]
        ids, labels = ids[new], labels[new]
        product, parts = Residues(quantised(anchors["vector"]), quantised(rows["vector"])[new]), []
        for start in range(0, anchors.num_rows, STEP):
            some = anchors.slice(start, STEP)
            scores, others = product.scores(slice(start, start + STEP)), some["id"].to_numpy()[:, None] != ids
            same = some["label"].to_numpy()[:, None] == labels
            # The anchor's own id is kept out of both: it is neither a positive nor a negative.
            for row, *found in choose(some, ids, scores, same & others if kind == "positives" else same | ~others):
                parts.append([some["id"].to_numpy()[row], some["hash"].to_numpy()[row], *found])
        return pa.table([np.concatenate(c) for c in zip(*parts, strict=True)], schema=schema)

    return mine


def _dealt(table: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
    """Each row in a block of its own side, once for each block of the other."""
    mine = F.pmod("hash", F.lit(own)).alias(names[0])
    return table.select("*", mine, F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(names[1]))


def hard_negatives(rows: DataFrame, is_anchor: str) -> DataFrame:
    """Columns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both
    scores, for the rows for which the SQL condition ``is_anchor`` holds. ``rows`` has
    columns ``id``, ``vector`` and ``label``."""
    finite = "forall(vector, x -> x is not null and abs(x) < 3.4028235e38D)"
    rows = rows.dropna(subset=["id", "label", "vector"]).filter(finite).select(
        F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector", F.xxhash64("id", "label", "vector").alias("hash")
    )
    anchors = rows.filter(is_anchor).dropDuplicates(["id", "hash"])
    blocks, anchor_blocks = (max(1, -(-t.count() // size)) for t, size in ((rows, BLOCK), (anchors, ANCHOR_BLOCK)))

    def mined(asking: DataFrame, kind: str, columns: str) -> DataFrame:
        left = _dealt(rows, blocks, anchor_blocks, ("block", "anchor_block")).groupBy("block", "anchor_block")
        right = _dealt(asking, anchor_blocks, blocks, ("anchor_block", "block")).groupBy("block", "anchor_block")
        return left.cogroup(right).applyInArrow(_miner(kind), f"anchor_id bigint, anchor bigint, {columns}")

    def ranked(found: DataFrame, keys: list[str], score: str, name: str, k: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "anchor", *keys).orderBy(F.desc(score), name)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    positives = mined(anchors, "positives", "positive_id bigint, positive_score bigint")
    positives = ranked(positives, [], "positive_score", "positive_id", POSITIVES)
    listed = positives.groupBy("anchor_id", "anchor").agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives")
    )
    listed = listed.withColumnsRenamed({"anchor_id": "id", "anchor": "hash"})
    known = materialize(anchors.join(listed, ["id", "hash"]))
    asking = known.withColumn("positive_scores", F.col("positives.positive_score")).drop("positives")
    negatives = mined(asking, "negatives", "place bigint, negative_id bigint, negative_score bigint")
    negatives = ranked(negatives, ["place"], "negative_score", "negative_id", NEGATIVES)
    positive = F.col("positives")[F.col("place").cast("int")]
    listed = known.select(F.col("id").alias("anchor_id"), F.col("hash").alias("anchor"), "positives")
    return negatives.join(listed, ["anchor_id", "anchor"]).select(
        "anchor_id",
        positive["positive_id"].alias("positive_id"),
        "rank",
        "negative_id",
        positive["positive_score"].alias("positive_score"),
        "negative_score",
    )
