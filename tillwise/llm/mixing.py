"""Mix sources to target weights by balanced sampling (the cube method).

Sources, in order of their names with null last, weigh 1, 2, 3, repeating. They
share all words in proportion to their weights, but no source gives more than
``MAX_REPEATS`` times what it has; the excess goes to the others by weight.

A document of a source with rate r (target by size) is taken floor(r) times,
and once more with probability r - floor(r). The extra copies are drawn so that
the number of words and of documents come out right: the vector of
probabilities moves along directions that change neither total until only a
few are undecided (flight). Large sources fly in blocks that hash their
documents, and what the blocks leave undecided flies again. The last few, of
all sizes, are settled by trying all their combinations (landing).

Null texts are empty and are never taken. Repeated rows are drawn separately.
Draws depend on the seed and the documents only, so reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.materialize import materialize
from tillwise.llm.text import unused, word_count

CYCLE = 3
MAX_REPEATS = 3
#: Documents of one source that fly together in one task.
BLOCK = 20_000
#: Undecided documents whose combinations are all tried at the end.
LANDING = 14

_UNITS = "doc_id bigint, size bigint, source string, source_size bigint, target double, whole bigint, part double"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from columns ``source`` and ``size``.

    With sources ordered by how early they reach their cap, the level of the
    others is what the capped ones leave over, per weight."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weighed = totals.withColumn("weight", (F.row_number().over(order) - 1) % CYCLE + 1)
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = F.coalesce(F.sum("source_size").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cap = F.lit(MAX_REPEATS) * F.col("source_size")
    level = (F.sum("source_size").over(everything) - MAX_REPEATS * before) / F.sum("weight").over(onwards)
    levelled = weighed.withColumn("place", F.row_number().over(by_cap)).withColumn("level", level)
    levelled = levelled.withColumn("free", F.col("level") * F.col("weight") <= cap)
    common = F.min(F.when(F.col("free"), F.struct("place", "level"))).over(everything)
    return levelled.select(
        "source",
        "source_size",
        "n_docs",
        F.least(cap.cast("double"), F.coalesce(common["level"] * F.col("weight"), cap)).alias("target"),
    )


def _fly(size: np.ndarray, part: np.ndarray, order: list[int], rng: np.random.Generator) -> list[int]:
    """Move probabilities, three at a time, until fewer than three are undecided; returns these."""
    draws, open_ = iter(rng.random(len(order) + 3).tolist()), []
    for nxt in order:
        open_.append(nxt)
        if len(open_) < 3:
            continue
        a, b, c = (int(size[i]) for i in open_)
        move = (b - c, c - a, a - b) if (a, b) != (b, c) else (1, -1, 0)
        p = [part[i] for i in open_]
        up = min((1 - x) / m if m > 0 else x / -m for x, m in zip(p, move, strict=True) if m)
        down = min(x / m if m > 0 else (1 - x) / -m for x, m in zip(p, move, strict=True) if m)
        step = up if next(draws) * (up + down) < down else -down
        for i, x, m in zip(open_, p, move, strict=True):
            y = x + step * m
            part[i] = 0.0 if y < 1e-9 else 1.0 if y > 1 - 1e-9 else y
        open_ = [i for i in open_ if 0 < part[i] < 1]
    return open_


def _land(size: np.ndarray, part: np.ndarray, left: list[int]) -> None:
    """Settle the last documents so that both totals come nearest to what was expected."""
    chosen = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
    words = np.abs(chosen @ size[left] - part[left] @ size[left]) / max(1.0, size[left].max())
    documents = np.abs(chosen.sum(axis=1) - part[left].sum())
    part[left] = chosen[np.argmin(words + documents / 1000)]


def draw(units: pa.Table, seed: int, last: bool) -> pa.Table:
    """Decide one block: ``part`` becomes 0 or 1, but for two documents at most unless ``last``."""
    size, part = units["size"].to_numpy(), units["part"].to_numpy().copy()
    order = np.lexsort((pc.fill_null(units["doc_id"], -1).to_numpy(), -size))
    undecided = order[(part[order] > 0) & (part[order] < 1)]
    held = undecided[np.linspace(0, len(undecided) - 1, min(LANDING - 2, len(undecided))).astype(int)] if last else []
    rng = np.random.default_rng([seed, len(size), int(size.sum())])
    left = _fly(size, part, undecided[~np.isin(undecided, held)].tolist(), rng)
    if last and len(undecided):
        _land(size, part, [*left, *held])
    return units.set_column(units.column_names.index("part"), "part", pa.array(part))


def _drawer(seed: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    return lambda block: draw(block.drop_columns("block"), seed, last)


def plan_mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source``,
    ``source_size``, ``target`` of its source, ``copies`` and ``taken`` words."""
    sizes = materialize(docs.select("doc_id", word_count().alias("size"), "source"))
    targets = materialize(source_targets(sizes))
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rate = F.when(F.abs(rate - F.round(rate)) < 1e-9, F.round(rate)).otherwise(rate)
    empty = F.col("size") == 0
    units = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id",
        "size",
        "source",
        "source_size",
        "target",
        F.when(empty, 0).otherwise(F.floor(rate)).alias("whole"),
        F.when(empty, 0.0).otherwise(rate - F.floor(rate)).alias("part"),
    )
    decided, level = [], 0
    while True:
        blocks = math.ceil(largest / BLOCK)
        last = blocks <= 1
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.lit(max(1, blocks)))
        groups = units.withColumn("block", block).groupBy("source", "block")
        drawn = materialize(groups.applyInArrow(_drawer(seed + level, last), _UNITS))
        decided.append(drawn.filter("part in (0, 1)"))
        if last:
            break
        units, largest, level = drawn.filter("part not in (0, 1)"), 2 * blocks, level + 1
    every = decided[0]
    for more in decided[1:]:
        every = every.union(more)
    copies = (F.col("whole") + F.col("part")).cast("bigint")
    return every.select(
        "doc_id", "size", "source", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def apply_mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as the plan takes it.

    Rows that share an id and a size appear as often as the luckiest of them."""
    size, copies = unused(docs, "size"), unused(docs, "copies")
    plan = plan_mix(docs, seed).groupBy("doc_id", "size").agg(F.max("copies").alias("times")).filter("times > 0")
    sized = docs.withColumn(size, word_count())
    joined = sized.join(plan, sized["doc_id"].eqNullSafe(plan["doc_id"]) & (sized[size] == plan["size"]))
    repeated = joined.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), plan["times"])).alias(copies))
    return repeated.drop(copies)
