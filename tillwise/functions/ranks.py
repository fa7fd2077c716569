"""Ranking helpers: top k per key, exact global row numbers, running sums,
exact quantiles and average ranks.

A window without ``partitionBy`` runs in a single task. ``ordered_index``
avoids that: Spark deals the rows out in ranges of the sort key and sorts each
range, so a row's number is its place in its range plus the row counts of all
ranges before (a table with one row per range). The result is exact wherever the
ranges end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.exprs import col
from tillwise.functions.materialize import materialize

#: Bins that a range is cut into to find a value by its rank.
SELECTION_BINS = 1 << 13



def asc(c: str | Column, nulls_last: bool = True) -> list[Column]:
    """Key parts that sort ``c`` ascending with nulls last (or first)."""
    c = col(c)
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag, c]


def desc(c: str | Column, nulls_last: bool = True) -> list[Column]:
    """Key parts that sort a numeric ``c`` descending with nulls last."""
    c = col(c)
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag, -c]


def ts_key(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, for use in keys."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col(c))


def top_k(
    df: DataFrame,
    partition: Sequence[str | Column],
    order: Sequence[Column],
    k: int | Column | str,
    name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows per partition in ``order``; number them from 1.

    A literal ``k`` lets Spark cut each partition to k rows before the shuffle
    (a group limit per key, a partial top-k for a global list), so no task
    ever holds a whole key."""
    if not partition and isinstance(k, int):
        limited = df.orderBy(*order).limit(k)
        return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*[col(c) for c in partition]).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    limit = F.lit(k) if isinstance(k, int) else col(k)
    return out.filter(F.col(name) <= limit)


def ordered_index(
    df: DataFrame,
    keys: Sequence[Column],
    name: str = "rank",
    start: int = 1,
    running: str | None = None,
    running_name: str = "running_sum",
) -> DataFrame:
    """Number all rows of ``df`` by the ascending key ``keys`` (ties broken
    arbitrarily but consistently), starting at ``start``; optionally add the
    running sum of column ``running`` up to and including each row."""
    keyed = df.withColumn("_k", F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]))
    # The id that Spark gives the sorted rows holds the range in its upper bits and the place below.
    dealt = keyed.repartitionByRange("_k").sortWithinPartitions("_k")
    dealt = materialize(dealt.withColumn("_id", F.monotonically_increasing_id()).drop("_k"))
    dealt = dealt.withColumns({"_b": F.shiftright("_id", 33), "_r": F.col("_id").bitwiseAND((1 << 33) - 1)})
    aggs = [F.count(F.lit(1)).alias("_n")]
    if running is not None:
        inside = Window.partitionBy("_b").orderBy("_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        dealt = dealt.withColumn("_s", F.sum(running).over(inside))
        aggs.append(F.sum(running).alias("_bs"))
    per_range = dealt.groupBy("_b").agg(*aggs)
    prior = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_b",
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"),
        *([F.sum("_bs").over(prior).alias("_soff")] if running is not None else []),
    )
    out = dealt.join(F.broadcast(offsets), "_b")
    out = out.withColumn(name, (F.col("_r") + F.col("_off") + F.lit(start)).cast("bigint"))
    if running is not None:
        out = out.withColumn(running_name, F.col("_s") + F.coalesce(F.col("_soff"), F.lit(0)))
    return out.drop("_id", "_b", "_r", "_off", "_s", "_soff")


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    group: Sequence[str] = (),
    names: Sequence[str] | None = None,
    bins: int = SELECTION_BINS,
) -> DataFrame:
    """Exact quantiles with linear interpolation (as ``percentile``) of the non-null
    values of ``value``, per group, one column per quantile; groups without values are
    missing.

    Nothing is sorted and no buffer holds all values: the range that holds a wanted
    value is cut into ``bins``, values are counted by bin, and the bin with the wanted
    rank is the next, smaller range, until its lowest and highest value are the same. The
    driver holds two ranges for each group and quantile, so groups should be few."""
    names = list(names or [f"q{i}" for i in range(len(qs))])
    keys = [f"_g{i}" for i in range(len(group))]
    values = df.select(*[F.col(g).alias(k) for g, k in zip(group, keys, strict=True)], F.col(value).cast("double").alias("_v"))
    values = materialize(values.filter(F.col("_v").isNotNull() & ~F.isnan("_v")))
    whole = values.groupBy(*keys).agg(F.min("_v"), F.max("_v"), F.count(F.lit(1))).collect()
    # Per group and quantile the two values around it: their ranks within a range of values.
    searched = {}
    for *own, low, high, n in whole:
        for i, q in enumerate(qs):
            for rank in {math.floor((n - 1) * q), math.ceil((n - 1) * q)} if n else ():
                searched[(*own, i, rank)] = (low, high, rank)
    while open_ranges := {k: v for k, v in searched.items() if v[0] < v[1]}:
        searched |= _narrowed(values, open_ranges, keys, bins)
    found = []
    for *own, _, _, n in whole:
        places = [(n - 1) * q for q in qs]
        ends = [[searched[(*own, i, r(x))][0] for r in (math.floor, math.ceil)] for i, x in enumerate(places)] if n else []
        found.append((*own, *([low + (x - math.floor(x)) * (high - low) for x, (low, high) in zip(places, ends, strict=True)] or [None] * len(qs))))
    fields = [T.StructField(g, df.schema[g].dataType) for g in group] + [T.StructField(c, T.DoubleType()) for c in names]
    return df.sparkSession.createDataFrame(found, T.StructType(fields))


def _narrowed(values: DataFrame, ranges: dict[tuple, tuple], keys: list[str], bins: int) -> dict[tuple, tuple]:
    """Each range of values cut down to the bin that holds its rank, and the rank in there."""
    fields = [T.StructField(f"{k}r", values.schema[k].dataType) for k in keys]
    fields += [T.StructField("_at", T.IntegerType()), T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType())]
    fields += [T.StructField("_rank", T.LongType())]
    order = list(ranges)
    wanted = values.sparkSession.createDataFrame(
        [(*k[: len(keys)], i, *ranges[k]) for i, k in enumerate(order)], T.StructType(fields)
    )
    searched = wanted.drop("_at", "_rank").distinct()
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}r"))
    within = values.join(F.broadcast(searched), same & F.col("_v").between(F.col("_lo"), F.col("_hi")))
    # Halves keep the width finite; the highest value has the last bin to itself, so that every range shrinks.
    share = (F.col("_v") / 2 - F.col("_lo") / 2) / (F.col("_hi") / 2 - F.col("_lo") / 2)
    number = F.when(F.col("_v") == F.col("_hi"), F.lit(bins - 1)).otherwise(F.least(F.floor(share * (bins - 1)), F.lit(bins - 2)))
    edges = [f"{k}r" for k in keys] + ["_lo", "_hi"]
    counts = within.groupBy(*edges, number.alias("_bin")).agg(
        F.count(F.lit(1)).alias("_in"), F.min("_v").alias("_from"), F.max("_v").alias("_to")
    )
    before = Window.partitionBy(*edges).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_end", F.sum("_in").over(before)).withColumnsRenamed({e: f"{e}c" for e in edges})
    match = F.col("_rank").between(F.col("_end") - F.col("_in"), F.col("_end") - 1)
    for e in edges:
        match = match & F.col(e).eqNullSafe(F.col(f"{e}c"))
    rows = counts.join(F.broadcast(wanted), match).select("_at", "_from", "_to", F.col("_rank") - F.col("_end") + F.col("_in")).collect()
    return {order[at]: tuple(rest) for at, *rest in rows}


def mid_ranks(values: DataFrame, value: str, weight: str = "cnt", name: str = "mid_rank") -> DataFrame:
    """Average 1-based ranks of distinct ``value`` rows carrying ``weight`` copies each."""
    ranked = ordered_index(values, [F.col(value)], name="_pos", running=weight, running_name="_cum")
    return ranked.withColumn(
        name, F.col("_cum") - F.col(weight) + (F.col(weight) + F.lit(1)) / F.lit(2.0)
    ).drop("_pos", "_cum")
