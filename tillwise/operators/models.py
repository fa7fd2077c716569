"""The three recommenders and their side tables: popularity, item-to-item
co-purchase similarity (and its neighbourhood confidence), cosine similarity
of the training set, implicit ALS factors and per-user confidence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import DEFAULT, Params
from tillwise.functions.exprs import days_between, nan_to_null
from tillwise.functions.materialize import materialize
from tillwise.functions.ranks import asc, desc, ordered_index, top_k
from tillwise.functions.scalars import attach_scalars
from tillwise.operators.cleaning import CLEANED_SQL
from tillwise.operators.features import IMPLICIT_FEEDBACK_SQL, training_lines

#: Items of one customer or receipt that meet in one join key.
TILE = 1000
#: Pairs of items that one task forms, so that it can add them up in memory.
PAIRS_PER_TASK = 2_000_000
#: Customers whose histories are too long to pair all their items.
LARGE_HISTORIES = 64


def _min_max(c: str) -> F.Column:
    lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
    return F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0))


def popularity_model(cleaned: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per loyal item: counts, mean price, a weighted min-max popularity score
    scaled to a maximum of 1, a sale recency score and its popularity rank."""
    per_item = training_lines(cleaned).groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchase_count"),
        F.count_distinct("user_id").cast("bigint").alias("unique_buyers"),
        F.sum("units_sold").cast("bigint").alias("total_quantity"),
        F.avg("item_price").alias("avg_price"),
        F.max("ticket_datetime").alias("last_purchase"),
    )
    # The scores read the items three times.
    return score_popularity(materialize(per_item), p)


def score_popularity(per_item: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The popularity model from its counts, mean price and last purchase per item."""
    cols = ["purchase_count", "unique_buyers", "total_quantity"]
    bounds = per_item.agg(
        *[F.min(c).alias(f"_min_{c}") for c in cols],
        *[F.max(c).alias(f"_max_{c}") for c in cols],
        F.max("last_purchase").alias("_latest"),
    )
    scored = attach_scalars(per_item, bounds).withColumns(
        {
            "_raw": p.pop_lines_weight * _min_max("purchase_count")
            + p.pop_buyers_weight * _min_max("unique_buyers")
            + p.pop_units_weight * _min_max("total_quantity"),
            "_d": days_between("last_purchase", "_latest"),
        }
    )
    tops = scored.agg(F.max("_raw").alias("_max_raw"), F.max("_d").alias("_max_d"))
    scored = attach_scalars(scored, tops).withColumns(
        {
            "popularity_score": F.when(F.col("_max_raw") > 0, F.col("_raw") / F.col("_max_raw")).otherwise(F.lit(0.0)),
            "recency_score": F.when(F.col("_max_d") > 0, F.lit(1.0) - F.col("_d") / F.col("_max_d")).otherwise(
                F.when(F.col("_d").isNotNull(), F.lit(1.0))
            ),
        }
    )
    ranked = ordered_index(scored, desc("popularity_score") + [F.col("item_id")], name="pop_rank")
    return ranked.select(
        "item_id",
        "purchase_count",
        "unique_buyers",
        "total_quantity",
        "avg_price",
        "last_purchase",
        "popularity_score",
        "recency_score",
        F.col("pop_rank").cast("int"),
    )


def in_tiles(rows: DataFrame, group: str, values: list[str], tile: int = TILE) -> DataFrame:
    """The items of each group with their ``values``, as lists ``held`` of about ``tile``
    items each: one row per ``group`` and ``part`` of its ``parts``. ``rows`` has one row per
    (group, item)."""
    sized = rows.withColumn("parts", F.ceil(F.count(F.lit(1)).over(Window.partitionBy(group)) / tile))
    part = F.pmod(F.xxhash64("item_id"), F.col("parts")).alias("part")
    return sized.groupBy(group, "parts", part).agg(F.sort_array(F.collect_list(F.struct("item_id", *values))).alias("held"))


def products_in_tiles(tiles: DataFrame, group: str, value: str, more: DataFrame | None = None) -> DataFrame:
    """Per pair of items ``a < b`` the sum, over all groups that hold both, of the product
    of their values. ``more`` are pairs ``a, b, product`` to be added up with them.

    Pairs come from lists that are already together; only the lists of groups too large
    for one meet each other, spread over many tasks. Pair sums are combined map-side."""
    pairs = tiles.agg(F.sum(F.size("held").cast("double") * F.size("held") / 2)).first()[0] or 0
    tasks = max(tiles.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_PER_TASK))
    slim = tiles.select(F.transform("held", lambda x: F.struct(x["item_id"].alias("item_id"), x[value].alias(value))).alias("held"))
    first = slim.repartition(tasks).select(F.posexplode("held").alias("_at", "x"), "held")
    inside = first.select("x", F.explode(F.slice("held", F.col("_at") + 2, F.size("held"))).alias("y"))
    large = tiles.filter(F.col("parts") > 1)
    left = large.select(group, "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("_other"), "held")
    right = large.select(group, F.col("part").alias("_other"), F.col("held").alias("_met"))
    met = left.filter(F.col("part") < F.col("_other")).join(right, [group, "_other"]).repartition(group, "part", "_other")
    across = met.select(F.explode("held").alias("x"), "_met").select("x", F.explode("_met").alias("y"))
    across = across.select(*[F.struct(F.col(f"{c}.item_id"), F.col(f"{c}.{value}")).alias(c) for c in "xy"])
    pairs = inside.union(across).select(
        F.least("x.item_id", "y.item_id").alias("a"), F.greatest("x.item_id", "y.item_id").alias("b"),
        (F.col(f"x.{value}") * F.col(f"y.{value}")).alias("product"),
    )
    return (pairs if more is None else pairs.union(more)).groupBy("a", "b").agg(F.sum("product").alias("product"))


def shared_products(
    rows: DataFrame, group: str, value: str, tile: int = TILE, more: DataFrame | None = None
) -> DataFrame:
    """``products_in_tiles`` of rows with one row per (group, item)."""
    return products_in_tiles(materialize(in_tiles(rows, group, [value], tile)), group, value, more)


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair of ``a`` and ``b`` also as ``b`` and ``a``."""
    others = [c for c in pairs.columns if c not in ("a", "b")]
    return pairs.union(pairs.select("b", "a", *others))


def item_numbers(rows: DataFrame) -> DataFrame:
    """Every ``item_id`` of ``rows`` as ``id``, and its ``number`` in their order. Pairs of
    numbers take less room than pairs of ids."""
    ids = rows.filter("item_id is not null").select(F.col("item_id").alias("id")).distinct()
    return materialize(ordered_index(ids, [F.col("id")], name="number").select("id", F.col("number").cast("int")))


def with_names(pairs: DataFrame, ids: DataFrame) -> DataFrame:
    """Pairs of the numbers ``a`` and ``b`` with their ids ``item_id`` and ``similar_item_id``."""
    for number, name in (("a", "item_id"), ("b", "similar_item_id")):
        pairs = pairs.join(ids.select(F.col("number").alias(number), F.col("id").alias(name)), number)
    return pairs


def copurchase_similarity(signal_lines: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Signal-weighted co-purchase similarity over receipts of at least two lines.

    W(a, b) sums sqrt(sig_i * sig_j) over ordered pairs of different lines of a
    receipt. Lines are first reduced to one row per (receipt, item) with
    R = sum(sqrt(sig)) and S = sum(sig), so a receipt adds R(a) R(b) to
    W(a, b) and R(a)^2 - S(a) to W(a, a) when the item repeats.

    The lines are read twice, first to number their items."""
    sig = nan_to_null("implicit_signal")
    ids = item_numbers(signal_lines)
    lines = signal_lines.join(ids, F.col("item_id") == F.col("id"), "left").select(
        "ticket_number", F.col("number").alias("item_id"), "implicit_signal"
    )
    # Receipts come together once; all that follows reads their lists.
    per = lines.repartition("ticket_number").groupBy("ticket_number", "item_id").agg(
        F.sum(F.sqrt(sig)).alias("r"),
        F.sum(sig).alias("s"),
        F.count(F.lit(1)).alias("c"),
    )
    size = F.when(F.col("ticket_number").isNotNull(), F.sum("c").over(Window.partitionBy("ticket_number")))
    per = per.withColumn("_size", size).filter(F.col("_size") >= 2)
    baskets = materialize(in_tiles(per, "ticket_number", ["r", "s", "c"]))
    held = baskets.select(F.inline("held"))
    norms = materialize(held.groupBy("item_id").agg(F.sum("s").alias("n")))
    repeated = held.filter("c >= 2").groupBy(F.col("item_id").alias("a"), F.col("item_id").alias("b"))
    apart = products_in_tiles(baskets, "ticket_number", "r").withColumnRenamed("product", "weight")
    apart = both_ways(materialize(apart.filter(F.col("weight") >= p.item_cf_min_weight)))
    pairs = apart.union(repeated.agg(F.sum(F.col("r") * F.col("r") - F.col("s")).alias("weight"))).filter(
        F.col("weight") >= p.item_cf_min_weight
    )
    na = norms.select(F.col("item_id").alias("a"), F.col("n").alias("na"))
    nb = norms.select(F.col("item_id").alias("b"), F.col("n").alias("nb"))
    sims = (
        pairs.join(na, "a")
        .join(nb, "b")
        .withColumn("similarity", F.try_divide(F.col("weight"), F.sqrt(F.col("na") * F.col("nb"))))
        .filter(F.col("similarity") >= p.item_cf_min_similarity)
    )
    ranked = top_k(sims, ["a"], [F.col("similarity").desc(), F.col("b")], p.item_cf_top_k)
    return with_names(ranked, ids).select("item_id", "similar_item_id", "weight", "similarity", F.col("rank").cast("int"))


def item_confidence(popularity: DataFrame, sims: DataFrame) -> DataFrame:
    """min(neighbours / 20, 1) per trained item, 0 without neighbours."""
    counts = sims.groupBy("item_id").agg(F.count(F.lit(1)).alias("neighbours"))
    return popularity.select("item_id").join(counts, "item_id", "left").select(
        "item_id",
        F.coalesce(F.col("neighbours"), F.lit(0)).cast("bigint").alias("neighbours"),
        F.least(F.coalesce(F.col("neighbours"), F.lit(0)) / F.lit(20.0), F.lit(1.0)).alias("confidence"),
    )


def _cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``similarity`` to pairs whose ``product`` leaves out the large histories."""
    a, b = (vectors.select(F.col("item_id").alias(x), F.col("norm").alias(f"n{x}"), F.col("large").alias(f"l{x}")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b")
    shared = F.aggregate(
        F.map_entries("la"), F.lit(0.0), lambda total, x: total + x["value"] * F.coalesce(F.element_at("lb", x["key"]), F.lit(0.0))
    )
    dot = F.col("product") + F.coalesce(shared, F.lit(0.0))
    return both.select("a", "b", (dot / (F.col("na") * F.col("nb"))).alias("similarity"))


def _missing_neighbours(large: DataFrame, best: DataFrame, vectors: DataFrame, top: int, min_similarity: float) -> DataFrame:
    """Pairs ``a, b`` that only large histories hold and that may belong to the best of ``a``.

    Such a similarity is at most the product of both items' shares in large histories.
    With the worst neighbour of ``a`` so far this bounds the share of ``b``, so ``a``
    meets only a prefix of each history in descending order of shares."""
    last = best.filter(F.col("rank") == top).select(
        F.col("a").alias("item_id"), F.col("similarity").alias("_least"), F.col("b").alias("_last")
    )
    shares = vectors.filter("large is not null").select("item_id", (F.col("part") / F.col("norm")).alias("share"))
    items = large.select("user_id", "item_id").join(shares, "item_id").join(last, "item_id", "left")
    level = lambda share: F.floor(4 * F.log2(share)).cast("int")
    least = F.coalesce("_least", F.lit(min_similarity))
    needed = least / F.col("share") * (1 - 1e-9)
    a = items.filter(needed <= 1).select(
        "user_id", F.col("item_id").alias("a"), F.col("share").alias("_sa"), least.alias("_least"), "_last",
        F.explode(F.sequence(level(needed), F.lit(0))).alias("_level"),
    )
    b = items.select(
        "user_id", F.col("item_id").alias("b"), F.col("share").alias("_sb"), F.least(level(F.col("share")), F.lit(0)).alias("_level")
    )
    bound = F.col("_sa") * F.col("_sb")
    better = (bound > F.col("_least") * (1 + 1e-9)) | (bound >= F.col("_least") * (1 - 1e-9)) & (F.col("b") < F.col("_last"))
    return a.join(b, ["user_id", "_level"]).filter((F.col("a") != F.col("b")) & better).select("a", "b").distinct()


def cosine_similarity(
    cleaned: DataFrame, top: int = 50, min_similarity: float = 0.01, tile: int = TILE, large_histories: int = LARGE_HISTORIES
) -> DataFrame:
    """Cosine between items as vectors of per-customer line counts, top neighbours per item.

    Pairs come from the customers' histories, but the largest ones (more than ``tile``
    items) don't form all their pairs: they add to pairs found elsewhere, pair each item
    with their own most typical ones, and then only with items that can still make it
    into the item's best."""
    base = cleaned.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    named = materialize(base.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).cast("double").alias("c")))
    ids = item_numbers(named)
    numbered = named.join(ids, F.col("item_id") == F.col("id"))
    counts = materialize(numbered.select("user_id", F.col("number").alias("item_id"), "c"))
    sizes = counts.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > tile)
    largest = materialize(top_k(sizes, [], [F.col("_n").desc(), F.col("user_id")], large_histories).select("user_id"))
    norms = counts.groupBy("item_id").agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("norm"))
    large = counts.join(largest, "user_id", "left_semi")
    parts = large.groupBy("item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("user_id", "c"))).alias("large"),
        F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("part"),
    )
    vectors = materialize(norms.join(parts, "item_id", "left"))
    weighted = large.join(norms, "item_id").withColumn("_w", F.col("c") / F.col("norm"))
    typical = top_k(weighted, ["user_id"], [F.col("_w").desc(), F.col("item_id")], top + 1).select("user_id", F.col("item_id").alias("x"))
    seeds = typical.join(large.select("user_id", "item_id"), "user_id").filter(F.col("x") != F.col("item_id"))
    seeds = seeds.select(F.least("x", "item_id"), F.greatest("x", "item_id"), F.lit(0.0))
    dots = shared_products(counts.join(largest, "user_id", "left_anti"), "user_id", "c", tile, seeds)
    found = both_ways(_cosines(dots, vectors).filter(F.col("similarity") > min_similarity))
    order = [F.col("similarity").desc(), F.col("b")]
    best = materialize(top_k(found, ["a"], order, top))
    missing = _missing_neighbours(large, best, vectors, top, min_similarity).withColumn("product", F.lit(0.0))
    # A pair found before comes back without the share of small histories: the higher value is the true one.
    more = _cosines(missing, vectors).filter(F.col("similarity") > min_similarity)
    every = best.select("a", "b", "similarity").unionByName(more).groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    ranked = top_k(every, ["a"], order, top)
    return with_names(ranked, ids).select("item_id", "similar_item_id", "similarity", F.col("rank").cast("int"))


def user_confidence(signal_lines: DataFrame) -> DataFrame:
    """min(total signal / 50, 1) per customer."""
    return signal_lines.groupBy("user_id").agg(F.sum(nan_to_null("implicit_signal")).alias("signal_total")).withColumn(
        "confidence", F.least(F.col("signal_total") / F.lit(50.0), F.lit(1.0))
    )


def als_model(inter: DataFrame, index: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Implicit ALS (MLlib) on the summed signals: preference 1 per observed
    pair, confidence 1 + alpha * r. Returns (kind, id, features)."""
    from pyspark.ml.recommendation import ALS

    users = index.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("u"))
    items = index.filter(F.col("kind") == "item").select(F.col("id").alias("item_id"), F.col("idx").alias("i"))
    data = inter.join(users, "user_id").join(items, "item_id").select(
        "u", "i", F.coalesce(F.col("signal_sum"), F.lit(0.0)).cast("float").alias("r")
    )
    als = ALS(
        rank=p.als_rank,
        maxIter=p.als_iterations,
        regParam=p.als_reg,
        alpha=p.als_alpha,
        implicitPrefs=True,
        seed=p.als_seed,
        userCol="u",
        itemCol="i",
        ratingCol="r",
        coldStartStrategy="drop",
    )
    model = als.fit(data)
    uf = model.userFactors.join(users, F.col("id") == F.col("u")).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features"
    )
    itf = model.itemFactors.join(items, F.col("id") == F.col("i")).select(
        F.lit("item").alias("kind"), F.col("item_id").alias("id"), "features"
    )
    return uf.unionByName(itf)


# Reference SQL (DuckDB) over the input tables registered as views.

POPULARITY_MODEL_SQL = f"""
WITH i AS (SELECT item_id, count(*) AS purchase_count, count(DISTINCT user_id) AS unique_buyers, sum(units_sold) AS total_quantity,
                  avg(item_price) AS avg_price, max(ticket_datetime) AS last_purchase
           FROM ({CLEANED_SQL}) c WHERE user_type = 'loyal' AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY item_id),
b AS (SELECT min(purchase_count) a0, max(purchase_count) a1, min(unique_buyers) b0, max(unique_buyers) b1,
             min(total_quantity) c0, max(total_quantity) c1, max(last_purchase) latest FROM i),
s AS (SELECT i.*,
        0.4 * CASE WHEN a1 > a0 THEN (purchase_count - a0) / (a1 - a0)::DOUBLE ELSE 0 END
      + 0.4 * CASE WHEN b1 > b0 THEN (unique_buyers - b0) / (b1 - b0)::DOUBLE ELSE 0 END
      + 0.2 * CASE WHEN c1 > c0 THEN (total_quantity - c0) / (c1 - c0)::DOUBLE ELSE 0 END AS raw,
        floor(date_diff('microsecond', last_purchase, latest) / 86400000000.0) AS d
      FROM i CROSS JOIN b),
t AS (SELECT max(raw) AS max_raw, max(d) AS max_d FROM s),
f AS (SELECT s.*, CASE WHEN max_raw > 0 THEN raw / max_raw ELSE 0.0 END AS popularity_score,
             CASE WHEN max_d > 0 THEN 1 - d / max_d WHEN d IS NOT NULL THEN 1.0 END AS recency_score FROM s CROSS JOIN t)
SELECT item_id, purchase_count::BIGINT AS purchase_count, unique_buyers::BIGINT AS unique_buyers, total_quantity::BIGINT AS total_quantity,
       avg_price, last_purchase, popularity_score, recency_score,
       row_number() OVER (ORDER BY popularity_score DESC, item_id)::INT AS pop_rank
FROM f
"""

USER_CONFIDENCE_SQL = f"""
SELECT user_id, sum(sig) AS signal_total, least(sum(sig) / 50, 1.0) AS confidence
FROM (SELECT user_id, CASE WHEN isnan(implicit_signal) THEN NULL ELSE implicit_signal END AS sig
      FROM ({IMPLICIT_FEEDBACK_SQL}) f) g GROUP BY user_id
"""

POPULAR_ITEMS_SQL = f"""
SELECT pop_rank AS rank, item_id, avg_price AS item_price, popularity_score, least(popularity_score + 0.5, 1.0) AS confidence_score,
       purchase_count, unique_buyers
FROM ({POPULARITY_MODEL_SQL}) p WHERE pop_rank <= 10
"""
