"""Recommendation and lookup jobs over tables of requests.

Each job answers a whole request table at once: validation, routing, the
candidate pools, re-ranking, price filters and the popularity fallback are
joins and windows over request and model tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.config import DEFAULT, Params
from tillwise.functions.exprs import clip, round_half_up
from tillwise.functions.ranks import ordered_index, top_k
from tillwise.functions.scalars import attach_scalars
from tillwise.operators import candidates as G
from tillwise.operators.model import Model
from tillwise.operators.requests import route_users, validate_requests
from tillwise.operators.rerank import RECOMMENDATION_COLUMNS, band_table, rerank
from tillwise.sources.tables import LINE_COLUMNS

def _rank_below(items: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``_first`` and ``_end`` to ranges: the places, in ascending order of price
    from 0, of their first item and of the first item after them."""
    priced = items.select("price", F.lit(1).alias("_side"), F.lit(None).cast(ranges.schema["range_id"].dataType).alias("range_id"), F.lit(1).alias("_item"))
    low = ranges.filter("lo is not null").select("lo", F.lit(0), "range_id", F.lit(0))
    high = ranges.filter("hi is not null").select("hi", F.lit(2), "range_id", F.lit(0))
    merged = priced.union(low).union(high)
    counted = ordered_index(merged, [F.col("price"), F.col("_side")], running="_item", running_name="_before")
    counted = counted.filter("_item = 0").groupBy("range_id").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_before"))).alias("_first"),
        F.max(F.when(F.col("_side") == 2, F.col("_before"))).alias("_end"),
    )
    total = items.agg(F.count(F.lit(1)).alias("_all"))
    return attach_scalars(ranges.join(counted, "range_id", "left"), total).withColumns(
        {"_first": F.coalesce("_first", F.lit(0)), "_end": F.coalesce("_end", "_all")}
    )


def top_items_in_price_range(items: DataFrame, ranges: DataFrame, max_n: int = DEFAULT.max_n) -> DataFrame:
    """The first ``max_n`` items by ``pop_rank`` whose price lies in each range.

    ``items``: ``item_id, price, pop_rank``. ``ranges``: ``range_id, lo, hi``
    (inclusive; null lo means no lower bound, null hi no upper bound). Items in order of
    price are the leaves of a tree whose nodes hold 2, 4, 8, ... neighbours, each with
    its own best ``max_n``. A range is the union of at most two nodes of each size, so it
    reads a number of rows that grows with the logarithm of the catalogue."""
    placed = ordered_index(items.filter("price is not null"), [F.col("price"), F.col("item_id")], name="_place", start=0)
    levels = max(1, placed.count()).bit_length()
    level = F.explode(F.expr(f"sequence(0, {levels - 1})")).alias("_level")
    node = F.expr("shiftright(_place, _level)").alias("_node")
    nodes = placed.select("item_id", "price", "pop_rank", "_place", level).select("*", node)
    best = top_k(nodes, ["_level", "_node"], [F.col("pop_rank")], max_n).select("_level", "_node", "item_id", "price", "pop_rank")
    cut = _rank_below(items.filter("price is not null"), ranges).select("range_id", "_first", "_end", level)
    # What is left of the range at this size, after smaller nodes took the odd ends.
    cut = cut.select("range_id", "_level", F.expr("shiftright(_first + shiftleft(1L, _level) - 1, _level)").alias("_l"),
                     F.expr("shiftright(_end, _level)").alias("_r")).filter("_l < _r")
    ends = F.array_compact(F.array(F.when(F.col("_l") % 2 == 1, F.col("_l")), F.when(F.col("_r") % 2 == 1, F.col("_r") - 1)))
    parts = cut.select("range_id", "_level", F.explode(ends).alias("_node")).join(best, ["_level", "_node"])
    return top_k(parts.select("range_id", "item_id", "price", "pop_rank"), ["range_id"], [F.col("pop_rank")], max_n)


def _ranged_popular(req: DataFrame, model: Model, lo: Column, hi: Column, n: Column, max_n: int) -> DataFrame:
    """Top n popular items within [lo, hi] for each request, via distinct ranges."""
    finite = F.when(hi != F.lit(float("inf")), hi)
    keyed = req.withColumns({"_lo": lo, "_hi": finite}).withColumn("range_id", F.to_json(F.struct("_lo", "_hi")))
    ranges = keyed.select("range_id", F.col("_lo").alias("lo"), F.col("_hi").alias("hi")).distinct()
    items = model.popularity.select("item_id", F.col("avg_price").alias("price"), "pop_rank")
    top = top_items_in_price_range(items, ranges, max_n)
    pop = model.popularity.select("item_id", "popularity_score", "avg_price")
    return (
        keyed.select("request_id", "range_id", n.alias("_n"))
        .join(top, "range_id")
        .filter(F.col("rank") <= F.col("_n"))
        .join(pop, "item_id")
    )


def _popular_rows(df: DataFrame, reason: str, confidence: Column | None = None) -> DataFrame:
    pop = F.col("popularity_score")
    conf = F.least(pop + F.lit(0.5), F.lit(1.0)) if confidence is None else confidence
    return df.select(
        "request_id",
        F.col("rank").cast("int"),
        "item_id",
        round_half_up(pop, 4).alias("relevance_score"),
        round_half_up(conf, 4).alias("confidence_score"),
        round_half_up(F.col("avg_price"), 2).alias("item_price"),
        F.lit(reason).alias("recommendation_reason"),
        F.lit("popularity").alias("model_source"),
    )


def visitor_recommendations(req: DataFrame, model: Model, p: Params = DEFAULT) -> DataFrame:
    """Popular items for anyone under an optional price cap; n outside 1..20 gives nothing."""
    n = F.coalesce(F.col("n"), F.lit(p.default_n))
    r = req.withColumn("_n", n).filter((F.col("_n") >= 1) & (F.col("_n") <= p.max_n))
    rows = _ranged_popular(r, model, F.lit(None).cast("double"), F.col("price_max"), F.col("_n"), p.max_n)
    return _popular_rows(rows, "Popular item - trending among customers")


def cold_start(routed: DataFrame, model: Model, p: Params = DEFAULT) -> DataFrame:
    """Anonymous requests: popular items within [0.5 f, 3 f] for a known first
    purchase price f, else within the 'average' segment band."""
    anon = routed.filter(F.col("route") == "anonymous")
    band = band_table(model).filter(F.col("segment") == p.default_segment)
    avg_band = band.agg(F.first("_lo").alias("_alo"), F.first("_hi").alias("_ahi"))
    r = attach_scalars(anon, avg_band)
    f = F.col("first_purchase_price")
    has_f = f.isNotNull() & (f != 0)
    lo = F.when(has_f, F.lit(0.5) * f).otherwise(F.col("_alo"))
    hi = F.when(has_f, F.lit(3.0) * f).otherwise(F.col("_ahi"))
    rows = _ranged_popular(r, model, lo, hi, F.col("n"), p.max_n)
    conf = clip(F.lit(0.3) * F.least(F.col("popularity_score") + F.lit(0.5), F.lit(1.0)), p.confidence_min, p.confidence_max)
    return _popular_rows(rows, "Popular item in your price range", conf)


def price_filter(recs: DataFrame, req: DataFrame) -> DataFrame:
    """Keep results whose rounded price is within the request's bounds; a
    bound of 0 or null is ignored. Runs after the top-n cut."""
    j = recs.join(req.select("request_id", "price_min", "price_max"), "request_id")
    lo, hi = F.col("price_min"), F.col("price_max")
    ok = (lo.isNull() | (lo <= 0) | (F.col("item_price") >= lo)) & (hi.isNull() | (hi <= 0) | (F.col("item_price") <= hi))
    return j.filter(ok).drop("price_min", "price_max")


def recommend(req: DataFrame, model: Model, p: Params = DEFAULT) -> DataFrame:
    """The flagship batch: validate, route, blend candidate pools, re-rank,
    filter by price and fall back to popular items for requests left empty.
    Invalid requests give no rows (``validate_requests`` reports why)."""
    valid = validate_requests(req, p).filter(F.col("valid"))
    routed = route_users(valid, model.status).persist()
    personal = rerank(G.all_pools(routed, model, p), routed, model, p)
    anonymous = cold_start(routed, model, p)
    recs = price_filter(personal.unionByName(anonymous), routed)
    recs = top_k(recs, ["request_id"], [F.col("rank")], p.max_n, name="_r").withColumn("rank", F.col("_r").cast("int")).drop("_r")
    recs = recs.persist()
    answered = recs.select("request_id").distinct()
    empty = routed.join(answered, "request_id", "left_anti")
    fallback = G.popular_candidates(empty, model, p.max_n)
    fallback = fallback.join(empty.select("request_id", "n"), "request_id").filter(F.col("rank") <= F.col("n"))
    fallback = fallback.join(model.popularity.select("item_id", "avg_price"), "item_id").select(
        "request_id",
        "rank",
        "item_id",
        round_half_up(F.col("score"), 4).alias("relevance_score"),
        round_half_up(F.col("confidence"), 4).alias("confidence_score"),
        round_half_up(F.col("avg_price"), 2).alias("item_price"),
        F.lit("Popular item").alias("recommendation_reason"),
        F.lit("popularity").alias("model_source"),
    )
    ctx = routed.select("request_id", "user_id", "primary_model")
    main = recs.join(ctx, "request_id").withColumn("fallback_used", F.lit(False))
    fb = fallback.join(ctx.drop("primary_model"), "request_id").withColumns(
        {"primary_model": F.lit("popularity"), "fallback_used": F.lit(True)}
    )
    cols = ["request_id", "user_id", "rank", *RECOMMENDATION_COLUMNS[2:], "primary_model", "fallback_used"]
    return main.select(*cols).unionByName(fb.select(*cols))


def recommend_nested(recs: DataFrame) -> DataFrame:
    """One row per request with its ordered array of recommendations (at most 20)."""
    item = F.struct(
        "rank", "item_id", "relevance_score", "confidence_score", "item_price", "recommendation_reason", "model_source"
    )
    return recs.groupBy("request_id", "user_id", "primary_model", "fallback_used").agg(
        F.sort_array(F.collect_list(item)).alias("recommendations")
    )


def similar_items(similar_req: DataFrame, model: Model, p: Params = DEFAULT) -> DataFrame:
    """The first n co-purchase neighbours of each requested item, rescaled when
    the best exceeds 1, with the neighbour's confidence and price."""
    r = similar_req.withColumn("_n", F.coalesce(F.col("n"), F.lit(p.default_n))).filter(F.col("_n") >= 1)
    sims = model.similarity.select("item_id", F.col("similar_item_id").alias("_nb"), "similarity", "rank")
    j = r.select("request_id", "item_id", "_n").join(sims, "item_id").filter(F.col("rank") <= F.col("_n"))
    from pyspark.sql import Window

    top = F.max("similarity").over(Window.partitionBy("request_id"))
    scaled = F.when(top > 1, F.col("similarity") / top).otherwise(F.col("similarity"))
    conf = model.item_confidence.select(F.col("item_id").alias("_nb"), F.col("confidence").alias("_c"))
    price = model.popularity.select(F.col("item_id").alias("_nb"), F.col("avg_price").alias("_p"))
    out = j.withColumn("_s", clip(scaled, 0.0, 1.0)).join(conf, "_nb", "left").join(price, "_nb", "left")
    return out.select(
        "request_id",
        F.col("rank").cast("int"),
        F.col("_nb").alias("item_id"),
        round_half_up(F.col("_s"), 4).alias("relevance_score"),
        round_half_up(F.col("_c"), 4).alias("confidence_score"),
        round_half_up(F.coalesce(F.col("_p"), F.lit(0.0)), 2).alias("item_price"),
    )


def basket_recommendations(baskets: DataFrame, model: Model, p: Params = DEFAULT) -> DataFrame:
    """Recommend for ad-hoc baskets: pool the first 20 co-purchase neighbours
    of each entry (repeats count again), minus basket items; pad with popular
    items that are neither in the basket nor already returned."""
    b = baskets.withColumn("_n", F.coalesce(F.col("n"), F.lit(p.default_n)))
    has_items = F.coalesce(F.size("items"), F.lit(0)) > 0
    full = b.filter(has_items)
    entries = full.select("request_id", F.posexplode("items").alias("_pos", "item_id"))
    in_basket = entries.select("request_id", F.col("item_id").alias("_nb")).distinct()
    sims = model.similarity.filter(F.col("rank") <= 20).select("item_id", F.col("similar_item_id").alias("_nb"), "similarity")
    hits = entries.join(sims, "item_id").join(in_basket, ["request_id", "_nb"], "left_anti")
    conf = model.item_confidence.select(F.col("item_id").alias("_nb"), F.col("confidence").alias("_c"))
    per = hits.groupBy("request_id", "_nb").agg(
        F.count(F.lit(1)).alias("hits"), F.max("similarity").alias("_max"), F.avg("similarity").alias("_mean")
    )
    per = per.join(conf, "_nb", "left").withColumns(
        {
            "_rel": F.least(F.when(F.col("_max") > 1, F.col("_mean") / F.col("_max")).otherwise(F.col("_mean")), F.lit(1.0)),
            "_conf": F.least(F.coalesce(F.col("_c"), F.lit(0.5)), F.lit(1.0)),
        }
    ).withColumns({"relevance_score": round_half_up("_rel", 4), "confidence_score": round_half_up("_conf", 4)})
    with_cands = per.select("request_id").distinct().withColumn("_any", F.lit(True))
    per = per.join(full.select("request_id", "_n"), "request_id")
    chosen = top_k(per, ["request_id"], [F.col("relevance_score").desc(), F.col("_nb")], F.col("_n"))
    price = model.popularity.select(F.col("item_id").alias("_nb"), F.col("avg_price").alias("_p"))
    cf_rows = chosen.join(price, "_nb", "left").select(
        "request_id",
        F.col("rank").cast("int"),
        F.col("_nb").alias("item_id"),
        "relevance_score",
        "confidence_score",
        round_half_up(F.coalesce(F.col("_p"), F.lit(0.0)), 2).alias("item_price"),
        F.concat(F.lit("Similar to "), F.col("hits").cast("string"), F.lit(" items in your selection")).alias(
            "recommendation_reason"
        ),
        F.lit("item_cf").alias("model_source"),
    )
    got = cf_rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("_got"))
    need = full.select("request_id", "_n").join(got, "request_id", "left").withColumn(
        "_need", F.col("_n") - F.coalesce(F.col("_got"), F.lit(0))
    ).filter(F.col("_need") > 0)
    taken = in_basket.unionByName(cf_rows.select("request_id", F.col("item_id").alias("_nb")))
    blocked = taken.groupBy("request_id").agg(F.count(F.lit(1)).alias("_blocked"))
    need = need.join(blocked, "request_id", "left")
    wanted = need.select(
        "request_id",
        "_need",
        F.coalesce(F.col("_got"), F.lit(0)).alias("_got"),
        F.explode(F.sequence(F.lit(1), F.col("_need") + F.coalesce(F.col("_blocked"), F.lit(0)))).alias("pop_rank"),
    )
    pop = model.popularity.select(F.col("item_id").alias("_nb"), "pop_rank", "popularity_score", "avg_price")
    pad = wanted.join(pop, "pop_rank").join(taken, ["request_id", "_nb"], "left_anti")
    pad = top_k(pad, ["request_id"], [F.col("pop_rank")], F.col("_need"), name="_r")
    pad_rows = pad.select(
        "request_id",
        (F.col("_got") + F.col("_r")).cast("int").alias("rank"),
        F.col("_nb").alias("item_id"),
        round_half_up("popularity_score", 4).alias("relevance_score"),
        round_half_up(F.least(F.col("popularity_score") + F.lit(0.5), F.lit(1.0)), 4).alias("confidence_score"),
        round_half_up("avg_price", 2).alias("item_price"),
        F.lit("Popular item").alias("recommendation_reason"),
        F.lit("popularity").alias("model_source"),
    )
    primary = full.select("request_id").join(with_cands, "request_id", "left").select(
        "request_id", F.when(F.col("_any"), F.lit("item_cf")).otherwise(F.lit("popularity")).alias("primary_model")
    )
    basket_rows = cf_rows.unionByName(pad_rows).join(primary, "request_id")
    empty = b.filter(~has_items).select("request_id", "n", F.lit(None).cast("double").alias("price_max"))
    visitor = visitor_recommendations(empty, model, p).withColumn("primary_model", F.lit("popularity"))
    return basket_rows.unionByName(visitor)


def popular_items(model: Model, n: int = 10) -> DataFrame:
    pop = model.popularity.filter(F.col("pop_rank") <= n)
    return pop.select(
        F.col("pop_rank").cast("int").alias("rank"),
        "item_id",
        F.col("avg_price").alias("item_price"),
        "popularity_score",
        F.least(F.col("popularity_score") + F.lit(0.5), F.lit(1.0)).alias("confidence_score"),
        "purchase_count",
        "unique_buyers",
    )


def requested_users(req: DataFrame) -> DataFrame:
    from tillwise.functions.exprs import trim_ws

    u = trim_ws("user_id")
    return req.select(u.alias("user_id")).filter(F.col("user_id").isNotNull() & (F.col("user_id") != "")).distinct()


def user_info(req: DataFrame, model: Model) -> DataFrame:
    """Profile lookup for every user named in the requests; unknown users get
    type 'new', zero counts and nulls."""
    users = requested_users(req)
    prof = model.profiles.select(
        "user_id", "is_loyal", "segment", "total_purchases", "unique_items", "avg_item_price", "last_purchase"
    )
    j = users.join(prof, "user_id", "left").join(model.user_factors, "user_id", "left")
    known = F.col("is_loyal").isNotNull()
    return j.select(
        "user_id",
        known.alias("is_known_user"),
        F.when(F.col("is_loyal"), F.lit("loyal")).otherwise(F.lit("new")).alias("user_type"),
        F.when(known, F.col("segment")).alias("spending_segment"),
        F.coalesce(F.col("total_purchases"), F.lit(0)).cast("bigint").alias("total_purchases"),
        F.coalesce(F.col("unique_items"), F.lit(0)).cast("bigint").alias("unique_items"),
        "avg_item_price",
        F.col("last_purchase").alias("last_purchase_date"),
        F.when(known, F.col("features")).alias("features"),
    )


def item_info(similar_req: DataFrame, model: Model, p: Params = DEFAULT) -> DataFrame:
    """Feature lookup for every requested item, with defaults for unknown items."""
    items = similar_req.select("item_id").filter(F.col("item_id").isNotNull()).distinct()
    pop = model.popularity.select(
        "item_id", F.col("avg_price").alias("_p"), F.col("popularity_score").alias("_s"),
        F.col("purchase_count").alias("_pc"), F.col("unique_buyers").alias("_ub"), F.lit(True).alias("_known"),
    )
    cyc = model.cycles.select("item_id", F.col("avg_cycle_days").alias("_cyc"))
    j = items.join(pop, "item_id", "left").join(cyc, "item_id", "left").join(model.item_factors, "item_id", "left")
    return j.select(
        "item_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("is_known_item"),
        F.coalesce(F.col("_p"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.col("_s"), F.lit(0.0)).alias("popularity_score"),
        F.coalesce(F.col("_pc"), F.lit(0)).cast("bigint").alias("purchase_count"),
        F.coalesce(F.col("_ub"), F.lit(0)).cast("bigint").alias("unique_buyers"),
        F.coalesce(F.col("_cyc"), F.lit(p.default_cycle_days)).alias("avg_cycle_days"),
        "features",
    )


def user_directory(profiles: DataFrame, limit: int = 100) -> DataFrame:
    """Customers per cohort: their number and the first ``limit`` ids in string order."""
    typed = profiles.select(
        "user_id", F.when(F.col("is_loyal"), F.lit("loyal")).otherwise(F.lit("new")).alias("user_type")
    )
    counts = typed.groupBy("user_type").agg(F.count(F.lit(1)).cast("bigint").alias("users_in_cohort"))
    first = top_k(typed, ["user_type"], [F.col("user_id")], limit)
    return first.join(counts, "user_type").select(
        "user_type", F.col("rank").cast("int"), "user_id", "users_in_cohort"
    )


def user_history(req: DataFrame, lines: DataFrame) -> DataFrame:
    """All raw lines of the users named in the requests, newest first."""
    users = requested_users(req)
    return lines.join(users, "user_id", "left_semi").orderBy(F.col("ticket_datetime").desc_nulls_last()).select(*LINE_COLUMNS)


def model_stats(cleaned: DataFrame, model: Model, version: str = "1") -> DataFrame:
    """One-row description of the trained model."""
    loyal = cleaned.filter(F.col("user_type") == "loyal")
    base = loyal.agg(
        F.count_distinct("user_id").cast("bigint").alias("n_users"),
        F.count_distinct("item_id").cast("bigint").alias("n_items"),
        F.min("ticket_datetime").alias("first_date"),
        F.max("ticket_datetime").alias("last_date"),
    )
    def has(df: DataFrame, name: str) -> DataFrame:
        return df.limit(1).agg((F.count(F.lit(1)) > 0).alias(name))

    flags = base
    for df, name in (
        (model.user_factors, "_hu"),
        (model.item_factors, "_hi"),
        (model.similarity, "has_item_cf"),
        (model.popularity, "has_popularity"),
    ):
        flags = attach_scalars(flags, has(df, name))
    return flags.select(
        "n_users",
        "n_items",
        "first_date",
        "last_date",
        (F.col("_hu") & F.col("_hi")).alias("has_als"),
        "has_item_cf",
        "has_popularity",
        F.lit(version).alias("version"),
    )


# Reference SQL (DuckDB) over the input tables registered as views.

USER_HISTORY_SQL = r"""
WITH u AS (
  SELECT DISTINCT regexp_replace(user_id, '^[\s\x{00A0}\x{2007}\x{202F}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{2007}\x{202F}\x{0085}\x{001C}-\x{001F}]+$', '', 'g') AS user_id
  FROM rec_requests WHERE user_id IS NOT NULL)
SELECT * FROM pos_lines WHERE user_id IN (SELECT user_id FROM u WHERE user_id <> '')
"""


def holdout_requests(train: DataFrame, test: DataFrame, n: int = 10) -> DataFrame:
    """One hybrid request per customer seen in both splits, as of the last
    training time, excluding what they already bought."""
    users = train.filter(F.col("user_id").isNotNull()).select("user_id").distinct().join(
        test.filter(F.col("user_id").isNotNull()).select("user_id").distinct(), "user_id"
    )
    as_of = train.agg(F.max("ticket_datetime").alias("as_of"))
    return attach_scalars(users, as_of).select(
        F.xxhash64("user_id").alias("request_id"),
        "user_id",
        F.lit(n).alias("n"),
        F.lit("hybrid").alias("model_type"),
        "as_of",
        F.lit(True).alias("exclude_purchased"),
        F.lit(None).cast("double").alias("price_min"),
        F.lit(None).cast("double").alias("price_max"),
        F.lit(None).cast("double").alias("first_purchase_price"),
    )


def holdout_hit_rate(recs: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """Quality of recommendations against what customers bought for the first
    time in a later period,
    per primary model: customers, the share with at least one hit, precision
    (hits per recommendation) and recall (hits per new item bought later)."""
    bought = test.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    bought = bought.join(train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    marked = recs.join(bought.withColumn("_hit", F.lit(1)), ["user_id", "item_id"], "left")
    per_user = marked.groupBy("primary_model", "user_id").agg(
        F.count(F.lit(1)).alias("_recs"), F.coalesce(F.sum("_hit"), F.lit(0)).alias("_hits")
    )
    users = recs.select("primary_model", "user_id").distinct()
    relevant = users.join(bought, "user_id").groupBy("primary_model", "user_id").agg(F.count(F.lit(1)).alias("_rel"))
    j = per_user.join(relevant, ["primary_model", "user_id"], "left")
    return j.groupBy("primary_model").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(F.when(F.col("_hits") > 0, 1.0).otherwise(0.0)).alias("hit_rate"),
        (F.sum("_hits") / F.sum("_recs")).alias("precision"),
        F.try_divide(F.sum("_hits").cast("double"), F.sum("_rel")).alias("recall"),
    )
