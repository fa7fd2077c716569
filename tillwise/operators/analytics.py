"""Descriptive and basket analytics over the analytics input
(``drop_zero_price_items``), mostly per cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.exprs import nan_to_null, null_count, round_half_up
from tillwise.functions.materialize import materialize
from tillwise.functions.ranks import asc, desc, exact_quantiles, ordered_index, top_k
from tillwise.functions.scalars import attach_scalars
from tillwise.operators.cleaning import ANALYTICS_LINES_SQL as _AL
from tillwise.operators.models import shared_products
from tillwise.sources.tables import LINE_COLUMNS

COHORTS = ["loyal", "new"]


def dataset_summary(lines: DataFrame) -> DataFrame:
    """Headline figures per cohort."""
    price = nan_to_null("item_price")
    return (
        lines.groupBy("user_type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("item_id").alias("items"),
            F.count_distinct("ticket_number").alias("tickets"),
            F.min("ticket_datetime").alias("first_datetime"),
            F.max("ticket_datetime").alias("last_datetime"),
            F.min(price).alias("price_min"),
            F.max(price).alias("price_max"),
            F.avg(price).alias("price_mean"),
            F.sum(null_count(LINE_COLUMNS)).alias("null_cells"),
        )
        .select(
            "user_type",
            F.col("lines").cast("bigint"),
            F.col("users").cast("bigint"),
            F.col("items").cast("bigint"),
            F.col("tickets").cast("bigint"),
            "first_datetime",
            "last_datetime",
            F.try_divide(F.col("lines").cast("double"), F.col("users")).alias("lines_per_user"),
            F.try_divide(F.col("lines").cast("double"), F.col("tickets")).alias("lines_per_ticket"),
            "price_min",
            "price_max",
            "price_mean",
            F.col("null_cells").cast("bigint"),
        )
    )


DESCRIBED = ["item_price", "units_sold", "ticket_amount"]


def describe_columns(lines: DataFrame, columns: list[str] = DESCRIBED) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per cohort and column."""
    long = lines.select(
        "user_type",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in columns]
            )
        ).alias("cv"),
    ).select("user_type", "cv.column", "cv.v")
    stats = long.groupBy("user_type", "column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["user_type", "column"], ["p25", "p50", "p75"])
    return stats.join(quartiles, ["user_type", "column"], "left").select(
        "user_type",
        "column",
        F.col("count").cast("bigint"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def basket_sizes(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("ticket_number").isNotNull())
        .groupBy("user_type", "ticket_number")
        .agg(F.count(F.lit(1)).alias("size"))
    )


def histogram(values: DataFrame, value: str, bins: int, by: str = "user_type") -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max per group, the last
    bin closed; every bin appears, empty ones with 0."""
    rng = values.groupBy(by).agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    v, lo = F.col(value), F.col("lo")
    guess = F.floor((v - lo) / width)
    # settle values that sit on a bin edge by the same edges the output reports
    exact = F.when(lo + guess * width > v, guess - 1).when(lo + (guess + 1) * width <= v, guess + 1).otherwise(guess)
    binned = values.join(F.broadcast(rng), by).withColumn(
        "bin",
        F.when(F.col("hi") == lo, F.lit(0)).otherwise(F.least(F.greatest(exact, F.lit(0)), F.lit(bins - 1))).cast("int"),
    )
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(by, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, [by, "bin"], "left")
        .select(
            by,
            F.col("bin").cast("int"),
            (F.col("lo") + F.col("bin") * width).alias("bin_start"),
            F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def basket_size_histogram(lines: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(basket_sizes(lines), "size", bins)


def user_activity(lines: DataFrame) -> DataFrame:
    """Activity per customer and cohort; total_spent sums prices, not price x units."""
    price = nan_to_null("item_price")
    return (
        lines.filter(F.col("user_id").isNotNull())
        .groupBy("user_type", "user_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("ticket_number").alias("tickets"),
            F.sum(price).alias("_spent"),
            F.avg(price).alias("_avg"),
            F.sum("units_sold").alias("total_units"),
            F.count_distinct("item_id").alias("unique_items"),
        )
        .select(
            "user_type",
            "user_id",
            F.col("lines").cast("bigint"),
            F.col("tickets").cast("bigint"),
            round_half_up("_spent", 2).alias("total_spent"),
            round_half_up("_avg", 2).alias("avg_price"),
            F.col("total_units").cast("bigint"),
            F.col("unique_items").cast("bigint"),
        )
    )


def _loyal_items(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("user_type") == "loyal") & F.col("item_id").isNotNull())


def item_activity(lines: DataFrame, top: int = 20) -> DataFrame:
    """The most bought items of the loyal cohort."""
    per_item = _loyal_items(lines).groupBy("item_id").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("units_sold").alias("units"),
        F.avg(nan_to_null("item_price")).alias("_avg"),
    )
    ranked = top_k(per_item, [], [F.col("lines").desc(), F.col("item_id").asc()], top)
    return ranked.select(
        F.col("rank").cast("int"),
        "item_id",
        F.col("buyers").cast("bigint"),
        F.col("lines").cast("bigint"),
        F.col("units").cast("bigint"),
        round_half_up("_avg", 2).alias("avg_price"),
    )


def long_tail(lines: DataFrame, share: float = 0.8) -> DataFrame:
    """Cumulative share of loyal lines by items in descending order."""
    per_item = _loyal_items(lines).groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"))
    ranked = ordered_index(
        per_item, desc("lines") + asc("item_id"), name="rank", running="lines", running_name="_cum"
    )
    total = per_item.agg(F.sum("lines").alias("_total"))
    out = attach_scalars(ranked, total).withColumn("cumulative_share", F.col("_cum") / F.col("_total"))
    below = out.agg(F.count_if(F.col("cumulative_share") < share).alias("items_below_80"))
    return attach_scalars(out, below).select(
        F.col("rank").cast("int"),
        "item_id",
        F.col("lines").cast("bigint"),
        "cumulative_share",
        F.col("items_below_80").cast("bigint"),
    )


def item_overlap(lines: DataFrame) -> DataFrame:
    """Items common to both cohorts and items bought by one cohort only."""
    flags = (
        lines.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.bool_or(F.col("user_type") == "loyal").alias("in_l"),
            F.bool_or(F.col("user_type") == "new").alias("in_n"),
        )
    )
    counts = flags.agg(
        F.count_if(F.col("in_l") & F.col("in_n")).alias("common"),
        F.count_if(F.col("in_l") & ~F.col("in_n")).alias("loyal_only"),
        F.count_if(~F.col("in_l") & F.col("in_n")).alias("new_only"),
        F.count_if(F.col("in_l") | F.col("in_n")).alias("union_items"),
        F.count_if(F.col("in_n")).alias("_new_items"),
    )
    u = F.col("union_items")
    return counts.select(
        F.col("common").cast("bigint"),
        F.col("loyal_only").cast("bigint"),
        F.col("new_only").cast("bigint"),
        u.cast("bigint").alias("union_items"),
        F.try_divide(F.col("common").cast("double"), u).alias("common_share"),
        F.try_divide(F.col("loyal_only").cast("double"), u).alias("loyal_only_share"),
        F.try_divide(F.col("new_only").cast("double"), u).alias("new_only_share"),
        F.try_divide(F.col("common").cast("double"), F.col("_new_items")).alias("common_share_of_new"),
    )


def basket_stats(lines: DataFrame) -> DataFrame:
    """Receipt size and value per cohort. A receipt's value is the amount of
    its line with the smallest (time, amount), nulls last."""
    t, a = F.col("ticket_datetime"), F.col("ticket_amount")
    receipts = (
        lines.filter(F.col("ticket_number").isNotNull())
        .groupBy("user_type", "ticket_number")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.min(F.struct(t.isNull().alias("t_null"), t.alias("t"), a.isNull().alias("a_null"), a.alias("a"))).alias("_first"),
        )
        .withColumn("value", F.col("_first").getField("a"))
    )
    return receipts.groupBy("user_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.avg("size").alias("mean_size"),
        F.percentile(F.col("size").cast("double"), 0.5).alias("median_size"),
        F.avg("value").alias("mean_value"),
    )


# Fixed price bands, upper bounds inclusive.
PRICE_BANDS = [
    (2.0, "Budget ($0-2)"),
    (5.0, "Mid-Low ($2-5)"),
    (10.0, "Mid ($5-10)"),
    (20.0, "Mid-High ($10-20)"),
    (None, "Premium ($20+)"),
]


def price_band(price) -> F.Column:
    expr = None
    for hi, label in PRICE_BANDS:
        if hi is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(price <= hi, F.lit(label))
        else:
            expr = expr.when(price <= hi, F.lit(label))
    return expr


def price_bands(lines: DataFrame) -> DataFrame:
    """Lines per fixed price band and cohort, every band shown."""
    price = nan_to_null("item_price")
    counts = (
        lines.filter(price.isNotNull())
        .groupBy("user_type", price_band(price).alias("band"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    spark = lines.sparkSession
    grid = spark.createDataFrame(
        [(c, label) for c in COHORTS for _, label in PRICE_BANDS],
        T.StructType([T.StructField("user_type", T.StringType()), T.StructField("band", T.StringType())]),
    )
    return grid.join(counts, ["user_type", "band"], "left").select(
        "user_type", "band", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")
    )


def _shared_tickets(items: DataFrame) -> DataFrame:
    """Receipts per unordered pair of items, from one row per (receipt, item)."""
    a = items.select("ticket_number", F.col("item_id").alias("item_a"))
    b = items.select("ticket_number", F.col("item_id").alias("item_b"))
    pairs = a.join(b, "ticket_number").filter(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("tickets"))


def copurchase_pairs(
    lines: DataFrame, top: int = 20, min_basket: int = 2, max_basket: int = 50, first_items: int = 100
) -> DataFrame:
    """Loyal receipts per unordered pair of distinct items, most first. Only receipts of
    ``min_basket`` to ``max_basket`` lines take part.

    A pair shares no more receipts than its rarer item has. The ``first_items`` most
    frequent items are paired first; items with fewer receipts than the last of their
    ``top`` pairs can't be in a better one and form no pairs."""
    base = lines.filter(
        (F.col("user_type") == "loyal") & F.col("item_id").isNotNull() & F.col("ticket_number").isNotNull()
    )
    sizes = base.groupBy("ticket_number").agg(F.count(F.lit(1)).alias("_size"))
    ok = sizes.filter((F.col("_size") >= min_basket) & (F.col("_size") <= max_basket)).select("ticket_number")
    items = materialize(base.join(ok, "ticket_number", "left_semi").select("ticket_number", "item_id").distinct())
    support = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    first = top_k(support, [], [F.col("_n").desc(), F.col("item_id")], first_items).select("item_id")
    order = [F.col("tickets").desc(), F.col("item_a"), F.col("item_b")]
    known = top_k(_shared_tickets(items.join(F.broadcast(first), "item_id", "left_semi")), [], order, top)
    bound = known.agg(F.count_if(F.col("rank") == top), F.min("tickets")).first()
    least = bound[1] if bound[0] else 1
    frequent = items.join(support.filter(F.col("_n") >= least).select("item_id"), "item_id", "left_semi")
    ranked = top_k(_shared_tickets(frequent), [], order, top)
    return ranked.select(F.col("rank").cast("int"), "item_a", "item_b", F.col("tickets").cast("bigint"))


def basket_lift(lines: DataFrame) -> DataFrame:
    """How much more often two items share a loyal receipt than their base rates
    suggest, and how often each comes with the other. Receipts of every size count, and an
    item once per receipt. Large receipts are dealt into tiles, as for co-purchase models."""
    base = lines.filter(
        (F.col("user_type") == "loyal") & F.col("item_id").isNotNull() & F.col("ticket_number").isNotNull()
    )
    items = materialize(base.select("ticket_number", "item_id", F.lit(1).cast("bigint").alias("one")).distinct())
    baskets = items.agg(F.count_distinct("ticket_number").alias("_baskets"))
    support = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = shared_products(items, "ticket_number", "one").select(
        F.col("a").alias("item_a"), F.col("b").alias("item_b"), F.col("product").cast("bigint").alias("tickets")
    )
    for side in "ab":
        pairs = pairs.join(support.select(F.col("item_id").alias(f"item_{side}"), F.col("_n").alias(f"_{side}")), f"item_{side}")
    n, a, b, both = F.col("_baskets"), F.col("_a"), F.col("_b"), F.col("tickets")
    return attach_scalars(pairs, baskets).select(
        "item_a",
        "item_b",
        "tickets",
        (a / n).alias("base_rate_a"),
        (b / n).alias("base_rate_b"),
        (both / a).alias("confidence_ab"),
        (both / b).alias("confidence_ba"),
        (both.cast("double") * n / (a.cast("double") * b)).alias("lift"),
    )


def time_features(lines: DataFrame) -> DataFrame:
    """Add calendar date, hour, English weekday name and 'yyyy-MM' month."""
    t = F.col("ticket_datetime")
    return lines.withColumns(
        {
            "date": F.to_date(t),
            "hour": F.hour(t).cast("int"),
            "day_of_week": F.date_format(t, "EEEE"),
            "month": F.date_format(t, "yyyy-MM"),
        }
    )


def temporal_volume(lines: DataFrame) -> DataFrame:
    """Lines per month, per hour and per weekday and cohort."""
    tf = time_features(lines).filter(F.col("ticket_datetime").isNotNull())
    t = F.col("ticket_datetime")
    long = tf.select(
        "user_type",
        F.explode(
            F.array(
                F.struct(F.lit("month").alias("dimension"), F.col("month").alias("bucket"),
                         (F.year(t) * 100 + F.month(t)).alias("bucket_order")),
                F.struct(F.lit("hour").alias("dimension"), F.col("hour").cast("string").alias("bucket"),
                         F.col("hour").alias("bucket_order")),
                F.struct(F.lit("weekday").alias("dimension"), F.col("day_of_week").alias("bucket"),
                         ((F.dayofweek(t) + 5) % 7 + 1).alias("bucket_order")),
            )
        ).alias("d"),
    ).select("user_type", "d.*")
    return long.groupBy("user_type", "dimension", "bucket", "bucket_order").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    ).select("user_type", "dimension", "bucket", F.col("bucket_order").cast("int"), "lines")


def sparsity(lines: DataFrame) -> DataFrame:
    """Sparsity of the customer by item matrix per cohort."""
    base = lines.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    out = base.groupBy("user_type").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("user_id", "item_id").alias("pairs"),
    )
    possible = F.col("users") * F.col("items")
    return out.select(
        "user_type",
        F.col("users").cast("bigint"),
        F.col("items").cast("bigint"),
        F.col("pairs").cast("bigint"),
        possible.cast("bigint").alias("possible"),
        F.try_divide(F.col("pairs").cast("double"), possible).alias("density"),
        (F.lit(1.0) - F.try_divide(F.col("pairs").cast("double"), possible)).alias("sparsity"),
    )


def _hashed(c: str) -> F.Column:
    """64-bit hash of a non-null value; the sketch itself skips empty strings,
    which are real ids here."""
    return F.when(F.col(c).isNotNull(), F.xxhash64(c))


def approx_dataset_summary(lines: DataFrame, lg_k: int = 21) -> DataFrame:
    """Mergeable HLL sketches of distinct users, items, receipts and pairs per
    cohort; lines are exact. Small counts are exact because the sketch keeps
    exact coupons until it fills."""
    pair = F.when(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull(), F.xxhash64("user_id", "item_id")
    )
    out = lines.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_hashed("user_id"), lg_k)).alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_hashed("item_id"), lg_k)).alias("items"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_hashed("ticket_number"), lg_k)).alias("tickets"),
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).alias("pairs"),
    )
    return out.select("user_type", *[F.col(c).cast("bigint") for c in ["lines", "users", "items", "tickets", "pairs"]])


# Reference SQL (DuckDB) over the input tables registered as views.

_PRICE = "CASE WHEN isnan(item_price) THEN NULL ELSE item_price END"


def _round2(x: str) -> str:
    """Half-up rounding of the shortest decimal form of a double, as Spark's round does."""
    return f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE"

DATASET_SUMMARY_SQL = f"""
SELECT user_type, count(*)::BIGINT AS lines, count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT item_id)::BIGINT AS items,
       count(DISTINCT ticket_number)::BIGINT AS tickets, min(ticket_datetime) AS first_datetime, max(ticket_datetime) AS last_datetime,
       count(*) / nullif(count(DISTINCT user_id), 0)::DOUBLE AS lines_per_user,
       count(*) / nullif(count(DISTINCT ticket_number), 0)::DOUBLE AS lines_per_ticket,
       min({_PRICE}) AS price_min, max({_PRICE}) AS price_max, avg({_PRICE}) AS price_mean,
       sum((pos_number IS NULL)::INT + (ticket_number IS NULL)::INT + (ticket_datetime IS NULL)::INT + (ticket_amount IS NULL)::INT
           + (user_id IS NULL)::INT + (item_id IS NULL)::INT + (units_sold IS NULL)::INT
           + (item_price IS NULL OR isnan(item_price))::INT + (user_type IS NULL)::INT)::BIGINT AS null_cells
FROM ({_AL}) a GROUP BY user_type
"""

ITEM_ACTIVITY_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS rank, item_id, count(DISTINCT user_id)::BIGINT AS buyers,
         count(*)::BIGINT AS lines, sum(units_sold)::BIGINT AS units, {_round2(f'avg({_PRICE})')} AS avg_price
  FROM ({_AL}) a WHERE user_type = 'loyal' AND item_id IS NOT NULL GROUP BY item_id) t
WHERE rank <= 20
"""

ITEM_OVERLAP_SQL = f"""
WITH f AS (SELECT item_id, bool_or(user_type = 'loyal') AS l, bool_or(user_type = 'new') AS n
           FROM ({_AL}) a WHERE item_id IS NOT NULL GROUP BY item_id),
c AS (SELECT count(*) FILTER (WHERE l AND n) AS common, count(*) FILTER (WHERE l AND NOT n) AS loyal_only,
             count(*) FILTER (WHERE n AND NOT l) AS new_only, count(*) AS union_items, count(*) FILTER (WHERE n) AS new_items FROM f)
SELECT common::BIGINT AS common, loyal_only::BIGINT AS loyal_only, new_only::BIGINT AS new_only, union_items::BIGINT AS union_items,
       common / nullif(union_items, 0)::DOUBLE AS common_share, loyal_only / nullif(union_items, 0)::DOUBLE AS loyal_only_share,
       new_only / nullif(union_items, 0)::DOUBLE AS new_only_share, common / nullif(new_items, 0)::DOUBLE AS common_share_of_new
FROM c
"""

PRICE_BANDS_SQL = f"""
WITH b AS (
  SELECT user_type, CASE WHEN item_price <= 2 THEN 'Budget ($0-2)' WHEN item_price <= 5 THEN 'Mid-Low ($2-5)'
                         WHEN item_price <= 10 THEN 'Mid ($5-10)' WHEN item_price <= 20 THEN 'Mid-High ($10-20)'
                         ELSE 'Premium ($20+)' END AS band
  FROM ({_AL}) a WHERE item_price IS NOT NULL AND NOT isnan(item_price)),
g AS (SELECT * FROM (VALUES ('loyal'), ('new')) t(user_type)
      CROSS JOIN (VALUES ('Budget ($0-2)'), ('Mid-Low ($2-5)'), ('Mid ($5-10)'), ('Mid-High ($10-20)'), ('Premium ($20+)')) s(band))
SELECT g.user_type, g.band, count(b.band)::BIGINT AS lines FROM g LEFT JOIN b USING (user_type, band) GROUP BY g.user_type, g.band
"""

SPARSITY_SQL = f"""
SELECT user_type, count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT item_id)::BIGINT AS items,
       count(DISTINCT (user_id, item_id))::BIGINT AS pairs,
       (count(DISTINCT user_id) * count(DISTINCT item_id))::BIGINT AS possible,
       count(DISTINCT (user_id, item_id)) / (count(DISTINCT user_id) * count(DISTINCT item_id))::DOUBLE AS density,
       1 - count(DISTINCT (user_id, item_id)) / (count(DISTINCT user_id) * count(DISTINCT item_id))::DOUBLE AS sparsity
FROM ({_AL}) a WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_type
"""

COPURCHASE_PAIRS_SQL = f"""
WITH base AS (SELECT * FROM ({_AL}) a WHERE user_type = 'loyal' AND item_id IS NOT NULL AND ticket_number IS NOT NULL),
ok AS (SELECT ticket_number FROM base GROUP BY ticket_number HAVING count(*) BETWEEN 2 AND 50),
items AS (SELECT DISTINCT ticket_number, item_id FROM base WHERE ticket_number IN (SELECT ticket_number FROM ok)),
pairs AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS tickets
          FROM items a JOIN items b ON a.ticket_number = b.ticket_number AND a.item_id < b.item_id GROUP BY 1, 2)
SELECT * FROM (SELECT row_number() OVER (ORDER BY tickets DESC, item_a, item_b)::INT AS rank, item_a, item_b, tickets::BIGINT AS tickets
               FROM pairs) t WHERE rank <= 20
"""

TEMPORAL_VOLUME_SQL = f"""
WITH t AS (SELECT user_type, ticket_datetime AS ts FROM ({_AL}) a WHERE ticket_datetime IS NOT NULL)
SELECT user_type, 'month' AS dimension, strftime(ts, '%Y-%m') AS bucket, (year(ts) * 100 + month(ts))::INT AS bucket_order,
       count(*)::BIGINT AS lines FROM t GROUP BY ALL
UNION ALL
SELECT user_type, 'hour', CAST(hour(ts) AS VARCHAR), hour(ts)::INT, count(*)::BIGINT FROM t GROUP BY ALL
UNION ALL
SELECT user_type, 'weekday', strftime(ts, '%A'), isodow(ts)::INT, count(*)::BIGINT FROM t GROUP BY ALL
"""

BASKET_STATS_SQL = f"""
WITH r AS (
  SELECT user_type, ticket_number, count(*) AS size,
         arg_min(ticket_amount, (ticket_datetime IS NULL, ticket_datetime, ticket_amount IS NULL, ticket_amount)) AS value
  FROM ({_AL}) a WHERE ticket_number IS NOT NULL GROUP BY user_type, ticket_number)
SELECT user_type, count(*)::BIGINT AS tickets, avg(size) AS mean_size, quantile_cont(size, 0.5) AS median_size, avg(value) AS mean_value
FROM r GROUP BY user_type
"""

USER_ACTIVITY_SQL = f"""
SELECT user_type, user_id, count(*)::BIGINT AS lines, count(DISTINCT ticket_number)::BIGINT AS tickets,
       {_round2(f'sum({_PRICE})')} AS total_spent, {_round2(f'avg({_PRICE})')} AS avg_price, sum(units_sold)::BIGINT AS total_units,
       count(DISTINCT item_id)::BIGINT AS unique_items
FROM ({_AL}) a WHERE user_id IS NOT NULL GROUP BY user_type, user_id
"""

BASKET_SIZE_HISTOGRAM_SQL = f"""
WITH s AS (SELECT user_type, ticket_number, count(*) AS size FROM ({_AL}) a WHERE ticket_number IS NOT NULL GROUP BY ALL),
r AS (SELECT user_type, min(size)::DOUBLE AS lo, max(size)::DOUBLE AS hi FROM s GROUP BY user_type),
e AS (SELECT r.*, (hi - lo) / 50.0 AS w, b.bin FROM r CROSS JOIN range(50) b(bin)),
c AS (SELECT s.user_type, s.size, r.lo, r.hi, (r.hi - r.lo) / 50.0 AS w FROM s JOIN r USING (user_type)),
binned AS (
  SELECT user_type, CASE WHEN hi = lo THEN 0 ELSE
           least(49, (SELECT count(*) FROM range(1, 50) k(k) WHERE lo + k * w <= size)) END AS bin
  FROM c)
SELECT e.user_type, e.bin::INT AS bin, e.lo + e.bin * e.w AS bin_start,
       CASE WHEN e.bin = 49 THEN e.hi ELSE e.lo + (e.bin + 1) * e.w END AS bin_end,
       count(binned.bin)::BIGINT AS count
FROM e LEFT JOIN binned ON e.user_type = binned.user_type AND e.bin = binned.bin
GROUP BY e.user_type, e.bin, e.lo, e.hi, e.w
"""

DESCRIBE_COLUMNS_SQL = f"""
WITH l AS (
  SELECT user_type, 'item_price' AS "column", CASE WHEN isnan(item_price) THEN NULL ELSE item_price END AS v FROM ({_AL}) a
  UNION ALL SELECT user_type, 'units_sold', units_sold::DOUBLE FROM ({_AL}) a
  UNION ALL SELECT user_type, 'ticket_amount', CASE WHEN isnan(ticket_amount) THEN NULL ELSE ticket_amount END FROM ({_AL}) a)
SELECT user_type, "column", count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY user_type, "column"
"""

LONG_TAIL_SQL = f"""
WITH i AS (SELECT item_id, count(*) AS lines FROM ({_AL}) a WHERE user_type = 'loyal' AND item_id IS NOT NULL GROUP BY item_id),
r AS (SELECT row_number() OVER (ORDER BY lines DESC, item_id) AS rank, item_id, lines,
             sum(lines) OVER (ORDER BY lines DESC, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / sum(lines) OVER ()::DOUBLE AS cumulative_share FROM i)
SELECT rank::INT AS rank, item_id, lines::BIGINT AS lines, cumulative_share,
       (count(*) FILTER (WHERE cumulative_share < 0.8) OVER ())::BIGINT AS items_below_80
FROM r
"""

TIME_FEATURES_SQL = f"""
SELECT *, CAST(ticket_datetime AS DATE) AS date, hour(ticket_datetime)::INT AS hour, strftime(ticket_datetime, '%A') AS day_of_week,
       strftime(ticket_datetime, '%Y-%m') AS month
FROM ({_AL}) a
"""
