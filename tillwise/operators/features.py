"""Features of the cleaned lines: implicit signal, id indices, interactions,
spending segments, serving profiles, repurchase cycles, training-set features
and train/test splits.

Per-user or per-item statistics are computed with a grouped aggregate and
joined back, never with a window partitioned by user or item, so a hot key
(the carrier bag, the shared staff card) is combined map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.config import DEFAULT, Params
from tillwise.functions.exprs import clip, days_between, nan_to_null, round_half_up
from tillwise.functions.materialize import materialize
from tillwise.functions.ranks import asc, desc, exact_quantiles, ordered_index, ts_key
from tillwise.functions.scalars import attach_scalars
from tillwise.operators.cleaning import CLEANED_SQL
from tillwise.sources.tables import LINE_COLUMNS

#: Means per user and item that every executor can hold.
MEANS_SENT = 1 << 20


def training_lines(cleaned: DataFrame) -> DataFrame:
    """Cleaned loyal lines with both ids present."""
    return cleaned.filter(
        (F.col("user_type") == "loyal") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    )


def _log_ratio(x: F.Column, p: Params) -> F.Column:
    """clip(ln(1 + x)): ln(0) is -inf and clips to the floor; below that the
    logarithm is undefined and the result is NaN, as in IEEE arithmetic."""
    return (
        F.when(x > -1, clip(F.log1p(x), p.signal_min, p.signal_max))
        .when(x == -1, F.lit(p.signal_min))
        .otherwise(F.lit(float("nan")))
    )


def implicit_feedback(cleaned: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Implicit preference per training line: price against the user's mean
    price and units against the item's mean units, each log1p-then-clipped.

    Both means come from totals per (user, item) and return to the lines by that pair:
    only the pairs move, and no hot user or item gathers its lines in one task."""
    lines = training_lines(cleaned)
    pairs = lines.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("item_price").alias("_price"), F.sum(F.col("units_sold").cast("double")).alias("_units")
    )
    user_mean = pairs.groupBy("user_id").agg((F.sum("_price") / F.sum("_n")).alias("_um"))
    item_mean = pairs.groupBy("item_id").agg((F.sum("_units") / F.sum("_n")).alias("_im"))
    # With their counts in use, the pairs are read from the same shuffled lines as all else here.
    means = pairs.filter("_n > 0").select("user_id", "item_id").join(user_mean, "user_id").join(item_mean, "item_id")
    return _with_signal(lines.join(means, ["user_id", "item_id"]), LINE_COLUMNS, p)


def _with_signal(lines: DataFrame, columns: list[str], p: Params) -> DataFrame:
    """``columns`` and the signal of lines that hold their user's mean price ``_um`` and
    their item's mean units ``_im``."""
    s = F.when(F.col("_um") > 0, F.col("item_price") / F.col("_um")).otherwise(F.lit(1.0))
    q = F.when(F.col("_im") > 0, F.col("units_sold") / F.col("_im")).otherwise(F.lit(1.0))
    signal = F.pow(_log_ratio(s, p), p.signal_price_exponent) * F.pow(_log_ratio(q, p), p.signal_units_exponent)
    return lines.select(*columns, signal.alias("implicit_signal"))


def stored_feedback(stored: DataFrame, p: Params = DEFAULT, sent: int = MEANS_SENT) -> DataFrame:
    """``implicit_feedback`` of training lines that are stored, with the columns they have.

    Only the means move: they are sent to the lines, which get their signal whenever they
    are read. More than ``sent`` means come to the lines by pair of user and item instead,
    and the lines are stored again with their signal."""
    n = F.count(F.lit(1))
    users = materialize(stored.groupBy("user_id").agg((F.sum("item_price") / n).alias("_um")))
    items = materialize(stored.groupBy("item_id").agg((F.sum(F.col("units_sold").cast("double")) / n).alias("_im")))
    if users.count() + items.count() <= sent:
        lines = stored.join(F.broadcast(users), "user_id").join(F.broadcast(items), "item_id")
        return _with_signal(lines, stored.columns, p)
    pairs = stored.select("user_id", "item_id").distinct().join(users, "user_id").join(items, "item_id")
    return materialize(_with_signal(stored.join(pairs, ["user_id", "item_id"]), stored.columns, p))


def index_ids(signal_lines: DataFrame) -> DataFrame:
    """Dense 0-based indices of users and items in order of first appearance.

    The lines are read once, for the ids of both kinds."""
    both = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in ("user", "item")])
    ids = signal_lines.select("ticket_datetime", F.inline(both))
    first = materialize(ids.groupBy("kind", "id").agg(F.min("ticket_datetime").alias("first_seen")))
    parts = []
    for kind in ("user", "item"):
        seen = first.filter(F.col("kind") == kind).select("id", "first_seen")
        ranked = ordered_index(seen, asc(ts_key("first_seen")) + [F.col("id")], name="idx", start=0)
        parts.append(ranked.select(F.lit(kind).alias("kind"), "id", F.col("idx").cast("int")))
    return parts[0].unionByName(parts[1])


def first_interactions(signal_lines: DataFrame) -> DataFrame:
    """One row per observed (user, item): lines, units, summed signal and the time of
    the first line, from which ``index_ids`` numbers users and items as from the lines."""
    return signal_lines.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum("units_sold").cast("bigint").alias("units_sum"),
        F.sum(nan_to_null("implicit_signal")).alias("signal_sum"),
        F.min("ticket_datetime").alias("ticket_datetime"),
    )


def interactions(signal_lines: DataFrame) -> DataFrame:
    """One row per observed (user, item): lines, units and summed signal."""
    return first_interactions(signal_lines).drop("ticket_datetime")


def interaction_grid(signal_lines: DataFrame, top_users: int = 20, top_items: int = 100) -> DataFrame:
    """Zero-filled wide matrix of line counts for the busiest users and items.
    Its width is bounded by ``top_items``; only the chosen ids reach the driver."""
    from tillwise.functions.ranks import top_k

    users = top_k(
        signal_lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")), [], [F.col("_n").desc(), F.col("user_id")], top_users
    ).select("user_id")
    items = top_k(
        signal_lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")), [], [F.col("_n").desc(), F.col("item_id")], top_items
    )
    item_ids = [r.item_id for r in items.orderBy("rank").select("item_id").collect()]
    cells = (
        signal_lines.join(F.broadcast(users), "user_id", "left_semi")
        .join(F.broadcast(items.select("item_id")), "item_id", "left_semi")
        .groupBy("user_id")
        .pivot("item_id", item_ids)
        .agg(F.count(F.lit(1)))
    )
    return users.join(cells, "user_id", "left").fillna(0)


SEGMENTS = ["small", "low_average", "average", "high"]


def user_mean_prices(cleaned: DataFrame) -> DataFrame:
    """Mean item price per loyal user."""
    return (
        cleaned.filter((F.col("user_type") == "loyal") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.avg("item_price").alias("avg_item_price"))
    )


def segment_thresholds(means: DataFrame) -> DataFrame:
    """One row: exact p25, p50, p75 and the largest of the per-user means."""
    q = exact_quantiles(means, "avg_item_price", [0.25, 0.5, 0.75], names=["p25", "p50", "p75"])
    m = means.agg(F.max("avg_item_price").alias("m"), F.count(F.lit(1)).alias("users"))
    return attach_scalars(q, m)


def segment_of(mean: F.Column) -> F.Column:
    return (
        F.when(mean <= F.col("p25"), F.lit("small"))
        .when(mean <= F.col("p50"), F.lit("low_average"))
        .when(mean <= F.col("p75"), F.lit("average"))
        .otherwise(F.lit("high"))
    )


def spending_segments(cleaned: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Quartile segment of each loyal customer's mean item price."""
    means = user_mean_prices(cleaned)
    th = segment_thresholds(means) if thresholds is None else thresholds
    return attach_scalars(means, th).select("user_id", "avg_item_price", segment_of(F.col("avg_item_price")).alias("segment"))


def _band(segment: str, lo: F.Column, hi: F.Column) -> F.Column:
    return F.struct(F.lit(segment).alias("segment"), lo.cast("double").alias("price_min"), hi.cast("double").alias("price_max"))


def segment_price_bands(
    cleaned: DataFrame, segments: DataFrame | None = None, thresholds: DataFrame | None = None
) -> DataFrame:
    """Price band and user count of each spending segment; 'high' reports the
    largest user mean as its top."""
    th = segment_thresholds(user_mean_prices(cleaned)) if thresholds is None else thresholds
    segs = spending_segments(cleaned, th) if segments is None else segments
    counts = segs.groupBy("segment").agg(F.count(F.lit(1)).alias("user_count"))
    bands = th.select(
        F.inline(
            F.array(
                _band("small", F.lit(0.0), F.col("p25")),
                _band("low_average", F.col("p25"), F.col("p50")),
                _band("average", F.col("p50"), F.col("p75")),
                _band("high", F.col("p75"), F.col("m")),
            )
        )
    )
    return bands.join(counts, "segment", "left").select(
        "segment", "price_min", "price_max", F.coalesce(F.col("user_count"), F.lit(0)).cast("bigint").alias("user_count")
    )


def profile_lines(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines with a user; a user with any loyal line keeps only loyal lines."""
    with_user = cleaned.filter(F.col("user_id").isNotNull())
    loyal_users = with_user.filter(F.col("user_type") == "loyal").select("user_id").distinct()
    loyal_part = with_user.filter(F.col("user_type") == "loyal")
    new_part = with_user.filter(F.col("user_type") != "loyal").join(loyal_users, "user_id", "left_anti")
    return loyal_part.unionByName(new_part.select(*loyal_part.columns))


def user_status(cleaned: DataFrame) -> DataFrame:
    """(user_id, is_loyal) of every customer with a cleaned line: loyal when
    any of their lines is in the loyal cohort."""
    return (
        cleaned.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.bool_or(F.col("user_type") == "loyal").alias("is_loyal"))
    )


def user_profiles(cleaned: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Serving profile of each customer over both cohorts."""
    lines = profile_lines(cleaned)
    prof = lines.groupBy("user_id").agg(
        F.bool_or(F.col("user_type") == "loyal").alias("is_loyal"),
        F.avg("item_price").alias("avg_item_price"),
        F.median("item_price").alias("median_item_price"),
        F.count(F.lit(1)).cast("bigint").alias("total_purchases"),
        F.count_distinct("item_id").cast("bigint").alias("unique_items"),
        F.min("ticket_datetime").alias("first_purchase"),
        F.max("ticket_datetime").alias("last_purchase"),
    )
    segs = (spending_segments(cleaned) if segments is None else segments).select("user_id", F.col("segment").alias("_seg"))
    return prof.join(segs, "user_id", "left").select(
        "user_id",
        "is_loyal",
        "avg_item_price",
        "median_item_price",
        "total_purchases",
        "unique_items",
        F.when(F.col("is_loyal"), F.col("_seg")).otherwise(F.lit("average")).alias("segment"),
        "first_purchase",
        "last_purchase",
    )


def user_items(cleaned: DataFrame) -> DataFrame:
    """Latest purchase time of every item each customer bought."""
    return (
        profile_lines(cleaned)
        .filter(F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.max("ticket_datetime").alias("last_purchase"))
    )


def purchase_gaps(signal_lines: DataFrame) -> DataFrame:
    """Whole-day gaps between consecutive lines of each (user, item).

    A (user, item) pair can be hot, so the lines are split by calendar day:
    gaps inside a day come from a window partitioned by (user, item, day), and
    the gap across days from the first line of a day to the last line of the
    previous active day, found on the small per-day summary."""
    lines = signal_lines.filter(F.col("ticket_datetime").isNotNull()).select(
        "user_id", "item_id", "ticket_datetime", F.to_date("ticket_datetime").alias("_day")
    )
    w = Window.partitionBy("user_id", "item_id", "_day").orderBy("ticket_datetime")
    inside = (
        lines.withColumn("_prev", F.lag("ticket_datetime").over(w))
        .filter(F.col("_prev").isNotNull())
        .select("item_id", days_between("_prev", "ticket_datetime").alias("gap"))
    )
    days = lines.groupBy("user_id", "item_id", "_day").agg(
        F.min("ticket_datetime").alias("_first"), F.max("ticket_datetime").alias("_last")
    )
    wd = Window.partitionBy("user_id", "item_id").orderBy("_day")
    across = (
        days.withColumn("_prev_last", F.lag("_last").over(wd))
        .filter(F.col("_prev_last").isNotNull())
        .select("item_id", days_between("_prev_last", "_first").alias("gap"))
    )
    return inside.unionByName(across)


def repurchase_cycles(signal_lines: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Typical days between repeat purchases of each item by one customer;
    items without a repeat get the default cycle and sample size 0."""
    gaps = purchase_gaps(signal_lines)
    stats = gaps.groupBy("item_id").agg(
        F.avg("gap").alias("avg_cycle_days"),
        F.percentile(F.col("gap").cast("double"), 0.5).alias("median_cycle_days"),
        F.min("gap").cast("double").alias("min_cycle_days"),
        F.max("gap").cast("double").alias("max_cycle_days"),
        F.count(F.lit(1)).cast("bigint").alias("sample_size"),
    )
    items = signal_lines.filter(F.col("ticket_datetime").isNotNull()).select("item_id").distinct()
    d = F.lit(p.default_cycle_days)
    return items.join(stats, "item_id", "left").select(
        "item_id",
        F.coalesce("avg_cycle_days", d).alias("avg_cycle_days"),
        F.coalesce("median_cycle_days", d).alias("median_cycle_days"),
        F.coalesce("min_cycle_days", d).alias("min_cycle_days"),
        F.coalesce("max_cycle_days", d).alias("max_cycle_days"),
        F.coalesce("sample_size", F.lit(0)).cast("bigint").alias("sample_size"),
    )


def _tier(value: str, low: str, mid: str, high: str) -> F.Column:
    v = F.col(value)
    return F.when(v <= F.col("p33"), F.lit(low)).when(v >= F.col("p67"), F.lit(high)).otherwise(F.lit(mid))


def user_features(cleaned: DataFrame) -> DataFrame:
    """Training-set user features over both cohorts."""
    base = cleaned.filter(F.col("user_id").isNotNull())
    per_user = base.groupBy("user_id").agg(
        round_half_up(F.avg("item_price"), 4).alias("avg_item_price"),
        round_half_up(F.median("item_price"), 4).alias("median_item_price"),
        round_half_up(F.stddev_samp("item_price"), 4).alias("std_item_price"),
        round_half_up(F.min("item_price"), 4).alias("min_item_price"),
        round_half_up(F.max("item_price"), 4).alias("max_item_price"),
        F.count_distinct("item_id").cast("bigint").alias("unique_items"),
        F.count_distinct("ticket_number").cast("bigint").alias("num_transactions"),
        F.sum("units_sold").cast("bigint").alias("total_units"),
        F.min("ticket_datetime").alias("first_purchase"),
        F.max("ticket_datetime").alias("last_purchase"),
    )
    # The thresholds read the customers again, not the lines behind them.
    feats = materialize(per_user)
    th = attach_scalars(
        exact_quantiles(feats, "avg_item_price", [0.33, 0.67], names=["p33", "p67"]),
        feats.agg(F.max("last_purchase").alias("_latest")),
    )
    out = attach_scalars(feats, th)
    return out.select(
        "user_id",
        "avg_item_price",
        "median_item_price",
        "std_item_price",
        "min_item_price",
        "max_item_price",
        "unique_items",
        "num_transactions",
        "total_units",
        "first_purchase",
        "last_purchase",
        _tier("avg_item_price", "Frugal", "Normal", "Big Spender").alias("spending_segment"),
        days_between("last_purchase", "_latest").alias("days_since_last"),
    )


def item_features(cleaned: DataFrame) -> DataFrame:
    """Training-set item features over both cohorts."""
    base = cleaned.filter(F.col("item_id").isNotNull())
    per_item = base.groupBy("item_id").agg(
        round_half_up(F.avg("item_price"), 4).alias("avg_price"),
        round_half_up(F.stddev_samp("item_price"), 4).alias("std_price"),
        round_half_up(F.min("item_price"), 4).alias("min_price"),
        round_half_up(F.max("item_price"), 4).alias("max_price"),
        F.count_distinct("user_id").cast("bigint").alias("unique_buyers"),
        F.count_distinct("ticket_number").cast("bigint").alias("num_transactions"),
        F.sum("units_sold").cast("bigint").alias("total_units_sold"),
        F.min("ticket_datetime").alias("first_sold"),
        F.max("ticket_datetime").alias("last_sold"),
    )
    # The thresholds and maxima read the items again, not the lines behind them.
    feats = materialize(per_item)
    scal = feats.agg(F.max("total_units_sold").alias("_max_units"), F.max("last_sold").alias("_latest"))
    th = attach_scalars(exact_quantiles(feats, "avg_price", [0.33, 0.67], names=["p33", "p67"]), scal)
    out = attach_scalars(feats, th).withColumn("days_since_sold", days_between("last_sold", "_latest"))
    max_days = out.agg(F.max("days_since_sold").alias("_max_days"))
    out = attach_scalars(out, max_days)
    pop = F.when(F.col("_max_units") > 0, F.col("total_units_sold") / F.col("_max_units")).otherwise(F.lit(0.0))
    rec = F.when(F.col("_max_days") > 0, F.lit(1.0) - F.col("days_since_sold") / F.col("_max_days")).otherwise(
        F.when(F.col("days_since_sold").isNotNull(), F.lit(1.0))
    )
    return out.select(
        "item_id",
        "avg_price",
        "std_price",
        "min_price",
        "max_price",
        "unique_buyers",
        "num_transactions",
        "total_units_sold",
        "first_sold",
        "last_sold",
        _tier("avg_price", "Budget", "Mid-Range", "Premium").alias("price_segment"),
        round_half_up(pop, 4).alias("popularity_score"),
        "days_since_sold",
        round_half_up(rec, 4).alias("recency_score"),
    )


def item_catalog(cleaned: DataFrame) -> DataFrame:
    """Catalog of every item sold in either cohort with a line-count popularity."""
    cat = cleaned.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count_distinct("user_id").cast("bigint").alias("unique_buyers"),
        F.count(F.lit(1)).cast("bigint").alias("purchase_count"),
        F.sum("units_sold").cast("bigint").alias("total_units"),
        F.avg("item_price").alias("avg_price"),
        F.min("item_price").alias("min_price"),
        F.max("item_price").alias("max_price"),
    )
    return with_line_popularity(cat)


def with_line_popularity(cat: DataFrame) -> DataFrame:
    """Add each item's share of the most lines that any item has."""
    top = cat.agg(F.max("purchase_count").alias("_max"))
    return attach_scalars(cat, top).withColumn(
        "popularity_score", F.col("purchase_count") / F.col("_max")
    ).drop("_max")


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Number of items, their price range, and the mean of their mean prices."""
    return catalog.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.avg("avg_price").alias("avg_price"),
    )


def presence_interactions(lines: DataFrame) -> DataFrame:
    """Who has bought what, however often: one row with value 1 per customer and item."""
    known = lines.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return known.select("user_id", "item_id").distinct().withColumn("value", F.lit(1))


def _line_key() -> list[F.Column]:
    keys = asc(ts_key("ticket_datetime"))
    for c in LINE_COLUMNS:
        if c == "ticket_datetime":
            continue
        keys += asc(c)
    return keys


def _first_share(lines: DataFrame, coarse: F.Column, key: list[F.Column], share: str, up: bool) -> DataFrame:
    """Add ``_first``: whether a line is among the first ``share`` of all lines by
    ``key``, rounded up or down. ``coarse`` is a number that never falls along the
    order (null last). Lines are counted by it, and only those where the cut
    falls are ordered."""
    lines = lines.withColumn("_c", coarse)
    counts = lines.groupBy("_c").agg(F.count(F.lit(1)).alias("_n"))
    ordered = materialize(ordered_index(counts, asc("_c"), running="_n", running_name="_to"))
    total = ordered.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    wanted = int((Decimal(total) * Decimal(share)).to_integral_value(ROUND_CEILING if up else ROUND_FLOOR))
    cut = ordered.filter(F.col("_to") > wanted).orderBy("_to").first()
    if cut is None:
        return lines.withColumn("_first", F.lit(True)).drop("_c")
    at = F.col("_c").eqNullSafe(F.lit(cut["_c"]).cast("bigint"))
    before = F.col("_c") < cut["_c"] if cut["_c"] is not None else F.col("_c").isNotNull()
    split = ordered_index(lines.filter(at), key, name="_pos", start=cut["_to"] - cut["_n"])
    rest = lines.filter(~at).withColumn("_first", F.coalesce(before, F.lit(False)))
    return rest.unionByName(split.withColumn("_first", F.col("_pos") < wanted).drop("_pos")).drop("_c")


def time_split(cleaned: DataFrame, test_size: float = 0.2) -> DataFrame:
    """The first floor((1 - test_size) N) lines by time (then all other columns)
    are 'train', the rest 'test'. The cut is by row."""
    cut = _first_share(cleaned, ts_key("ticket_datetime"), _line_key(), repr(1.0 - test_size), up=False)
    return cut.select(*LINE_COLUMNS, F.when(F.col("_first"), "train").otherwise("test").alias("split"))


def random_split(cleaned: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded random split with exactly ceil(test_size N) test lines. The order
    is a seeded hash of the line's values, so it is the same on every run
    whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in LINE_COLUMNS])
    cut = _first_share(cleaned, F.shiftright(h, 44), [h, *_line_key()], repr(test_size), up=True)
    return cut.select(*LINE_COLUMNS, F.when(F.col("_first"), "test").otherwise("train").alias("split"))


def approx_quantiles(values: DataFrame, value: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from a mergeable sketch (rank error at most
    1 / accuracy of the rows), one row per quantile, with the exact row count."""
    out = values.agg(
        F.percentile_approx(value, qs, accuracy).alias("_v"), F.count(F.lit(1)).cast("bigint").alias("users")
    )
    return out.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("_v").alias("value"))),
        "users",
    )


# Reference SQL (DuckDB) over the input tables registered as views.

IMPLICIT_FEEDBACK_SQL = f"""
WITH l AS (SELECT * FROM ({CLEANED_SQL}) c WHERE user_type = 'loyal' AND user_id IS NOT NULL AND item_id IS NOT NULL),
j AS (SELECT l.*, avg(item_price) OVER (PARTITION BY user_id) AS um, avg(units_sold) OVER (PARTITION BY item_id) AS im FROM l),
r AS (SELECT *, CASE WHEN um > 0 THEN item_price / um ELSE 1.0 END AS s, CASE WHEN im > 0 THEN units_sold / im ELSE 1.0 END AS q FROM j)
SELECT pos_number, ticket_number, ticket_datetime, ticket_amount, user_id, item_id, units_sold, item_price, user_type,
       sqrt(CASE WHEN s > -1 THEN least(greatest(ln(1 + s), 0.1), 5.0) WHEN s = -1 THEN 0.1 ELSE 'nan'::DOUBLE END)
       * sqrt(CASE WHEN q > -1 THEN least(greatest(ln(1 + q), 0.1), 5.0) WHEN q = -1 THEN 0.1 ELSE 'nan'::DOUBLE END)
       AS implicit_signal
FROM r
"""

INTERACTIONS_SQL = f"""
SELECT user_id, item_id, count(*)::BIGINT AS line_count, sum(units_sold)::BIGINT AS units_sum,
       sum(CASE WHEN isnan(implicit_signal) THEN NULL ELSE implicit_signal END) AS signal_sum
FROM ({IMPLICIT_FEEDBACK_SQL}) f GROUP BY user_id, item_id
"""

USER_ITEMS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEANED_SQL}) x WHERE user_id IS NOT NULL),
loyal AS (SELECT DISTINCT user_id FROM c WHERE user_type = 'loyal'),
kept AS (SELECT * FROM c WHERE user_type = 'loyal' OR user_id NOT IN (SELECT user_id FROM loyal))
SELECT user_id, item_id, max(ticket_datetime) AS last_purchase FROM kept WHERE item_id IS NOT NULL GROUP BY user_id, item_id
"""

ITEM_CATALOG_SQL = f"""
WITH c AS (SELECT item_id, count(DISTINCT user_id)::BIGINT AS unique_buyers, count(*)::BIGINT AS purchase_count,
                  sum(units_sold)::BIGINT AS total_units, avg(item_price) AS avg_price, min(item_price) AS min_price,
                  max(item_price) AS max_price
           FROM ({CLEANED_SQL}) x WHERE item_id IS NOT NULL GROUP BY item_id)
SELECT *, purchase_count / (SELECT max(purchase_count) FROM c)::DOUBLE AS popularity_score FROM c
"""

SPENDING_SEGMENTS_SQL = f"""
WITH m AS (SELECT user_id, avg(item_price) AS avg_item_price FROM ({CLEANED_SQL}) x
           WHERE user_type = 'loyal' AND user_id IS NOT NULL GROUP BY user_id),
q AS (SELECT quantile_cont(avg_item_price, 0.25) AS p25, quantile_cont(avg_item_price, 0.5) AS p50,
             quantile_cont(avg_item_price, 0.75) AS p75 FROM m)
SELECT user_id, avg_item_price,
       CASE WHEN avg_item_price <= p25 THEN 'small' WHEN avg_item_price <= p50 THEN 'low_average'
            WHEN avg_item_price <= p75 THEN 'average' ELSE 'high' END AS segment
FROM m CROSS JOIN q
"""

USER_DIRECTORY_SQL = f"""
WITH u AS (SELECT user_id, CASE WHEN bool_or(user_type = 'loyal') THEN 'loyal' ELSE 'new' END AS user_type
           FROM ({CLEANED_SQL}) x WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT user_type, row_number() OVER (PARTITION BY user_type ORDER BY user_id COLLATE "C")::INT AS rank, user_id,
             (count(*) OVER (PARTITION BY user_type))::BIGINT AS users_in_cohort FROM u)
SELECT * FROM r WHERE rank <= 100
"""

REPURCHASE_CYCLES_SQL = f"""
WITH l AS (SELECT user_id, item_id, ticket_datetime AS t FROM ({IMPLICIT_FEEDBACK_SQL}) f WHERE ticket_datetime IS NOT NULL),
g AS (SELECT item_id, floor(date_diff('microsecond', lag(t) OVER (PARTITION BY user_id, item_id ORDER BY t), t) / 86400000000.0) AS gap
      FROM l),
s AS (SELECT item_id, avg(gap) AS a, quantile_cont(gap, 0.5) AS m, min(gap) AS lo, max(gap) AS hi, count(gap) AS n
      FROM g WHERE gap IS NOT NULL GROUP BY item_id),
i AS (SELECT DISTINCT item_id FROM l)
SELECT i.item_id, coalesce(a, 30.0) AS avg_cycle_days, coalesce(m, 30.0) AS median_cycle_days,
       coalesce(lo, 30.0)::DOUBLE AS min_cycle_days, coalesce(hi, 30.0)::DOUBLE AS max_cycle_days,
       coalesce(n, 0)::BIGINT AS sample_size
FROM i LEFT JOIN s USING (item_id)
"""

SEGMENT_PRICE_BANDS_SQL = f"""
WITH m AS (SELECT user_id, avg(item_price) AS v FROM ({CLEANED_SQL}) x WHERE user_type = 'loyal' AND user_id IS NOT NULL GROUP BY user_id),
q AS (SELECT quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS mx FROM m),
s AS (SELECT CASE WHEN v <= p25 THEN 'small' WHEN v <= p50 THEN 'low_average' WHEN v <= p75 THEN 'average' ELSE 'high' END AS segment
      FROM m CROSS JOIN q),
b AS (SELECT 'small' AS segment, 0.0::DOUBLE AS price_min, p25 AS price_max FROM q
      UNION ALL SELECT 'low_average', p25, p50 FROM q
      UNION ALL SELECT 'average', p50, p75 FROM q
      UNION ALL SELECT 'high', p75, mx FROM q)
SELECT b.segment, b.price_min, b.price_max, count(s.segment)::BIGINT AS user_count
FROM b LEFT JOIN s USING (segment) GROUP BY b.segment, b.price_min, b.price_max
"""
