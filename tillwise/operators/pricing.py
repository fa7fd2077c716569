"""Price analytics of the loyal cohort: price variation per item, monthly
price periods, price-versus-units statistics and per-item elasticity.

Rank statistics (Spearman, Kruskal-Wallis) are computed from distinct values
with their counts, so the ranking work grows with the number of distinct
prices and units, not with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.exprs import nan_to_null, round_half_up
from tillwise.functions.ranks import exact_quantiles, mid_ranks, top_k
from tillwise.functions.scalars import attach_scalars
from tillwise.functions.stats import chi_square_survival, correlation_p_value, pearson
from tillwise.operators.cleaning import ANALYTICS_LINES_SQL as _AL


def loyal_priced_lines(lines: DataFrame) -> DataFrame:
    """Loyal analytics lines with an item and a real price."""
    return lines.filter(
        (F.col("user_type") == "loyal")
        & F.col("item_id").isNotNull()
        & F.col("item_price").isNotNull()
        & ~F.isnan("item_price")
    )


def price_unit_lines(lines: DataFrame) -> DataFrame:
    """Loyal analytics lines with a real price and units."""
    return lines.filter(
        (F.col("user_type") == "loyal")
        & F.col("item_price").isNotNull()
        & ~F.isnan("item_price")
        & F.col("units_sold").isNotNull()
    ).select(F.col("item_price").alias("price"), F.col("units_sold").cast("double").alias("units"), "item_id")


def price_variation(lines: DataFrame, min_lines: int = 5) -> DataFrame:
    """Price statistics and class per loyal item with at least ``min_lines`` lines."""
    per_item = loyal_priced_lines(lines).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.min("item_price").alias("min_price"),
        F.max("item_price").alias("max_price"),
        F.avg("item_price").alias("mean_price"),
        F.stddev_samp("item_price").alias("std_price"),
    )
    out = per_item.filter(F.col("purchase_count") >= min_lines).withColumns(
        {
            "price_range": F.col("max_price") - F.col("min_price"),
            "price_cv": F.when(F.col("mean_price") == 0, F.lit(0.0)).otherwise(
                F.try_divide(F.col("std_price"), F.col("mean_price"))
            ),
        }
    )
    ptype = (
        F.when(F.col("price_range") == 0, F.lit("Fixed"))
        .when(F.col("price_cv") < 0.1, F.lit("Low Variation"))
        .otherwise(F.lit("Variable"))
    )
    return out.select(
        "item_id",
        F.col("purchase_count").cast("bigint"),
        "min_price",
        "max_price",
        "mean_price",
        "std_price",
        "price_range",
        "price_cv",
        ptype.alias("price_type"),
    )


def price_trends(lines: DataFrame, variation: DataFrame, top: int = 6) -> DataFrame:
    """Monthly mean price of the ``top`` items with the highest price CV."""
    chosen = top_k(variation, [], [F.col("price_cv").desc_nulls_last(), F.col("item_id")], top).select("item_id")
    base = loyal_priced_lines(lines).filter(F.col("ticket_datetime").isNotNull())
    return (
        base.join(F.broadcast(chosen), "item_id", "left_semi")
        .groupBy("item_id", F.date_format("ticket_datetime", "yyyy-MM").alias("month"))
        .agg(F.avg("item_price").alias("avg_price"), F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def price_periods(lines: DataFrame) -> DataFrame:
    """Label each month Low, Normal or High by its rounded mean price against
    the mean and sample std of all rounded monthly means."""
    real_price = F.col("item_price").isNotNull() & ~F.isnan("item_price")
    base = lines.filter((F.col("user_type") == "loyal") & real_price & F.col("ticket_datetime").isNotNull())
    months = base.groupBy(F.date_format("ticket_datetime", "yyyy-MM").alias("month")).agg(
        round_half_up(F.avg("item_price"), 2).alias("avg_price"),
        round_half_up(F.percentile("item_price", 0.5), 2).alias("median_price"),
        round_half_up(F.stddev_samp("item_price"), 2).alias("std_price"),
        F.count_distinct("ticket_number").cast("bigint").alias("tickets"),
    )
    overall = months.agg(F.avg("avg_price").alias("_m"), F.stddev_samp("avg_price").alias("_s"))
    out = attach_scalars(months, overall)
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    label = (
        F.when(F.col("_s").isNull(), F.lit("Normal"))
        .when(F.col("avg_price") < F.col("_m") - 0.5 * s, F.lit("Low"))
        .when(F.col("avg_price") > F.col("_m") + 0.5 * s, F.lit("High"))
        .otherwise(F.lit("Normal"))
    )
    return out.select("month", "avg_price", "median_price", "std_price", "tickets", label.alias("period_type"))


def most_variable_items(variation: DataFrame, top: int = 20) -> DataFrame:
    """The items whose prices vary most."""
    ranked = top_k(variation, [], [F.col("price_cv").desc(), F.col("item_id")], top)
    columns = ["item_id", "purchase_count", "min_price", "max_price", "mean_price", "std_price", "price_cv"]
    return ranked.select(F.col("rank").cast("int"), *columns)


def price_period_counts(periods: DataFrame) -> DataFrame:
    """Number of months of low, normal and high prices; each kind has a row."""
    count = lambda kind: F.struct(F.lit(kind).alias("period_type"), F.count_if(F.col("period_type") == kind).alias("months"))
    return periods.agg(F.array(*map(count, ["Low", "Normal", "High"])).alias("_kinds")).select(F.inline("_kinds"))


def price_variation_summary(variation: DataFrame) -> DataFrame:
    """Count and share per price class with overall CV and range figures."""
    overall = variation.agg(
        F.count(F.lit(1)).alias("_all"),
        F.avg("price_cv").alias("mean_cv"),
        F.max("price_range").alias("max_range"),
        F.avg("price_range").alias("mean_range"),
    )
    overall = attach_scalars(overall, exact_quantiles(variation, "price_cv", [0.5], names=["median_cv"]))
    per_type = variation.groupBy("price_type").agg(F.count(F.lit(1)).alias("items"))
    return attach_scalars(per_type, overall).select(
        "price_type",
        F.col("items").cast("bigint"),
        (F.col("items") / F.col("_all")).alias("share"),
        "mean_cv",
        "median_cv",
        "max_range",
        "mean_range",
    )


def price_units_pearson(lines: DataFrame) -> DataFrame:
    """Pearson r of price and units over loyal lines, with its two-sided p-value."""
    pu = price_unit_lines(lines)
    out = pu.agg(F.count(F.lit(1)).alias("n"), pearson("price", "units").alias("r"))
    return out.select(F.col("n").cast("bigint"), "r", correlation_p_value("r", "n").alias("p_value"))


def _ranked_pairs(pu: DataFrame) -> DataFrame:
    """Distinct (price, units) pairs with their counts and the average rank of
    each value over all lines."""
    pairs = pu.groupBy("price", "units").agg(F.count(F.lit(1)).alias("cnt"))
    pr = mid_ranks(pairs.groupBy("price").agg(F.sum("cnt").alias("cnt")), "price", name="rp")
    ur = mid_ranks(pairs.groupBy("units").agg(F.sum("cnt").alias("cnt")), "units", name="ru")
    return pairs.join(pr.select("price", "rp"), "price").join(ur.select("units", "ru"), "units")


def price_units_spearman(lines: DataFrame) -> DataFrame:
    """Spearman rank correlation of price and units over loyal lines, with its p-value.

    Ranks are centred on their known mean (n + 1) / 2 before the moments are
    summed, so the sums stay small and free of cancellation."""
    rp = _ranked_pairs(price_unit_lines(lines))
    n_all = rp.agg(F.sum("cnt").alias("n"))
    c = attach_scalars(rp, n_all)
    mid = (F.col("n") + F.lit(1)) / F.lit(2.0)
    x, y, w = F.col("rp") - mid, F.col("ru") - mid, F.col("cnt").cast("double")
    m = c.agg(
        F.first("n").alias("n"),
        F.sum(w * x * x).alias("vx"),
        F.sum(w * y * y).alias("vy"),
        F.sum(w * x * y).alias("cxy"),
    )
    rho = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    out = m.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), rho.alias("rho"))
    return out.select("n", "rho", correlation_p_value("rho", "n").alias("p_value"))


QUARTILE_LABELS = ["Q1 (Lowest)", "Q2", "Q3", "Q4 (Highest)"]


def with_price_quartile(pu: DataFrame) -> DataFrame:
    """Right-closed price quartile 1..4 from the exact 25/50/75th percentiles."""
    edges = pu.agg(F.percentile("price", [0.25, 0.5, 0.75]).alias("_edges"))
    q = F.lit(1) + F.size(F.filter(F.col("_edges"), lambda e: e < F.col("price")))
    return attach_scalars(pu, edges).withColumn("quartile", q.cast("int")).drop("_edges")


def price_quartile_volume(lines: DataFrame) -> DataFrame:
    """Units sold and price range within each price quartile of loyal lines."""
    pq = with_price_quartile(price_unit_lines(lines))
    labels = F.array(*[F.lit(x) for x in QUARTILE_LABELS])
    return pq.groupBy("quartile").agg(
        round_half_up(F.avg("units"), 2).alias("units_mean"),
        F.sum("units").cast("bigint").alias("units_sum"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        round_half_up(F.avg("price"), 2).alias("price_mean"),
        round_half_up(F.min("price"), 2).alias("price_min"),
        round_half_up(F.max("price"), 2).alias("price_max"),
    ).select(F.element_at(labels, F.col("quartile")).alias("price_quartile"), "units_mean", "units_sum", "lines",
             "price_mean", "price_min", "price_max")


def price_units_kruskal(lines: DataFrame) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H of units across price quartiles, with the
    chi-square p-value."""
    pq = with_price_quartile(price_unit_lines(lines))
    cells = pq.groupBy("quartile", "units").agg(F.count(F.lit(1)).alias("cnt"))
    ranks = mid_ranks(cells.groupBy("units").agg(F.sum("cnt").alias("cnt")), "units", name="ru")
    ties = ranks.agg(F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("_ties"))
    groups = (
        cells.join(ranks.select("units", "ru"), "units")
        .groupBy("quartile")
        .agg(F.sum("cnt").alias("ng"), F.sum(F.col("cnt") * F.col("ru")).alias("rg"))
    )
    tot = groups.agg(
        F.sum("ng").alias("n"),
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("rg") * F.col("rg") / F.col("ng")).alias("_s"),
    )
    out = attach_scalars(tot, ties)
    n = F.col("n").cast("double")
    raw_h = F.lit(12.0) / (n * (n + 1)) * F.col("_s") - 3 * (n + 1)
    corr = F.lit(1.0) - F.col("_ties") / (n * n * n - n)
    h = F.when((F.col("groups") >= 2) & (corr > 0), raw_h / corr)
    out = out.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("groups"), F.lit(0)).cast("int").alias("groups"),
        h.alias("h_statistic"),
    )
    p = chi_square_survival("h_statistic", F.col("groups") - 1)
    return out.select("n", "groups", "h_statistic", p.alias("p_value"), (p < 0.05).alias("significant"))


def price_units_trend(lines: DataFrame) -> DataFrame:
    """Least-squares line of units on price over all loyal lines."""
    pu = price_unit_lines(lines)
    out = pu.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("price").alias("_vx"),
        F.covar_pop("price", "units").alias("_cxy"),
        F.avg("price").alias("_mx"),
        F.avg("units").alias("_my"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("_cxy") / F.col("_vx"))
    return out.select(
        F.col("n").cast("bigint"), slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept")
    )


PRICE_EDGES = [0, 2, 5, 10, 20, 100]
UNIT_EDGES = [0, 1, 2, 3, 5, 100]


def _bin(c: F.Column, edges: list[int]) -> F.Column:
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        label = F.lit(f"({lo}, {hi}]")
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def price_units_crosstab(lines: DataFrame) -> DataFrame:
    """Row percentages of unit bins within fixed right-closed price bins."""
    pu = price_unit_lines(lines)
    binned = pu.select(_bin(F.col("price"), PRICE_EDGES).alias("price_bin"), _bin(F.col("units"), UNIT_EDGES).alias("units_bin"))
    binned = binned.filter(F.col("price_bin").isNotNull() & F.col("units_bin").isNotNull())
    counts = binned.groupBy("price_bin", "units_bin").agg(F.count(F.lit(1)).alias("lines"))
    unit_labels = [f"({lo}, {hi}]" for lo, hi in zip(UNIT_EDGES[:-1], UNIT_EDGES[1:])]
    present_units = counts.select("units_bin").distinct()
    grid = (
        counts.select("price_bin")
        .distinct()
        .select("price_bin", F.explode(F.array(*[F.lit(x) for x in unit_labels])).alias("units_bin"))
        .join(present_units, "units_bin", "left_semi")
    )
    full = grid.join(counts, ["price_bin", "units_bin"], "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    )
    totals = full.groupBy("price_bin").agg(F.sum("lines").alias("_tot"))
    return full.join(totals, "price_bin").select(
        "price_bin", "units_bin", "lines", (100.0 * F.col("lines") / F.col("_tot")).alias("row_pct")
    )


def item_elasticity(lines: DataFrame, variation: DataFrame, min_lines: int = 10) -> DataFrame:
    """Elasticity estimate r * cv(units) / cv(price) per loyal item with variable prices."""
    variable = variation.filter(F.col("price_type") == "Variable").select("item_id")
    # Lines are added up before items are chosen, so that a hot item's lines don't meet in one task.
    pu = price_unit_lines(lines).filter(F.col("item_id").isNotNull())
    per_item = pu.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("num_purchases"),
        F.avg("price").alias("avg_price"),
        (F.max("price") - F.min("price")).alias("price_range"),
        F.avg("units").alias("avg_units"),
        F.stddev_samp("price").alias("_sp"),
        F.stddev_samp("units").alias("_su"),
        pearson("price", "units").alias("correlation"),
    )
    kept = per_item.join(variable, "item_id", "left_semi").filter(
        (F.col("num_purchases") >= min_lines) & (F.col("price_range") >= 0.1) & (F.col("_sp") > 0) & (F.col("_su") > 0)
    )
    cv_p = F.try_divide(F.col("_sp"), F.col("avg_price"))
    cv_u = F.when(F.col("avg_units") <= 0, F.lit(0.0)).otherwise(F.try_divide(F.col("_su"), F.col("avg_units")))
    e = F.try_divide(F.col("correlation") * cv_u, cv_p)
    etype = (
        F.when(F.col("elasticity_estimate") < -0.3, F.lit("Price Sensitive (Elastic)"))
        .when(F.col("elasticity_estimate") > 0.3, F.lit("Price Insensitive"))
        .otherwise(F.lit("Neutral"))
    )
    return (
        kept.withColumn("elasticity_estimate", e)
        .withColumn("p_value", correlation_p_value("correlation", "num_purchases"))
        .select(
            "item_id",
            F.col("num_purchases").cast("bigint"),
            "avg_price",
            "price_range",
            "avg_units",
            "correlation",
            "p_value",
            "elasticity_estimate",
            etype.alias("elasticity_type"),
        )
    )


def elasticity_summary(elasticity: DataFrame) -> DataFrame:
    overall = elasticity.agg(
        F.count(F.lit(1)).alias("_all"),
        F.avg("elasticity_estimate").alias("mean_elasticity"),
    )
    overall = attach_scalars(overall, exact_quantiles(elasticity, "elasticity_estimate", [0.5], names=["median_elasticity"]))
    per = elasticity.groupBy("elasticity_type").agg(F.count(F.lit(1)).alias("items"))
    return attach_scalars(per, overall).select(
        "elasticity_type",
        F.col("items").cast("bigint"),
        (F.col("items") / F.col("_all")).alias("share"),
        "mean_elasticity",
        "median_elasticity",
    )


def elasticity_extremes(elasticity: DataFrame, top: int = 10) -> DataFrame:
    lo = top_k(elasticity, [], [F.col("elasticity_estimate").asc(), F.col("item_id")], top).withColumn("end", F.lit("lowest"))
    hi = top_k(elasticity, [], [F.col("elasticity_estimate").desc(), F.col("item_id")], top).withColumn("end", F.lit("highest"))
    return lo.unionByName(hi).select(
        "end", F.col("rank").cast("int"), "item_id", "elasticity_estimate", "elasticity_type"
    )


# Reference SQL (DuckDB) over the input tables registered as views.

PRICE_VARIATION_SQL = f"""
WITH i AS (
  SELECT item_id, count(*) AS purchase_count, min(item_price) AS min_price, max(item_price) AS max_price,
         avg(item_price) AS mean_price, stddev_samp(item_price) AS std_price
  FROM ({_AL}) a WHERE user_type = 'loyal' AND item_id IS NOT NULL AND item_price IS NOT NULL AND NOT isnan(item_price)
  GROUP BY item_id HAVING count(*) >= 5)
SELECT item_id, purchase_count::BIGINT AS purchase_count, min_price, max_price, mean_price, std_price, max_price - min_price AS price_range,
       CASE WHEN mean_price = 0 THEN 0.0 ELSE std_price / mean_price END AS price_cv,
       CASE WHEN max_price - min_price = 0 THEN 'Fixed'
            WHEN (CASE WHEN mean_price = 0 THEN 0.0 ELSE std_price / mean_price END) < 0.1 THEN 'Low Variation'
            ELSE 'Variable' END AS price_type
FROM i
"""

PRICE_UNITS_CROSSTAB_SQL = f"""
WITH l AS (SELECT item_price AS p, units_sold::DOUBLE AS u FROM ({_AL}) a
           WHERE user_type = 'loyal' AND item_price IS NOT NULL AND NOT isnan(item_price) AND units_sold IS NOT NULL),
b AS (SELECT CASE WHEN p > 0 AND p <= 2 THEN '(0, 2]' WHEN p > 2 AND p <= 5 THEN '(2, 5]' WHEN p > 5 AND p <= 10 THEN '(5, 10]'
                  WHEN p > 10 AND p <= 20 THEN '(10, 20]' WHEN p > 20 AND p <= 100 THEN '(20, 100]' END AS price_bin,
             CASE WHEN u > 0 AND u <= 1 THEN '(0, 1]' WHEN u > 1 AND u <= 2 THEN '(1, 2]' WHEN u > 2 AND u <= 3 THEN '(2, 3]'
                  WHEN u > 3 AND u <= 5 THEN '(3, 5]' WHEN u > 5 AND u <= 100 THEN '(5, 100]' END AS units_bin
      FROM l),
k AS (SELECT * FROM b WHERE price_bin IS NOT NULL AND units_bin IS NOT NULL),
g AS (SELECT p.price_bin, u.units_bin FROM (SELECT DISTINCT price_bin FROM k) p CROSS JOIN (SELECT DISTINCT units_bin FROM k) u),
c AS (SELECT g.price_bin, g.units_bin, count(k.price_bin)::BIGINT AS lines
      FROM g LEFT JOIN k ON g.price_bin = k.price_bin AND g.units_bin = k.units_bin GROUP BY 1, 2)
SELECT price_bin, units_bin, lines, 100.0 * lines / sum(lines) OVER (PARTITION BY price_bin) AS row_pct FROM c
"""

PRICE_TRENDS_SQL = f"""
WITH v AS ({PRICE_VARIATION_SQL}),
t AS (SELECT item_id FROM v ORDER BY price_cv DESC NULLS LAST, item_id LIMIT 6)
SELECT item_id, strftime(ticket_datetime, '%Y-%m') AS month, avg(item_price) AS avg_price, count(*)::BIGINT AS lines
FROM ({_AL}) a
WHERE user_type = 'loyal' AND item_price IS NOT NULL AND NOT isnan(item_price) AND ticket_datetime IS NOT NULL
  AND item_id IN (SELECT item_id FROM t)
GROUP BY item_id, month
"""
