"""Cleaning, audits and data-quality checks of till lines.

There are three cleaning paths, each its own operator:

* ``clean_basic``: the path that feeds training and serving. Missing prices
  become 0 and missing units 1, exact repeats go, then returns (negative units)
  and refunds (negative receipt amounts). Negative prices and zero units stay.
* ``drop_zero_price_items``: the analytics input. Every line of an item whose
  mean price is zero in either cohort goes; returns, refunds and repeats stay.
* ``clean_strict``: per cohort imputation, id normalisation, range checks,
  outlier caps and a future-date cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.exprs import nan_to_null, null_count, trim_ws
from tillwise.functions.materialize import send_if_small
from tillwise.functions.scalars import attach_scalars
from tillwise.sources.tables import LINE_COLUMNS


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null or NaN price becomes 0 and null units 1."""
    price = F.col("item_price")
    return df.withColumns(
        {
            "item_price": F.when(price.isNull() | F.isnan(price), F.lit(0.0)).otherwise(price),
            "units_sold": F.coalesce(F.col("units_sold"), F.lit(1).cast("bigint")),
        }
    )


def drop_duplicate_lines(df: DataFrame) -> DataFrame:
    """Exact repeats over all columns are kept once."""
    return df.dropDuplicates()


def drop_returns(df: DataFrame) -> DataFrame:
    """Drop returns (units < 0), then refunds (receipt amount < 0)."""
    return df.filter(F.col("units_sold") >= 0).filter(
        F.col("ticket_amount").isNull() | (F.col("ticket_amount") >= 0)
    )


def clean_basic(df: DataFrame) -> DataFrame:
    """The basic cleaning path: fill defaults, drop repeats, then returns and refunds.

    Repeats meet by customer and item, so that later steps by these two need not move
    the lines again."""
    dealt = fill_defaults(df).repartition("user_id", "item_id")
    return dealt.transform(drop_duplicate_lines).transform(drop_returns)


def cleaning_summary(df: DataFrame, zero_items: DataFrame) -> DataFrame:
    """Per cohort audit of ``clean_basic``: each removed line is charged to the
    first rule that removes it. One pass: group the filled lines into distinct
    rows with their multiplicity, then add up per cohort."""
    raw = df.withColumn("_nulls", null_count(LINE_COLUMNS))
    distinct = fill_defaults(raw).groupBy(*LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), F.sum("_nulls").alias("_nulls")
    )
    neg_units = F.col("units_sold") < 0
    neg_ticket = ~neg_units & (F.col("ticket_amount") < 0)
    kept = ~neg_units & ~neg_ticket.eqNullSafe(True)
    per_cohort = distinct.groupBy("user_type").agg(
        F.sum("_copies").alias("original_records"),
        F.count_if(kept).alias("final_records"),
        F.sum("_nulls").alias("nulls_found"),
        F.sum(F.col("_copies") - 1).alias("duplicates_removed"),
        F.count_if(neg_units).alias("negative_units_removed"),
        F.count_if(neg_ticket).alias("negative_ticket_removed"),
        F.count_distinct(F.when(kept, F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(kept, F.col("item_id"))).alias("items"),
    )
    zero_count = zero_items.agg(F.count(F.lit(1)).alias("zero_price_items_count"))
    return attach_scalars(per_cohort, zero_count).select(
        "user_type",
        F.col("original_records").cast("bigint"),
        F.col("final_records").cast("bigint"),
        (F.col("original_records") - F.col("final_records")).cast("bigint").alias("records_removed"),
        F.col("nulls_found").cast("bigint"),
        F.col("duplicates_removed").cast("bigint"),
        F.col("negative_units_removed").cast("bigint"),
        F.col("negative_ticket_removed").cast("bigint"),
        F.col("users").cast("bigint"),
        F.col("items").cast("bigint"),
        F.col("zero_price_items_count").cast("bigint"),
    )


def validate_transactions(cleaned: DataFrame) -> DataFrame:
    """Data-quality report of cleaned lines per cohort; ``passed`` never stops a job."""
    nulls = null_count(LINE_COLUMNS)
    return (
        cleaned.groupBy("user_type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(nulls).alias("null_cells"),
            F.count_if(F.col("item_price") < 0).alias("negative_prices"),
            F.count_if(F.col("units_sold") < 0).alias("negative_units"),
            F.min("ticket_datetime").alias("min_datetime"),
            F.max("ticket_datetime").alias("max_datetime"),
        )
        .select(
            "user_type",
            F.col("lines").cast("bigint"),
            F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint").alias("null_cells"),
            F.col("negative_prices").cast("bigint"),
            F.col("negative_units").cast("bigint"),
            "min_datetime",
            "max_datetime",
            ((F.coalesce(F.col("null_cells"), F.lit(0)) == 0) & (F.col("negative_prices") == 0) & (F.col("negative_units") == 0)).alias("passed"),
        )
    )


def zero_price_items(df: DataFrame) -> DataFrame:
    """Items whose mean price (nulls and NaN ignored) is exactly 0 among the
    loyal lines or among the new lines, with line and buyer counts per cohort."""
    price = nan_to_null("item_price")
    loyal = F.col("user_type") == "loyal"
    new = F.col("user_type") == "new"
    per_item = df.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.avg(F.when(loyal, price)).alias("_loyal_mean"),
        F.avg(F.when(new, price)).alias("_new_mean"),
        F.count_if(loyal).alias("loyal_occurrences"),
        F.count_if(new).alias("new_occurrences"),
        F.count_distinct(F.when(loyal, F.col("user_id"))).alias("loyal_unique_users"),
        F.count_distinct(F.when(new, F.col("user_id"))).alias("new_unique_users"),
    )
    return per_item.filter((F.col("_loyal_mean") == 0) | (F.col("_new_mean") == 0)).select(
        "item_id",
        F.col("loyal_occurrences").cast("bigint"),
        F.col("new_occurrences").cast("bigint"),
        (F.col("loyal_occurrences") + F.col("new_occurrences")).cast("bigint").alias("total_occurrences"),
        F.col("loyal_unique_users").cast("bigint"),
        F.col("new_unique_users").cast("bigint"),
        F.lit(0.0).alias("avg_price"),
    )


def drop_zero_price_items(df: DataFrame, zero_items: DataFrame | None = None) -> DataFrame:
    """Remove every line of a zero-price item from both cohorts. Zero-priced
    lines of other items, lines without an item, returns and repeats stay.

    The items are sent to the lines, so that no line moves and a hot item's lines
    don't meet in one task."""
    zero_items = zero_price_items(df) if zero_items is None else zero_items
    return df.join(send_if_small(zero_items.select("item_id")), "item_id", "left_anti").select(*LINE_COLUMNS)


def impute_missing(df: DataFrame) -> DataFrame:
    """Drop lines without user, item or receipt; null units become 1; a null
    or NaN price becomes the cohort median of the remaining prices."""
    kept = df.dropna(subset=["user_id", "item_id", "ticket_number"])
    medians = kept.groupBy("user_type").agg(F.percentile(nan_to_null("item_price"), 0.5).alias("_median"))
    price = F.col("item_price")
    return (
        kept.join(F.broadcast(medians), "user_type", "left")
        .withColumns(
            {
                "units_sold": F.coalesce(F.col("units_sold"), F.lit(1).cast("bigint")),
                "item_price": F.when(price.isNull() | F.isnan(price), F.col("_median")).otherwise(price),
            }
        )
        .select(*LINE_COLUMNS)
    )


def normalize_ids(df: DataFrame) -> DataFrame:
    """Trim white space (no-break space included) from both ids; drop '' and 'nan'."""
    out = df.withColumns({"user_id": trim_ws("user_id"), "item_id": trim_ws("item_id")})
    bad = ["", "nan"]
    return out.filter(~F.col("user_id").isin(bad) & ~F.col("item_id").isin(bad))


def drop_invalid_amounts(df: DataFrame) -> DataFrame:
    """Keep lines with price >= 0 and units > 0."""
    return df.filter((F.col("item_price") >= 0) & ~F.isnan("item_price") & (F.col("units_sold") > 0))


def cap_outliers(df: DataFrame, q: float = 0.99) -> DataFrame:
    """Clip price and units from above at the cohort's q-th percentile."""
    caps = df.groupBy("user_type").agg(
        F.percentile("item_price", q).alias("_pcap"),
        F.percentile(F.col("units_sold").cast("double"), q).alias("_ucap"),
    )
    return (
        df.join(F.broadcast(caps), "user_type")
        .withColumns(
            {
                "item_price": F.least(F.col("item_price"), F.col("_pcap")),
                "units_sold": F.least(F.col("units_sold").cast("double"), F.col("_ucap")),
            }
        )
        .select(*LINE_COLUMNS)
    )


def drop_invalid_dates(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Drop lines without a time or later than ``as_of`` plus one day."""
    limit = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    return df.filter(F.col("ticket_datetime").isNotNull() & (F.col("ticket_datetime") <= limit))


def clean_strict(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Strict cleaning per cohort: impute, drop repeats, normalise ids, drop
    invalid amounts, cap outliers, drop future times. Units become double."""
    return (
        df.transform(impute_missing)
        .transform(drop_duplicate_lines)
        .transform(normalize_ids)
        .transform(drop_invalid_amounts)
        .transform(cap_outliers)
        .transform(lambda d: drop_invalid_dates(d, as_of))
    )


def strict_clean_report(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows in and out per cohort of ``clean_strict``."""
    before = raw.groupBy("user_type").agg(F.count(F.lit(1)).alias("initial_rows"))
    after = cleaned.groupBy("user_type").agg(F.count(F.lit(1)).alias("final_rows"))
    out = before.join(after, "user_type", "left").withColumn("final_rows", F.coalesce("final_rows", F.lit(0)))
    return out.select(
        "user_type",
        F.col("initial_rows").cast("bigint"),
        F.col("final_rows").cast("bigint"),
        (F.col("initial_rows") - F.col("final_rows")).cast("bigint").alias("removed_rows"),
        F.coalesce(
            F.try_divide(100.0 * (F.col("initial_rows") - F.col("final_rows")), F.col("initial_rows")), F.lit(0.0)
        ).alias("removal_percentage"),
    )


# Reference SQL (DuckDB) over the input tables registered as views.

ZERO_PRICE_ITEMS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN isnan(item_price) THEN NULL ELSE item_price END AS price FROM pos_lines
), per_item AS (
  SELECT item_id,
         avg(CASE WHEN user_type = 'loyal' THEN price END) AS loyal_mean,
         avg(CASE WHEN user_type = 'new' THEN price END) AS new_mean,
         count(*) FILTER (WHERE user_type = 'loyal') AS loyal_occurrences,
         count(*) FILTER (WHERE user_type = 'new') AS new_occurrences,
         count(DISTINCT CASE WHEN user_type = 'loyal' THEN user_id END) AS loyal_unique_users,
         count(DISTINCT CASE WHEN user_type = 'new' THEN user_id END) AS new_unique_users
  FROM p WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT item_id, loyal_occurrences::BIGINT AS loyal_occurrences, new_occurrences::BIGINT AS new_occurrences,
       (loyal_occurrences + new_occurrences)::BIGINT AS total_occurrences,
       loyal_unique_users::BIGINT AS loyal_unique_users, new_unique_users::BIGINT AS new_unique_users, 0.0::DOUBLE AS avg_price
FROM per_item WHERE loyal_mean = 0 OR new_mean = 0
"""

ANALYTICS_LINES_SQL = f"""
SELECT * FROM pos_lines WHERE item_id IS NULL OR item_id NOT IN (SELECT item_id FROM ({ZERO_PRICE_ITEMS_SQL}) z)
"""

CLEANED_LINES_SQL = """
SELECT DISTINCT pos_number, ticket_number, ticket_datetime, ticket_amount, user_id, item_id,
       coalesce(units_sold, 1) AS units_sold,
       CASE WHEN item_price IS NULL OR isnan(item_price) THEN 0.0 ELSE item_price END AS item_price, user_type
FROM pos_lines
"""

CLEANED_SQL = f"""
SELECT * FROM ({CLEANED_LINES_SQL}) d WHERE units_sold >= 0 AND (ticket_amount IS NULL OR ticket_amount >= 0)
"""

_NULL_CELLS = """(
  (pos_number IS NULL)::INT + (ticket_number IS NULL)::INT + (ticket_datetime IS NULL)::INT + (ticket_amount IS NULL)::INT
  + (user_id IS NULL)::INT + (item_id IS NULL)::INT + (units_sold IS NULL)::INT
  + (item_price IS NULL OR isnan(item_price))::INT + (user_type IS NULL)::INT)"""

VALIDATE_TRANSACTIONS_SQL = f"""
SELECT user_type, count(*)::BIGINT AS lines, sum({_NULL_CELLS})::BIGINT AS null_cells,
       count(*) FILTER (WHERE item_price < 0)::BIGINT AS negative_prices,
       count(*) FILTER (WHERE units_sold < 0)::BIGINT AS negative_units,
       min(ticket_datetime) AS min_datetime, max(ticket_datetime) AS max_datetime,
       (sum({_NULL_CELLS}) = 0 AND count(*) FILTER (WHERE item_price < 0) = 0
        AND count(*) FILTER (WHERE units_sold < 0) = 0) AS passed
FROM ({CLEANED_SQL}) c GROUP BY user_type
"""

CLEANING_SUMMARY_SQL = f"""
WITH raw AS (SELECT user_type, count(*) AS original_records, sum({_NULL_CELLS}) AS nulls_found FROM pos_lines GROUP BY user_type),
d AS ({CLEANED_LINES_SQL}),
dc AS (SELECT user_type, count(*) AS distinct_lines,
              count(*) FILTER (WHERE units_sold < 0) AS neg_units,
              count(*) FILTER (WHERE units_sold >= 0 AND ticket_amount < 0) AS neg_ticket
       FROM d GROUP BY user_type),
fin AS (SELECT user_type, count(*) AS final_records, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
        FROM ({CLEANED_SQL}) c GROUP BY user_type),
z AS (SELECT count(*) AS n FROM ({ZERO_PRICE_ITEMS_SQL}) zz)
SELECT raw.user_type, raw.original_records::BIGINT AS original_records, coalesce(fin.final_records, 0)::BIGINT AS final_records,
       (raw.original_records - coalesce(fin.final_records, 0))::BIGINT AS records_removed,
       raw.nulls_found::BIGINT AS nulls_found, (raw.original_records - dc.distinct_lines)::BIGINT AS duplicates_removed,
       dc.neg_units::BIGINT AS negative_units_removed, dc.neg_ticket::BIGINT AS negative_ticket_removed,
       coalesce(fin.users, 0)::BIGINT AS users, coalesce(fin.items, 0)::BIGINT AS items, z.n::BIGINT AS zero_price_items_count
FROM raw JOIN dc USING (user_type) LEFT JOIN fin USING (user_type) CROSS JOIN z
"""
