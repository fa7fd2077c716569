"""Lists for campaigns: purchases that are due again, products that cost less than
usual, and customers whose RFM segment has changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.exprs import days_between
from tillwise.functions.materialize import send_if_small
from tillwise.functions.ranks import asc, exact_quantiles, ordered_index
from tillwise.operators.features import repurchase_cycles, training_lines
from tillwise.operators.pricing import loyal_priced_lines
from tillwise.operators.segments import rank_score, segment_label


def restock_reminders(cleaned: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Items that loyal customers bought at least twice and, by the item's mean
    repurchase cycle, are due to buy again. Urgency reaches 1 at twice the cycle."""
    lines = training_lines(cleaned).filter(F.col("ticket_datetime").isNotNull())
    cycles = repurchase_cycles(lines).filter("avg_cycle_days > 0").select("item_id", "avg_cycle_days")
    pairs = lines.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.max("ticket_datetime").alias("last_purchase")
    )
    now = F.lit(as_of).cast("timestamp_ntz")
    due = pairs.filter("_lines >= 2").withColumn("days_since", days_between("last_purchase", now).cast("bigint"))
    late = F.col("days_since") - F.col("avg_cycle_days")
    return due.join(cycles, "item_id").filter(late > 0).select(
        "user_id",
        "item_id",
        "last_purchase",
        "days_since",
        "avg_cycle_days",
        F.least(late / F.col("avg_cycle_days"), F.lit(1.0)).alias("urgency"),
    )


def deal_alerts(lines: DataFrame, elasticity: DataFrame, purchases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Price-sensitive items that now cost less than their mean price, for everyone who
    has bought them. The price is that of the latest line up to ``as_of``, the lowest of
    several at that time."""
    sensitive = elasticity.filter(F.col("elasticity_type") == "Price Sensitive (Elastic)").select("item_id", "avg_price")
    seen = loyal_priced_lines(lines).filter(
        F.col("units_sold").isNotNull() & (F.col("ticket_datetime") <= F.lit(as_of).cast("timestamp_ntz"))
    )
    latest = seen.groupBy("item_id").agg(
        (-F.max(F.struct("ticket_datetime", (-F.col("item_price")).alias("p")))["p"]).alias("current_price")
    )
    # Sent to the purchases: those of a hot item don't meet in one task.
    deals = send_if_small(latest.join(sensitive, "item_id").filter("current_price < avg_price"))
    return purchases.join(deals, "item_id").select(
        "user_id",
        "item_id",
        "current_price",
        "avg_price",
        (F.col("avg_price") - F.col("current_price")).alias("saving"),
        "last_purchase",
    )


def monthly_segments(tickets: DataFrame, first: dt.date, months: int) -> DataFrame:
    """RFM segment of every customer at the end of each of ``months`` months from
    ``first`` on, by the receipts up to then.

    Receipts are added up by customer and month, and running totals are carried over
    months without a purchase, so all snapshots are scored together."""
    number = F.floor(F.months_between(F.trunc("date", "month"), F.lit(first))).cast("int")
    monthly = tickets.withColumn("_m", F.greatest(number, F.lit(0))).filter(F.col("_m") < months)
    monthly = monthly.groupBy("user_id", "user_type", "_m").agg(
        F.max("date").alias("_last"), F.count(F.lit(1)).alias("_n"), F.sum("ticket_amount").alias("_sum")
    )
    each = Window.partitionBy("user_id", "user_type").orderBy("_m")
    so_far = each.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("_m").over(each), F.lit(months)) - 1
    totals = monthly.select(
        "user_id",
        "user_type",
        F.max("_last").over(so_far).alias("_last"),
        F.sum("_n").over(so_far).alias("frequency"),
        F.sum("_sum").over(so_far).alias("monetary"),
        F.sequence("_m", until).alias("_months"),
    )
    rows = totals.select("user_id", "user_type", "_last", "frequency", "monetary", F.explode("_months").alias("_m"))
    tie = [F.length("user_id"), F.col("user_id"), F.col("user_type")]
    ranked = ordered_index(rows, [F.col("_m"), *asc("frequency"), *tie], name="_fr")
    ranked = ordered_index(ranked, [F.col("_m"), *asc("monetary"), *tie], name="_mr")
    whole = ranked.groupBy("_m").agg(
        F.count(F.lit(1)).alias("_all"), F.max("_last").alias("_latest"), (F.min("_fr") - 1).alias("_before")
    )
    ranked = ranked.join(F.broadcast(whole), "_m").withColumns(
        {
            "recency_days": F.datediff("_latest", "_last") + 1,
            "_fr": F.col("_fr") - F.col("_before"),
            "_mr": F.col("_mr") - F.col("_before"),
        }
    )
    edges = exact_quantiles(ranked, "recency_days", [0.2, 0.4, 0.6, 0.8], ["_m"], ["_e1", "_e2", "_e3", "_e4"])
    scored = ranked.join(F.broadcast(edges), "_m")
    recency = F.lit(5) - sum((F.col(f"_e{i}") < F.col("recency_days")).cast("int") for i in range(1, 5))
    segment = segment_label(recency, rank_score("_fr", "_all"), rank_score("_mr", "_all"))
    month = F.date_format(F.add_months(F.lit(first), F.col("_m")), "yyyy-MM")
    return scored.select("user_id", "user_type", month.alias("month"), segment.alias("segment"))


def segment_transitions(segments: DataFrame) -> DataFrame:
    """Customers whose segment differs from that of the month before."""
    each = Window.partitionBy("user_id", "user_type").orderBy("month")
    moved = segments.withColumn("previous_segment", F.lag("segment").over(each)).filter("previous_segment != segment")
    return moved.select("user_id", "user_type", "month", "previous_segment", "segment")
