"""Resolve "not modified" revisits of a web archive to full responses.

A revisit record holds only the headers of a 304 answer. It stands for the
latest earlier full response (status 200) of the same canonical URL, if their
validators agree: entity tags if both have one (weak tags compare by value),
else modification dates; a revisit without any matches only a response without
any. The resolved record has that response's body, and its headers with those
of the revisit written over them, but for headers that describe the stored body
or only the connection.

The as-of join runs in two steps, within each day of a URL and then over the
days' last responses, so that a page captured all the time is split by day.
Bodies are joined at the end, by record id.

Records without URL or time resolve to nothing and serve no other. A response
captured at the very time of the revisit is not earlier. Of several responses
at one time the largest record id counts. Record ids must be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that do not replace stored ones: those about the body and those about the connection.
NOT_UPDATED = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]

HEADERS = "array<struct<name: string, value: string>>"


def canonical_url(url: Column) -> Column:
    """Host and path of a URL: no scheme, default port or fragment, host in lower case."""
    rest = F.regexp_replace(F.trim(url), r"^(?i:https?)://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*(.*)$", 1)
    return F.when(F.length(host) > 0, F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merge_headers(stored: Column, newer: Column) -> Column:
    """Stored headers updated by those of a "not modified" answer."""
    given = F.filter(F.coalesce(newer, F.expr(f"cast(array() as {HEADERS})")), lambda h: ~F.lower(h["name"]).isin(NOT_UPDATED))
    names = F.transform(given, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), given)


def _agree(ours: Column, theirs: Column) -> Column:
    dates = ours["modified"].eqNullSafe(theirs["modified"])
    both = ours["tag"].isNotNull() & theirs["tag"].isNotNull()
    return F.when(both, ours["tag"] == theirs["tag"]).otherwise(dates & (ours["modified"].isNotNull() | (ours["tag"].isNull() & theirs["tag"].isNull())))


def match_revisits(records: DataFrame) -> DataFrame:
    """Columns ``record_id``, ``source_id`` and ``outcome`` of every revisit."""
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    revisit = F.col("kind") == "revisit"
    validators = F.struct(
        F.regexp_replace(header(F.col("headers"), "etag"), "^W/", "").alias("tag"),
        header(F.col("headers"), "last-modified").alias("modified"),
    )
    known = records.filter(full | revisit).select(
        "record_id",
        canonical_url(F.col("url")).alias("page"),
        "captured_at",
        F.to_date("captured_at").alias("day"),
        revisit.alias("revisit"),
        validators.alias("validators"),
    )
    response = F.when(~F.col("revisit"), F.struct("record_id", "validators"))
    in_day = Window.partitionBy("page", "day").orderBy("captured_at", F.desc("revisit"), "record_id")
    placed = known.filter("page is not null and captured_at is not null").withColumn(
        "source", F.last(response, True).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    order = F.struct("captured_at", "record_id")
    days = placed.groupBy("page", "day").agg(F.max_by(response, F.when(~F.col("revisit"), order)).alias("latest"))
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("page", "day", F.last("latest", True).over(before).alias("earlier"))
    found = placed.filter("revisit").join(days, ["page", "day"]).withColumn("source", F.coalesce("source", "earlier"))
    agrees = _agree(F.col("validators"), F.col("source.validators"))
    matched = found.select(
        "record_id",
        F.when(agrees, F.col("source.record_id")).alias("source_id"),
        F.when(F.col("source").isNull(), "no earlier response").when(agrees, "resolved").otherwise("validators differ").alias("outcome"),
    )
    lost = known.filter("revisit and (page is null or captured_at is null)")
    return matched.union(lost.select("record_id", F.lit(None).cast(matched.schema["source_id"].dataType), F.lit("no URL or time")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``captured_at``, ``source_id``,
    ``outcome``, ``headers`` and ``body``; the last two are null unless resolved.

    ``records`` has columns ``record_id``, ``kind``, ``url``, ``captured_at``,
    ``status``, ``headers`` (array of ``name`` and ``value``) and ``body``."""
    revisits = records.filter("kind = 'revisit'").select("record_id", "url", "captured_at", F.col("headers").alias("newer"))
    stored = records.filter("kind = 'response' and status = 200").select(
        F.col("record_id").alias("source_id"), F.col("headers").alias("stored"), "body"
    )
    joined = revisits.join(match_revisits(records), "record_id").join(stored, "source_id", "left")
    merged = F.when(F.col("source_id").isNotNull(), merge_headers(F.col("stored"), F.col("newer"))).alias("headers")
    return joined.select("record_id", "url", "captured_at", "source_id", "outcome", merged, "body")
