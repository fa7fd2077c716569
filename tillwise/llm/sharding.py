"""Sharding through fixed virtual slots.

Documents hash into ``SLOTS`` slots, for good. A small versioned map says which
shard holds each slot. The first version deals the slots out evenly;
rebalancing edits it by the bytes that the slots hold: a shard keeps its
largest slots up to an equal share, and the others go, largest first, to the
lightest shard. Adding a shard is the same edit. Documents never move between
slots, only slots between shards, so a change of the map is all that a reader
needs to find them.

A text's size is its UTF-8 bytes plus ``ROW_BYTES``; null counts as empty.
Documents without an id hash by their text. Repeated rows share a slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.materialize import materialize
from tillwise.plans.jobs import is_dir

SLOTS = 8192
ROW_BYTES = 16


def slot(slots: int = SLOTS) -> Column:
    """The slot of a document."""
    return F.pmod(F.xxhash64(F.coalesce("doc_id", F.crc32(F.col("text").cast("binary")))), F.lit(slots))


def measure(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Columns ``doc_id``, ``slot``, ``size`` and ``text_crc32`` of every document."""
    data = F.coalesce("text", F.lit(""))
    size = F.octet_length(data).cast("bigint") + ROW_BYTES
    return docs.select("doc_id", slot(slots).alias("slot"), size.alias("size"), F.crc32(data.cast("binary")).alias("text_crc32"))


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1: columns ``version``, ``slot`` and ``shard``."""
    return spark.range(slots).select(F.lit(1).alias("version"), F.col("id").alias("slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(shard_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of a map for ``shards`` shards, given ``bytes`` per ``slot``.

    The map has one row per slot, so it is edited as one array."""
    sized = shard_map.join(loads.select("slot", "bytes"), "slot", "left").fillna(0, ["bytes"])
    by_size = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    share = F.sum("bytes").over(Window.partitionBy("version")) / shards
    stays = (F.sum("bytes").over(by_size.rowsBetween(Window.unboundedPreceding, 0)) <= share) & (F.col("shard") < shards)
    marked = sized.withColumn("stays", stays)
    kept = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda i: F.coalesce(F.element_at(F.map_from_entries("held"), i), F.lit(0).cast("bigint")),
    )
    held = marked.filter("stays").groupBy("shard").agg(F.sum("bytes").alias("bytes"))
    state = held.agg(F.collect_list(F.struct("shard", "bytes")).alias("held")).select(kept.alias("loads"))
    freed = marked.filter("not stays").agg(
        F.max("version").alias("version"),
        F.sort_array(F.collect_list(F.struct("bytes", "slot")), asc=False).alias("freed"),
    )

    def settle(state: Column, item: Column) -> Column:
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        loads = F.transform(state["loads"], lambda x, i: x + F.when(i == lightest, item["bytes"]).otherwise(0))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(lightest)).alias("shards"))

    start = F.struct("loads", F.expr("cast(array() as array<int>)").alias("shards"))
    moved = state.join(freed).select(
        F.explode(F.arrays_zip("freed.slot", F.aggregate("freed", start, settle)["shards"].alias("shard"))).alias("move")
    )
    moved = moved.select(F.col("move.slot").alias("slot"), F.col("move.shard").alias("new"))
    return shard_map.join(moved, "slot", "left").select(
        (F.col("version") + 1).alias("version"), "slot", F.coalesce("new", "shard").alias("shard")
    )


def save_map(shard_map: DataFrame, folder: str) -> None:
    """Add a version to the maps stored in ``folder``; a stored version is never replaced."""
    spark, version = shard_map.sparkSession, shard_map.agg(F.max("version")).first()[0]
    if is_dir(spark, folder) and not load_map(spark, folder, version).isEmpty():
        raise ValueError(f"{folder} has version {version} already")
    shard_map.coalesce(1).write.mode("append").partitionBy("version").parquet(folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored map, by default its latest version."""
    maps = spark.read.parquet(folder).select("version", "slot", "shard")
    return maps.filter(F.col("version") == (maps.agg(F.max("version")).first()[0] if version is None else version))


def place(measured: DataFrame, shard_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``place``, the document's number within its shard from 0,
    to measured documents. Numbers follow the slots, so each is found within one."""
    counts = measured.groupBy("slot").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = shard_map.join(counts, "slot").select(
        F.col("slot"), "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "size", "text_crc32"))
    numbered = measured.withColumn("place", within)
    return numbered.join(F.broadcast(starts), "slot").withColumn("place", F.col("start") + F.col("place") - 1).drop("start")


def shard_documents(docs: DataFrame, shards: int, folder: str, slots: int = SLOTS) -> DataFrame:
    """Store a map balanced by bytes in ``folder`` and place every document by it.

    A folder that holds maps already gets one more version, edited from its latest, so
    that few documents move."""
    spark = docs.sparkSession
    measured = materialize(measure(docs, slots))
    loads = measured.groupBy("slot").agg(F.sum("size").alias("bytes"))
    if not is_dir(spark, folder):
        save_map(first_map(spark, shards, slots), folder)
    save_map(rebalance(load_map(spark, folder), loads, shards), folder)
    return place(measured, load_map(spark, folder))
