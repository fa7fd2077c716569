"""Batch jobs that read inputs and write their artifacts to an output folder.

Every artifact is written whole with ``mode('overwrite')``; a job stopped
half way and started again replaces what is incomplete or outdated, so a rerun
gives the same tables as one uninterrupted run. Markers and manifests are written last.
Paths may be on any Hadoop file system; existence checks go through the
session's Hadoop configuration.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import DEFAULT, Params
from tillwise.functions.scalars import attach_scalars
from tillwise.operators import campaigns as CP
from tillwise.operators import cleaning as C
from tillwise.operators import features as FT
from tillwise.operators import models as M
from tillwise.operators import segments as V
from tillwise.operators.model import TABLES, Model, fit
from tillwise.sources.sheets import LOYAL_ORDER, NEW_ORDER, by_position, combine_cohorts, coerce_sheet_lines, ingest_sheets
from tillwise.sources.tables import LINE_COLUMNS

MODEL_VERSION = "1"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was written completely (Spark's _SUCCESS marker)."""
    return _fs_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a table whole, replacing any earlier or partial copy. CSV gets a header."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        # keep padded text cells exactly as they are
        w.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    else:
        w.format(fmt).save(path)


def write_json_row(spark: SparkSession, record: dict, path: str) -> DataFrame:
    """Write one record as a JSON table (the manifest or metadata) and return it."""
    df = spark.createDataFrame([(json.dumps(record),)], "value string")
    df.coalesce(1).write.mode("overwrite").text(path)
    return df


# ---------------------------------------------------------------- cleaning job


def clean_exports(loyal_sheet: DataFrame, new_sheet: DataFrame, out: str) -> DataFrame:
    """Read both raw exports by position, quarantine lines without a usable
    time, audit zero-price items, clean each sheet, validate, and write the
    cleaned lines per cohort. Returns the cleaned lines as written.

    The audits look at lines before missing numbers get their defaults."""
    spark = loyal_sheet.sparkSession
    typed = combine_cohorts(
        coerce_sheet_lines(by_position(loyal_sheet, LOYAL_ORDER, "loyal")),
        coerce_sheet_lines(by_position(new_sheet, NEW_ORDER, "new")),
    ).select(*LINE_COLUMNS)
    bad_time = F.col("ticket_datetime").isNull()
    write_table(typed.filter(bad_time), f"{out}/quarantine")
    lines = typed.filter(~bad_time)
    raw = ingest_sheets(loyal_sheet, new_sheet).filter(~bad_time)
    zero = C.zero_price_items(raw)
    write_table(zero, f"{out}/zero_price_items", fmt="csv")
    cleaned = C.clean_basic(lines)
    write_table(cleaned, f"{out}/cleaned", partition_by=["user_type"])
    written = spark.read.parquet(f"{out}/cleaned").select(*LINE_COLUMNS)
    write_table(C.cleaning_summary(raw, zero), f"{out}/cleaning_summary", fmt="csv")
    report = C.validate_transactions(written)
    write_table(report, f"{out}/validation", fmt="csv")
    return written


def strict_clean(lines: DataFrame, as_of: dt.datetime, out: str) -> DataFrame:
    """Clean strictly and write the lines, then a report of the rows in and out
    per cohort. Returns the cleaned lines."""
    write_table(C.clean_strict(lines, as_of), f"{out}/cleaned")
    written = lines.sparkSession.read.parquet(f"{out}/cleaned")
    write_table(C.strict_clean_report(lines, written), f"{out}/report")
    return written


# ---------------------------------------------------------------- training set


def _manifest(cleaned: DataFrame, test_size: float) -> DataFrame:
    base = cleaned.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    pairs = cleaned.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    nnz = pairs.agg(F.count(F.lit(1)).alias("matrix_nnz"))
    share = F.lit(repr(1.0 - test_size)).cast("decimal(12,10)")
    m = attach_scalars(base, nnz)
    n_train = F.floor(F.col("_n").cast("decimal(20,0)") * share).cast("bigint")
    return m.select(
        F.col("n_users").cast("bigint"),
        F.col("n_items").cast("bigint"),
        n_train.alias("n_train"),
        (F.col("_n") - n_train).cast("bigint").alias("n_test"),
        F.col("matrix_nnz").cast("bigint"),
        (F.lit(1.0) - F.try_divide(F.col("matrix_nnz").cast("double"), F.col("n_users") * F.col("n_items"))).alias("sparsity"),
    )


def lines_fingerprint(lines: DataFrame) -> str:
    """The same for the same lines in any order, however often they are written anew."""
    row = lines.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*LINE_COLUMNS).cast("decimal(38,0)"))).first()
    return f"{row[0]} lines, {row[1]}"


def ensure_table(
    spark: SparkSession, build: Callable[[], DataFrame], out: str, name: str, made_from: str, partition_by: list[str] | None = None
) -> bool:
    """Write table ``name`` unless it is there, complete, and made from the same data and
    settings. What it was made from is noted once it is complete. Returns whether it wrote."""
    note = f"{out}/fingerprints/{name}"
    if is_complete(spark, f"{out}/{name}") and is_complete(spark, note) and spark.read.text(note).first()[0] == made_from:
        return False
    write_table(build(), f"{out}/{name}", partition_by=partition_by)
    spark.createDataFrame([(made_from,)], "value string").coalesce(1).write.mode("overwrite").text(note)
    return True


def _line_counts(cleaned: DataFrame) -> DataFrame:
    ids = cleaned.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return ids.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))


def build_training_set(cleaned: DataFrame, out: str, test_size: float = 0.2, top_k: int = 50) -> DataFrame:
    """Write those training-set artifacts of cleaned lines of both cohorts that are
    missing, incomplete or outdated, then the manifest, and return the manifest row."""
    spark, source = cleaned.sparkSession, lines_fingerprint(cleaned)
    ids = cleaned.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    ensure_table(spark, lambda: _line_counts(cleaned), out, "interactions", source)
    ensure_table(spark, lambda: FT.index_ids(ids), out, "index_maps", source, ["kind"])
    ensure_table(spark, lambda: M.cosine_similarity(cleaned, top=top_k), out, "item_similarities", f"{source}, top {top_k}")
    ensure_table(spark, lambda: FT.user_features(cleaned), out, "user_features", source)
    ensure_table(spark, lambda: FT.item_features(cleaned), out, "item_features", source)
    ensure_table(spark, lambda: FT.time_split(cleaned, test_size), out, "split", f"{source}, test {test_size}", ["split"])
    manifest = _manifest(cleaned, test_size)
    row = manifest.collect()[0].asDict()
    write_json_row(spark, row, f"{out}/manifest")
    return spark.createDataFrame([row], manifest.schema)


def prepare_training_set(pos: DataFrame, out: str, test_size: float = 0.2, top_k: int = 50) -> DataFrame:
    """Clean, write the cleaned lines, then build the training set from them."""
    spark = pos.sparkSession
    write_table(C.clean_basic(pos), f"{out}/cleaned")
    return build_training_set(spark.read.parquet(f"{out}/cleaned"), out, test_size, top_k)


def resume_training_set(pos: DataFrame, out: str, test_size: float = 0.2, top_k: int = 50) -> DataFrame:
    """Restartable training-set job: cleaned lines and artifacts written completely by an
    earlier run are reused, if they were made from the same lines and settings; the
    manifest is written last."""
    spark = pos.sparkSession
    if not is_complete(spark, f"{out}/cleaned"):
        write_table(C.clean_basic(pos), f"{out}/cleaned")
    return build_training_set(spark.read.parquet(f"{out}/cleaned"), out, test_size, top_k)


# ---------------------------------------------------------------- purchase history

HISTORY_BUCKETS = 256


def _history_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col("user_id")), F.lit(buckets)).cast("int")


def store_history(lines: DataFrame, out: str, buckets: int = HISTORY_BUCKETS) -> None:
    """Write lines in buckets of customers, each sorted by customer and time, so that a
    lookup reads few files and skips most of their row groups."""
    bucketed = lines.withColumn("bucket", _history_bucket(buckets)).hint("rebalance", "bucket")
    bucketed.sortWithinPartitions("bucket", "user_id", F.desc("ticket_datetime")).write.mode("overwrite").partitionBy("bucket").parquet(out)


def stored_history(users: DataFrame, out: str, buckets: int = HISTORY_BUCKETS) -> DataFrame:
    """All stored lines of the given users, newest first, from their buckets only."""
    spark = users.sparkSession
    wanted = users.select("user_id").distinct()
    held = sorted(r[0] for r in wanted.select(_history_bucket(buckets)).distinct().collect())
    lines = spark.read.parquet(out).filter(F.col("bucket").isin(held))
    return lines.join(wanted, "user_id", "left_semi").orderBy(F.col("ticket_datetime").desc_nulls_last()).select(*LINE_COLUMNS)


# ---------------------------------------------------------------- models

# Schemas of the saved model tables, used to give a missing artifact an empty table.
MODEL_SCHEMAS = {
    "popularity": "item_id string, purchase_count bigint, unique_buyers bigint, total_quantity bigint, avg_price double, "
    "last_purchase timestamp_ntz, popularity_score double, recency_score double, pop_rank int",
    "similarity": "item_id string, similar_item_id string, weight double, similarity double, rank int",
    "item_confidence": "item_id string, neighbours bigint, confidence double",
    "user_confidence": "user_id string, signal_total double, confidence double",
    "profiles": "user_id string, is_loyal boolean, avg_item_price double, median_item_price double, total_purchases bigint, "
    "unique_items bigint, segment string, first_purchase timestamp_ntz, last_purchase timestamp_ntz",
    "status": "user_id string, is_loyal boolean",
    "thresholds": "p25 double, p50 double, p75 double, m double, users bigint",
    "segments": "user_id string, avg_item_price double, segment string",
    "user_items": "user_id string, item_id string, last_purchase timestamp_ntz",
    "bands": "segment string, price_min double, price_max double, user_count bigint",
    "cycles": "item_id string, avg_cycle_days double, median_cycle_days double, min_cycle_days double, "
    "max_cycle_days double, sample_size bigint",
    "user_factors": "user_id string, features array<float>",
    "item_factors": "item_id string, features array<float>",
}


def save_model(model: Model, out: str, cleaned: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Write every model table, then the metadata record (written last)."""
    spark = cleaned.sparkSession
    for name in TABLES:
        write_table(model.table(name), f"{out}/{name}")
    loyal = cleaned.filter(F.col("user_type") == "loyal")
    stats = loyal.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.min("ticket_datetime").cast("string").alias("first_date"),
        F.max("ticket_datetime").cast("string").alias("last_date"),
    ).collect()[0]
    meta = {
        "version": MODEL_VERSION,
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "n_users": stats["n_users"],
        "n_items": stats["n_items"],
        "first_date": stats["first_date"],
        "last_date": stats["last_date"],
        "config": {k: v for k, v in p.__dict__.items()},
    }
    return write_json_row(spark, meta, f"{out}/metadata")


def train_models(cleaned: DataFrame, out: str, p: Params = DEFAULT) -> DataFrame:
    """Fit popularity, co-purchase and implicit ALS on the loyal cohort, with
    profiles on both cohorts, and save all artifacts with their metadata."""
    model = fit(cleaned, p=p, train_als=True)
    return save_model(model, out, cleaned, p)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load saved model tables. A missing artifact becomes an empty table, so
    its candidate source yields no rows; a missing model folder is an error."""
    if not _fs_exists(spark, path):
        raise FileNotFoundError(f"model folder not found: {path}")
    tables = {}
    for name in TABLES:
        where = f"{path.rstrip('/')}/{name}"
        if is_complete(spark, where):
            tables[name] = spark.read.parquet(where)
        else:
            tables[name] = spark.createDataFrame([], MODEL_SCHEMAS[name])
    return Model.from_tables(tables)


# ---------------------------------------------------------------- segmentation jobs


def rfm_segmentation(lines: DataFrame, out: str) -> DataFrame:
    """Score and label every customer by RFM; write the results, an ordered
    export of them and the segment summary; return the results."""
    spark = lines.sparkSession
    segs = V.rfm_segments(V.rfm_scores(V.rfm_metrics(V.ticket_level(lines))))
    write_table(segs, f"{out}/rfm_segments")
    segs = spark.read.parquet(f"{out}/rfm_segments")
    write_table(V.rfm_results_ordered(segs), f"{out}/rfm_results", fmt="csv")
    written = V.rfm_results(segs)
    write_table(V.rfm_summary(written), f"{out}/rfm_summary", fmt="csv")
    return written


def segment_transitions(lines: DataFrame, first: dt.date, months: int, out: str) -> DataFrame:
    """Write every customer's segment at each month's end; return who moved."""
    write_table(CP.monthly_segments(V.ticket_level(lines), first, months), f"{out}/monthly_segments", partition_by=["month"])
    written = lines.sparkSession.read.schema("user_id string, user_type string, segment string, month string").parquet(
        f"{out}/monthly_segments"
    )
    return CP.segment_transitions(written)


def spending_segmentation(lines: DataFrame, out: str) -> DataFrame:
    """Per cohort spending profiles and tiers; write tiers, thresholds and tier
    statistics; return the tiers."""
    spark = lines.sparkSession
    profiles = V.spending_profiles(lines)
    thresholds = V.spending_thresholds(profiles)
    tiers = V.spending_tiers(profiles, thresholds)
    write_table(tiers, f"{out}/spending_segments")
    written = spark.read.parquet(f"{out}/spending_segments")
    write_table(V.threshold_table(thresholds), f"{out}/spending_thresholds", fmt="csv")
    write_table(V.spending_tier_stats(written, lines), f"{out}/spending_tier_stats")
    return written
