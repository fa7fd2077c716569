"""Structured Streaming jobs over arriving till lines.

Both jobs read Parquet files as they land in a folder, keep their progress
and state in a checkpoint folder, and write through sinks that commit each
micro-batch exactly once, so a stop and restart at any point neither loses nor
repeats a line. No watermark is used: late receipts are never dropped, which
means the de-duplication state keeps every distinct line; a disk-backed state
store (RocksDB) holds it at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.cleaning import drop_returns, fill_defaults
from tillwise.sources.tables import LINE_COLUMNS, POS_LINES

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_line_stream(spark: SparkSession, source: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Typed stream of till lines from the Parquet files of ``source``."""
    reader = spark.readStream.schema(POS_LINES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def clean_line_stream(lines: DataFrame) -> DataFrame:
    """The basic cleaning rule on a stream: defaults, then returns and refunds
    out, then exact repeats kept once across all batches."""
    return drop_returns(fill_defaults(lines)).dropDuplicates(LINE_COLUMNS)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def stream_clean_lines(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
    until_caught_up: bool = True,
) -> DataFrame:
    """Append cleaned lines to the Parquet table ``out`` as files arrive.

    With ``until_caught_up`` the query processes everything available and
    stops (``availableNow``); otherwise it keeps running. Returns the table."""
    use_disk_state(spark)
    cleaned = clean_line_stream(read_line_stream(spark, source, glob, max_files))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        query.awaitTermination()
    return spark.read.schema(POS_LINES).parquet(out)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_item_sales(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Running per-item sales of the loyal cohort as lines arrive.

    Two stateful queries share the stream: one counts lines, units and the
    latest sale per item over de-duplicated lines, the other counts distinct
    buyers per item over de-duplicated (item, buyer) pairs. Each rewrites its
    complete result per micro-batch; the answer is their join."""
    use_disk_state(spark)
    lines = clean_line_stream(read_line_stream(spark, source, glob, max_files)).filter(
        (F.col("user_type") == "loyal") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    )
    sales = lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("units_sold").alias("total_quantity"),
        F.max("ticket_datetime").alias("last_purchase"),
    )
    buyers = lines.select("item_id", "user_id").dropDuplicates(["item_id", "user_id"]).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("unique_buyers")
    )
    queries = []
    for name, df in (("sales", sales), ("buyers", buyers)):
        q = (
            df.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(_overwrite_each_batch(f"{out}/{name}"))
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    for q in queries:
        q.awaitTermination()
    s = spark.read.parquet(f"{out}/sales")
    b = spark.read.parquet(f"{out}/buyers")
    return s.join(b, "item_id", "left").select(
        "item_id",
        F.col("purchase_count").cast("bigint"),
        F.coalesce(F.col("unique_buyers"), F.lit(0)).cast("bigint").alias("unique_buyers"),
        F.col("total_quantity").cast("bigint"),
        "last_purchase",
    )
