import os

from pyspark.sql import functions as F

from tillwise.operators.cleaning import clean_basic
from tillwise.sources.tables import LINE_COLUMNS, read_pos_lines
from tillwise.streaming import till_stream as ST


def _split_into_files(spark, src, folder, parts):
    """Write the lines as several files, late receipts and cross-file repeats included."""
    lines = read_pos_lines(spark, src)
    chunks = lines.randomSplit([1.0] * parts, seed=3)
    for i, c in enumerate(chunks):
        c.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return lines


def test_stream_clean_restart_equals_batch(spark, sf0001, scratch):
    incoming = os.path.join(scratch, "incoming")
    lines = _split_into_files(spark, sf0001, os.path.join(scratch, "staged"), 3)
    os.makedirs(incoming)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    staged = sorted(os.listdir(os.path.join(scratch, "staged")))
    # first run sees two files, then stops; the restart sees the third
    for name in staged[:2]:
        os.rename(os.path.join(scratch, "staged", name), os.path.join(incoming, name))
    ST.stream_clean_lines(spark, incoming + "/*", out, ckpt, max_files=1)
    os.rename(os.path.join(scratch, "staged", staged[2]), os.path.join(incoming, staged[2]))
    got = ST.stream_clean_lines(spark, incoming + "/*", out, ckpt, max_files=1)
    expect = clean_basic(lines)
    assert got.count() == expect.count()
    assert got.select(*LINE_COLUMNS).exceptAll(expect.select(*LINE_COLUMNS)).count() == 0
    assert expect.select(*LINE_COLUMNS).exceptAll(got.select(*LINE_COLUMNS)).count() == 0


def test_stream_item_sales_equals_batch(spark, sf0001, scratch):
    incoming = os.path.join(scratch, "incoming")
    lines = _split_into_files(spark, sf0001, incoming, 2)
    got = ST.stream_item_sales(spark, incoming + "/*", os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), max_files=1)
    c = clean_basic(lines).filter(
        (F.col("user_type") == "loyal") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    )
    expect = c.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.count_distinct("user_id").alias("unique_buyers"),
        F.sum("units_sold").alias("total_quantity"),
        F.max("ticket_datetime").alias("last_purchase"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))
