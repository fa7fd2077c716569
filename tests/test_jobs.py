import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import line, lines_df
from tillwise.operators.cleaning import clean_basic
from tillwise.plans import jobs as J
from tillwise.sources.tables import read_pos_lines, read_table


def test_resume_after_stop_gives_same_manifest(spark, sf0001, scratch):
    pos = read_pos_lines(spark, sf0001)
    full = J.prepare_training_set(pos, os.path.join(scratch, "full")).collect()[0]
    # a run stopped after writing the cleaned lines and half an artifact
    part = os.path.join(scratch, "part")
    J.write_table(clean_basic(pos), f"{part}/cleaned")
    pos.limit(3).write.parquet(f"{part}/user_features/garbage")
    resumed = J.resume_training_set(pos, part).collect()[0]
    assert resumed == full
    assert spark.read.parquet(f"{part}/user_features").count() == spark.read.parquet(f"{scratch}/full/user_features").count()
    assert full.n_train + full.n_test == clean_basic(pos).count()


def test_resume_rebuilds_only_what_is_missing_or_outdated(spark, scratch):
    def written(name):
        return sorted(f for f in os.listdir(f"{out}/{name}") if f.startswith("part-"))

    out = f"{scratch}/set"
    pos = lines_df(spark, [line(user=f"u{i % 5}", item=f"I{i % 7}", ticket=i, price=float(i)) for i in range(40)])
    full = J.resume_training_set(pos, out).collect()
    names = ["interactions", "item_similarities", "user_features", "item_features"]
    first = {n: written(n) for n in names}
    os.remove(f"{out}/user_features/_SUCCESS")  # as after a stop while it was written
    assert J.resume_training_set(pos, out, top_k=3).collect() == full
    assert {n for n in names if written(n) != first[n]} == {"user_features", "item_similarities"}
    more = pos.union(lines_df(spark, [line(user="new", item="NEW")]))
    J.write_table(clean_basic(more), f"{out}/cleaned")
    second = {n: written(n) for n in names}
    assert J.resume_training_set(more, out).first().n_users == 6
    assert all(written(n) != second[n] for n in names)


def test_model_reload_tolerates_missing_artifacts(spark, sf0001, scratch):
    with pytest.raises(FileNotFoundError):
        J.load_model(spark, os.path.join(scratch, "absent"))
    folder = os.path.join(scratch, "model")
    os.makedirs(folder)
    read_table(spark, sf0001, "item_factors").write.parquet(f"{folder}/item_factors")
    model = J.load_model(spark, folder)
    assert model.table("user_factors").count() == 0
    assert model.table("item_factors").count() > 0
    assert model.table("popularity").columns[0] == "item_id"


def test_clean_exports_types_and_quarantines(spark, scratch):
    # made-up raw export rows: every cell is text, some cells are dirty
    loyal = spark.createDataFrame(
        [
            ("1", "10", "2025-01-02 10:00:00", "12.5", " 41", "A", "2.0", "1,25"),
            ("1", "10", "2025-01-02 10:00:00", "12.5", " 41", "A", "2.0", "1,25"),
            ("2", "11", "03/01/2025 09:30", " 7 ", "42", "B", "1.5", "free"),
            ("2", "12", "N/A", "7", "42", "B", "1", "2"),
            ("2", "13", "2025-02-30 10:00:00", "7", "42", "B", "1", "2"),
            ("3", "14", "2025-01-04 11:00:00", "-3", "43", "C", "1", "2"),
            ("3", "15", "2025-01-04 11:00:00", "3", "43", "C", "-1", "-2"),
            ("3", "16", "2025-01-04 11:00:00", None, "43", "D", "x", "nan"),
        ],
        "a string, b string, c string, d string, e string, f string, g string, h string",
    )
    new = spark.createDataFrame(
        [("20", "4", "2025-12-05 08:00:00", "5", "44", "E", "0", "-1.5")],
        "a string, b string, c string, d string, e string, f string, g string, h string",
    )
    out = os.path.join(scratch, "clean")
    got = sorted(
        (r.ticket_number, r.pos_number, str(r.ticket_datetime), r.ticket_amount, r.user_id, r.units_sold, r.item_price, r.user_type)
        for r in J.clean_exports(loyal, new, out).collect()
    )
    assert got == [
        (10, 1, "2025-01-02 10:00:00", 12.5, " 41", 2, 0.0, "loyal"),
        (11, 2, "2025-01-03 09:30:00", 7.0, "42", 1, 0.0, "loyal"),
        (16, 3, "2025-01-04 11:00:00", 0.0, "43", 1, 0.0, "loyal"),
        (20, 4, "2025-12-05 08:00:00", 5.0, "44", 0, -1.5, "new"),
    ]
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    assert spark.read.option("header", True).csv(f"{out}/validation").count() == 2


def test_history_lookup_reads_only_the_buckets_of_its_users(spark, scratch):
    rows = [line(user=f"u{i % 20}" if i % 21 else None, ticket=i, ts=dt.datetime(2025, 1, 1 + i % 28)) for i in range(200)]
    J.store_history(lines_df(spark, rows), f"{scratch}/history", buckets=16)
    users = spark.createDataFrame([("u3",), ("u3",), ("u11",), ("nobody",)], "user_id string")
    found = J.stored_history(users, f"{scratch}/history", buckets=16)
    got = list(map(tuple, found.collect()))
    assert sorted(got) == sorted(r for r in rows if r[4] in ("u3", "u11"))
    assert [r[2] for r in got] == sorted((r[2] for r in got), reverse=True)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
