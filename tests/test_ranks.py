import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.functions.ranks import asc, desc, exact_quantiles, mid_ranks, ordered_index


@pytest.fixture()
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ordered_index_of_many_ranges_matches_sort(spark, many_ranges):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 40), rnd.choice(["a", "b", None])) for i in range(700)]
    df = spark.createDataFrame(rows, "id int, v int, s string")
    ranked = ordered_index(df, desc("v") + asc("s") + [F.col("id")], running="v", running_name="cum")
    got = sorted((r["rank"], r["id"], r["cum"]) for r in ranked.collect())
    expect = sorted(rows, key=lambda r: (-r[1], r[2] is None, r[2] or "", r[0]))
    cum = 0
    for pos, (rank, rid, c) in enumerate(got, start=1):
        cum += expect[pos - 1][1]
        assert rank == pos and rid == expect[pos - 1][0] and c == cum


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    vals = [rnd.uniform(-3, 9) for _ in range(301)] + [None, float("nan")]
    df = spark.createDataFrame([(v, "g1" if i % 3 else "g2") for i, v in enumerate(vals)], "x double, g string")
    qs = [0.25, 0.33, 0.5, 0.67, 0.99]
    got = exact_quantiles(df, "x", qs, group=["g"]).collect()
    for r in got:
        clean = [v for i, v in enumerate(vals) if v is not None and v == v and ("g1" if i % 3 else "g2") == r["g"]]
        for i, q in enumerate(qs):
            assert abs(r[f"q{i}"] - np.quantile(clean, q)) < 1e-9


def test_exact_quantiles_of_uneven_values(spark):
    values = [0.0] * 40 + [-1e300, 1e300, 1e-300, 5.0, 5.0, 5.0000000000000009] + [float(2**i) for i in range(50)]
    df = spark.createDataFrame([(v, None) for v in values] + [(7.0, "one"), (None, "none")], "x double, g string")
    qs = [0.0, 0.3, 0.5, 0.77, 1.0]
    got = {r["g"]: r[1:] for r in exact_quantiles(df, "x", qs, group=["g"], bins=3).collect()}
    assert got == {None: tuple(np.quantile(values, qs).tolist()), "one": (7.0,) * 5}
    assert exact_quantiles(df, "x", [0.5]).first()[0] == np.median([*values, 7.0])


def test_mid_ranks_average_ties(spark):
    df = spark.createDataFrame([(1.0, 2), (2.0, 1), (5.0, 3)], "v double, cnt bigint")
    got = {r["v"]: r["mid_rank"] for r in mid_ranks(df, "v").collect()}
    assert got == {1.0: 1.5, 2.0: 3.0, 5.0: 5.0}
