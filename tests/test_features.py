import datetime as dt
import math

from pyspark.sql import functions as F

from helpers import line, lines_df, most_rows
from tillwise.functions.materialize import materialize
from tillwise.operators import features as FT
from tillwise.operators.cleaning import clean_basic

T0 = dt.datetime(2025, 1, 1, 10)


def test_implicit_signal_points(spark):
    rows = [
        line(user="u", item="A", units=1, price=2.0),
        line(user="u", item="A", units=1, price=2.0, ticket=2),
        line(user="v", item="B", units=2, price=0.0, ticket=3),
        line(user="v", item="B", units=2, price=4.0, ticket=4),
    ]
    sig = {(r.user_id, r.item_price): r.implicit_signal for r in FT.implicit_feedback(lines_df(spark, rows)).collect()}
    assert abs(sig[("u", 2.0)] - math.log(2)) < 1e-12
    assert abs(sig[("v", 0.0)] - math.sqrt(0.1 * math.log(2))) < 1e-12


def test_signal_moves_the_lines_once(spark):
    rows = [line(user=f"u{i % 5}", item=f"I{i % 3}", ticket=i) for i in range(30)]
    sig = FT.implicit_feedback(clean_basic(lines_df(spark, rows)))
    assert len(sig.collect()) == 30
    plan = sig._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    moved = [step for step in plan.splitlines() if "Exchange" in step and "ReusedExchange" not in step and "ticket_number" in step]
    dealt = [step for step in plan.splitlines() if "REPARTITION_BY_COL" in step and "ReusedExchange" not in step]
    assert len(dealt) == 1 and not moved


def test_signal_of_stored_lines_moves_none_of_them(spark):
    rows = [line(user=f"u{i % 5}", item=f"I{i % 3}", ticket=i, price=float(i % 7), units=i % 4) for i in range(40)] + [line(ticket=41)] * 2
    lines = lines_df(spark, rows)
    expect = sorted(FT.implicit_feedback(lines).collect())
    stored = materialize(FT.training_lines(lines))
    sent, paired = FT.stored_feedback(stored), FT.stored_feedback(stored, sent=0)
    for got in (sent, paired):
        found = sorted(got.collect())
        assert [r[:-1] for r in found] == [r[:-1] for r in expect]
        assert all(abs(a[-1] - b[-1]) < 1e-12 for a, b in zip(found, expect, strict=True))
        assert "hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()


def test_repurchase_gaps(spark):
    rows = [
        line(user="u", item="A", ts=dt.datetime(2025, 1, 1, 23), ticket=1),
        line(user="u", item="A", ts=dt.datetime(2025, 1, 2, 1), ticket=2),
        line(user="u", item="A", ts=dt.datetime(2025, 1, 12, 1), ticket=3),
        line(user="u", item="B", ts=dt.datetime(2025, 1, 12, 1), ticket=3),
    ]
    sig = FT.implicit_feedback(lines_df(spark, rows))
    cyc = {r.item_id: r for r in FT.repurchase_cycles(sig).collect()}
    a = cyc["A"]
    assert (a.avg_cycle_days, a.median_cycle_days, a.min_cycle_days, a.max_cycle_days, a.sample_size) == (5.0, 5.0, 0.0, 10.0, 2)
    b = cyc["B"]
    assert (b.avg_cycle_days, b.sample_size) == (30.0, 0)


def test_splits_partition_the_lines(spark):
    rows = [line(ticket=i, item=f"I{i % 7}", ts=T0 + dt.timedelta(hours=i % 13)) for i in range(53)] + [line(ticket=99, ts=None)]
    df = lines_df(spark, rows)
    ts = FT.time_split(df).collect()
    assert len(ts) == 54 and sum(r.split == "train" for r in ts) == math.floor(0.8 * 54)
    assert max(r.ticket_datetime for r in ts if r.split == "train") <= min(
        r.ticket_datetime for r in ts if r.split == "test" and r.ticket_datetime is not None
    )
    rs = FT.random_split(df).collect()
    assert len(rs) == 54 and sum(r.split == "test" for r in rs) == math.ceil(0.2 * 54)
    again = FT.random_split(df.repartition(5)).collect()
    assert sorted(map(tuple, rs)) == sorted(map(tuple, again))


def test_spending_segments_quartiles(spark):
    rows = [line(user=f"u{i}", item="A", price=float(i + 1), ticket=i) for i in range(8)]
    segs = {r.user_id: r.segment for r in FT.spending_segments(lines_df(spark, rows)).collect()}
    assert [segs[f"u{i}"] for i in range(8)] == ["small"] * 2 + ["low_average"] * 2 + ["average"] * 2 + ["high"] * 2


def test_user_profiles_loyal_precedence(spark):
    rows = [
        line(user="b", item="A", price=2.0), line(user="b", item="B", price=9.0, user_type="new", ticket=2),
        line(user="n", item="C", price=3.0, user_type="new", ticket=3),
    ]
    prof = {r.user_id: r for r in FT.user_profiles(lines_df(spark, rows)).collect()}
    assert prof["b"].is_loyal and prof["b"].total_purchases == 1 and prof["b"].avg_item_price == 2.0
    assert not prof["n"].is_loyal and prof["n"].segment == "average"


def test_index_ids_reads_the_lines_once(spark):
    n = spark.sparkContext.accumulator(0)

    def seen(at):
        n.add(1)
        return at

    rows = [line(ts=dt.datetime(2025, 1, 1 + i % 9), user=f"u{i % 7}", item=f"I{i % 5}") for i in range(40)]
    lines = lines_df(spark, rows).withColumn("ticket_datetime", F.udf(seen, "timestamp_ntz")("ticket_datetime"))
    got = {(r.kind, r.id): r.idx for r in FT.index_ids(lines).collect()}
    for kind, at in (("user", 4), ("item", 5)):
        first = sorted((min(r[2] for r in rows if r[at] == x), x) for x in {r[at] for r in rows})
        assert [got.pop((kind, x)) for _, x in first] == list(range(len(first)))
    assert not got and n.value == len(rows)


def test_index_ids_of_interactions_are_those_of_the_lines(spark):
    rows = [line(ts=dt.datetime(2025, 1, 1 + i * 11 % 28), user=f"u{i * 5 % 7}", item=f"I{i % 5}") for i in range(40)]
    lines = lines_df(spark, [*rows, line(ts=None, user="u0"), line(ts=None, user="late")]).withColumn("implicit_signal", F.lit(1.0))
    pairs = FT.first_interactions(lines)
    assert sorted(FT.index_ids(pairs).collect()) == sorted(FT.index_ids(lines).collect())
    assert sorted(pairs.drop("ticket_datetime").collect()) == sorted(FT.interactions(lines).collect())


def test_training_set_features_read_the_lines_once(spark):
    lines = lines_df(spark, [line(pos=i, user=f"u{i % 3}", item=f"I{i % 2}", price=float(i)) for i in range(60)])
    for features, rows in ((FT.user_features(lines), 3), (FT.item_features(lines), 2)):
        assert len(features.collect()) == rows
        assert most_rows(features) <= rows
