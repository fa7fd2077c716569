"""Campaign lists and small summaries on hand-worked lines."""

import datetime as dt
import random

from helpers import line, lines_df, most_moved
from tillwise.operators import analytics as A
from tillwise.operators import campaigns as CP
from tillwise.operators import features as FT
from tillwise.operators import pricing as P

T0 = dt.datetime(2025, 1, 1, 10)


def day(n, hour=10):
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=n)


def test_restock_reminders(spark):
    rows = [line(user="u", item="A", ts=day(0)), line(user="u", item="A", ts=day(20)), line(user="v", item="A", ts=day(0))]
    rows += [line(user="v", item="A", ts=day(20)), line(user="v", item="A", ts=day(40)), line(user="w", item="A", ts=day(1))]
    got = CP.restock_reminders(lines_df(spark, rows), day(50)).collect()
    assert [tuple(r) for r in got] == [("u", "A", day(20), 30, 20.0, 0.5)]
    late = {r.user_id: r.urgency for r in CP.restock_reminders(lines_df(spark, rows), day(500)).collect()}
    assert late == {"u": 1.0, "v": 1.0}


def test_deal_alerts(spark):
    lines = lines_df(spark, [
        line(item="A", price=4.0, ts=day(1)), line(item="A", price=2.0, ts=day(3)), line(item="A", price=2.5, ts=day(3)),
        line(item="A", price=1.0, ts=day(9)), line(item="B", price=5.0, ts=day(3)), line(item="C", price=1.0, ts=day(3)),
    ])
    kind = "Price Sensitive (Elastic)"
    elasticity = spark.createDataFrame([("A", 3.0, kind), ("B", 4.0, kind), ("C", 9.0, "Neutral")], "item_id string, avg_price double, elasticity_type string")
    bought = spark.createDataFrame([("u", "A", day(1)), ("v", "B", day(1)), ("v", "C", day(1))], "user_id string, item_id string, last_purchase timestamp_ntz")
    assert [tuple(r) for r in CP.deal_alerts(lines, elasticity, bought, day(5)).collect()] == [("u", "A", 2.0, 3.0, 1.0, day(1))]


def test_basket_lift(spark):
    baskets = [["A", "B"], ["A", "A", "B"], ["A"], ["C"]]
    rows = [line(ticket=t, item=i) for t, items in enumerate(baskets) for i in items]
    rows += [line(ticket=9, item="A", user_type="new"), line(ticket=None, item="B")]
    got = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in A.basket_lift(lines_df(spark, rows)).collect()]
    assert got == [("A", "B", 2, 0.75, 0.5, round(2 / 3, 9), 1.0, round(4 / 3, 9))]


def test_copurchase_pairs_are_the_same_with_any_first_bound(spark):
    rnd = random.Random(12)
    rows = [line(ticket=t, item=f"I{min(rnd.randrange(40), rnd.randrange(40))}") for t in range(150) for _ in range(rnd.randint(1, 7))]
    lines = lines_df(spark, rows)
    whole = [tuple(r) for r in A.copurchase_pairs(lines, top=6, first_items=40).collect()]
    assert len(whole) == 6
    assert whole == [tuple(r) for r in A.copurchase_pairs(lines, top=6, first_items=5).collect()]
    assert whole == [tuple(r) for r in A.copurchase_pairs(lines, top=6, first_items=2).collect()]


def test_catalogue_and_presence(spark):
    lines = lines_df(spark, [line(item="A", price=1.0), line(item="A", price=3.0), line(item="B", price=6.0, user=None)])
    assert tuple(FT.catalog_summary(FT.item_catalog(lines)).first()) == (2, 1.0, 6.0, 4.0)
    assert tuple(FT.catalog_summary(FT.item_catalog(lines.limit(0))).first()) == (0, None, None, None)
    assert [tuple(r) for r in FT.presence_interactions(lines).collect()] == [("u1", "A", 1)]


def test_lines_of_a_hot_item_are_added_up_where_they_are(spark):
    rows = [line(pos=i, ts=T0 + dt.timedelta(hours=i), item="bag", price=1.0 + i % 2, units=3 - 2 * (i % 2)) for i in range(400)]
    lines = lines_df(spark, rows).coalesce(1)
    elasticity = P.item_elasticity(lines, P.price_variation(lines))
    assert [(r.item_id, r.num_purchases) for r in elasticity.collect()] == [("bag", 400)]
    assert most_moved(elasticity) <= 4
    bought = spark.createDataFrame([(f"u{i}", "bag", T0) for i in range(300)], "user_id string, item_id string, last_purchase timestamp_ntz")
    alerts = CP.deal_alerts(lines, elasticity, bought.coalesce(1), T0 + dt.timedelta(hours=398))
    assert {(r.current_price, r.avg_price) for r in alerts.collect()} == {(1.0, 1.5)}
    assert alerts.count() == 300 and most_moved(alerts) <= 4
