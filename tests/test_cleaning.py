import datetime as dt

from pyspark.sql import functions as F

from helpers import line, lines_df, most_moved
from tillwise.operators import analytics as A
from tillwise.operators import cleaning as C

NOW = dt.datetime(2026, 1, 3, 12, 0)


def test_clean_basic_rules(spark):
    rows = [
        line(item="A", price=None, units=None),          # filled: price 0, units 1
        line(item="A", price=None, units=None),          # exact repeat after filling
        line(item="B", units=-1),                        # return
        line(item="C", amount=-5.0),                     # refund
        line(item="D", price=-2.0, units=0),             # negative price and zero units stay
        line(item="E", price=float("nan")),              # NaN price becomes 0
    ]
    out = C.clean_basic(lines_df(spark, rows)).collect()
    got = sorted((r.item_id, r.item_price, r.units_sold) for r in out)
    assert got == [("A", 0.0, 1), ("D", -2.0, 0), ("E", 0.0, 1)]


def test_cleaning_summary_charges_first_rule(spark):
    rows = [
        line(item="A"), line(item="A"),                  # one repeat
        line(item="B", units=-1), line(item="B", units=-1),  # repeat of a return: charged to duplicates once
        line(item="C", amount=-1.0),
        line(item=None, user=None, price=None),          # three null cells
        line(item="Z", price=0.0, user_type="new"),
    ]
    pos = lines_df(spark, rows)
    summary = {r.user_type: r for r in C.cleaning_summary(pos, C.zero_price_items(pos)).collect()}
    loyal = summary["loyal"]
    assert loyal.original_records == 6
    assert loyal.duplicates_removed == 2
    assert loyal.negative_units_removed == 1
    assert loyal.negative_ticket_removed == 1
    assert loyal.final_records == 2
    assert loyal.nulls_found == 3
    assert loyal.users == 1 and loyal.items == 1
    assert summary["new"].zero_price_items_count == 1


def test_zero_price_items_either_cohort(spark):
    rows = [
        line(item="Z", price=0.0), line(item="Z", price=None), line(item="Z", price=3.0, user_type="new", user="n1"),
        line(item="P", price=1.0), line(item="P", price=0.0),
        line(item="Q", price=None, user_type="new"),
        line(item=None, price=0.0),
    ]
    pos = lines_df(spark, rows)
    z = C.zero_price_items(pos).collect()
    assert [(r.item_id, r.loyal_occurrences, r.new_occurrences, r.loyal_unique_users, r.new_unique_users) for r in z] == [
        ("Z", 2, 1, 1, 1)
    ]
    kept = C.drop_zero_price_items(pos).collect()
    assert sorted(str(r.item_id) for r in kept) == ["None", "P", "P", "Q"]


def test_strict_clean_dirty_frame(spark):
    rows = [
        line(user="1", item="A", units=1, price=10.0, ticket=1, ts=NOW),
        line(user="2", item="B", units=2, price=-5.0, ticket=2, ts=NOW),
        line(user="3", item=" ", units=-1, price=20.0, ticket=3, ts=NOW),
        line(user=None, item="D", units=3, price=30.0, ticket=4, ts=None),
        line(user="4", item="E", units=4, price=None, ticket=5, ts=NOW),
        line(user="4", item="E", units=4, price=40.0, ticket=5, ts=NOW),
        line(user="5", item="F", units=0, price=50.0, ticket=6, ts=NOW + dt.timedelta(days=365)),
        line(user="1", item="A", units=1, price=10.0, ticket=1, ts=NOW),                       # true repeat
        line(user="6", item="G", units=1, price=10.0, ticket=7, ts=NOW + dt.timedelta(days=30)),  # valid but future
    ]
    out = C.clean_strict(lines_df(spark, rows), dt.datetime(2026, 1, 4)).collect()
    got = sorted((r.user_id, r.item_id, r.units_sold, round(r.item_price, 6)) for r in out)
    # median of the 8 non-null prices left after dropping the null user (10,-5,20,40,50,10,10) and the
    # 99th percentile caps are computed per cohort from the surviving lines
    assert [g[:2] for g in got] == [("1", "A"), ("4", "E"), ("4", "E")]
    assert all(isinstance(g[2], float) for g in got)
    prices = sorted(g[3] for g in got)
    assert prices[0] == 10.0 and prices[-1] < 40.0


def test_validate_reports_without_failing(spark):
    rows = [line(item="A", price=-1.0), line(item=None)]
    rep = C.validate_transactions(C.clean_basic(lines_df(spark, rows))).collect()[0]
    assert rep.negative_prices == 1 and rep.null_cells == 1 and rep.passed is False


def test_csv_round_trip(spark, sf0001, scratch):
    import os

    from tillwise.plans.jobs import write_table
    from tillwise.sources.tables import read_pos_lines, read_table

    lines = C.clean_basic(read_pos_lines(spark, sf0001))
    write_table(lines, os.path.join(scratch, "pos_lines.csv"), fmt="csv")
    back = read_table(spark, scratch, "pos_lines", fmt="csv")
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_dropping_zero_price_items_moves_no_lines(spark):
    rows = [line(pos=i, item="A", price=2.0) for i in range(300)]
    rows += [line(pos=i, item="free", price=0.0) for i in range(5)] + [line(item=None, price=0.0)]
    kept = C.drop_zero_price_items(lines_df(spark, rows).repartition(4))
    assert len([r for r in kept.collect() if r.item_id == "A"]) == 300
    assert kept.filter("item_id is null").count() == 1 and kept.filter("item_id = 'free'").count() == 0
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()


def test_receipt_sizes_need_no_shuffle_of_lines(spark):
    lines = lines_df(spark, [line(pos=i, ticket=i % 3, price=float(i)) for i in range(300)]).coalesce(1)
    sizes = A.basket_size_histogram(C.drop_zero_price_items(lines))
    assert sum(r["count"] for r in sizes.collect()) == 3
    assert most_moved(sizes) <= 50  # one row for each bin
