"""Side outputs and restarts of the jobs, on hand-worked lines."""

import datetime as dt
import os

from helpers import line, lines_df

from tillwise.operators import features as FT
from tillwise.operators import pricing as P
from tillwise.plans import jobs as J
from tillwise.plans import queries as Q
from tillwise.sources.tables import read_table


def test_rfm_keeps_ids_with_line_breaks(spark, scratch):
    rows = [line(user=u, ticket=i, ts=dt.datetime(2025, 1, 1 + i, 9)) for i, u in enumerate(["a\n", "b", "c\nd", "e", "f"])]
    got = J.rfm_segmentation(lines_df(spark, rows), scratch).collect()
    assert sorted(r.user_id for r in got) == ["a\n", "b", "c\nd", "e", "f"]


def test_price_periods_need_no_item(spark):
    rows = [line(item=None, price=4.0), line(item="A", price=2.0, ticket=2)]
    month = P.price_periods(lines_df(spark, rows)).collect()[0]
    assert (month.avg_price, month.tickets) == (3.0, 2)


def test_strict_clean_report(spark, scratch):
    rows = [line(ticket=i) for i in range(3)] + [line(ticket=0), line(ticket=9, ts=dt.datetime(2099, 1, 1))]
    kept = J.strict_clean(lines_df(spark, rows), dt.datetime(2026, 1, 4), scratch)
    report = spark.read.parquet(f"{scratch}/report").collect()
    assert kept.count() == 3
    assert [tuple(r) for r in report] == [("loyal", 5, 3, 2, 40.0)]


def sheet(spark, rows, names="abcdefgh"):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names))


def test_items_with_unreadable_prices_are_not_free(spark, scratch):
    # Made-up export rows: item B has no readable price, item A costs nothing.
    rows = [("1", "1", "2025-01-02 10:00:00", "1", "u", "A", "1", "0"), ("1", "2", "2025-01-02 10:00:00", "1", "u", "B", "1", "free")]
    J.clean_exports(sheet(spark, rows), sheet(spark, []), scratch)
    audit = spark.read.option("header", True).csv(f"{scratch}/zero_price_items").collect()
    assert [r.item_id for r in audit] == ["A"]


def test_lines_are_read_by_their_headers(spark, scratch):
    with open(f"{scratch}/pos_lines.csv", "w") as out:
        out.write("PLU,Loyalty_ID,Units Sold,Shelf,Item Price\nA,u,4,top,2.5\n")
    (row,) = read_table(spark, scratch, "pos_lines", fmt="csv").collect()
    assert (row.item_id, row.user_id, row.units_sold, row.item_price, row.ticket_number) == ("A", "u", 4, 2.5, None)


def test_splits_cut_by_row(spark):
    rows = [line(ticket=i, ts=None if i > 17 else dt.datetime(2025, 1, 1 + i // 12)) for i in range(21)]
    lines = lines_df(spark, rows)
    for size, n_test in ((0.2, 5), (0.05, 2), (0.6, 13), (1.0, 21)):
        split = {r.ticket_number: r.split for r in FT.time_split(lines, size).collect()}
        assert [split[i] for i in range(21)] == ["train"] * (21 - n_test) + ["test"] * n_test
    for size, n_test in ((0.2, 5), (0.01, 1), (1.0, 21)):
        once, again = (sorted((r.ticket_number, r.split) for r in FT.random_split(x, size).collect()) for x in (lines, lines.repartition(4)))
        assert once == again and len(once) == 21 and sum(s == "test" for _, s in once) == n_test


def test_user_profiles_read_only_stored_columns_of_cleaned_lines(spark, scratch):
    rows = [line(ticket=i, user=f"u{i % 2}", price=float(i % 2), user_type=["new", "loyal"][i % 2]) for i in range(8)]
    lines_df(spark, [*rows, rows[0]]).write.parquet(f"{scratch}/pos_lines.parquet")
    profiles = Q.user_profiles(spark, scratch)
    assert sorted((r.user_id, r.is_loyal, r.total_purchases) for r in profiles.collect()) == [("u0", False, 4), ("u1", True, 4)]
    assert "ticket_amount" not in profiles._jdf.queryExecution().toString()
