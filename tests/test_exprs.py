import datetime as dt

from pyspark.sql import functions as F

from tillwise.functions.exprs import days_between, parse_local_time, parse_number, parse_whole, trim_ws


def test_days_floor_elapsed_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 2, 1)), (dt.datetime(2025, 1, 2, 1), dt.datetime(2025, 1, 1, 23)),
         (dt.datetime(2025, 1, 2, 1), dt.datetime(2025, 1, 12, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(days_between("a", "b")).collect()]
    assert got == [0, -1, 10]


def test_trim_unicode_spaces(spark):
    # padded ids as exported by the tills: tab, newline, no-break space
    df = spark.createDataFrame([("\t41\n",), ("  42 ",), ("43",), (None,)], "s string")
    assert [r[0] for r in df.select(trim_ws("s")).collect()] == ["41", "42", "43", None]


def test_number_parsing(spark):
    df = spark.createDataFrame([(" 2.0 ",), ("1.5",), ("x",), ("nan",), ("1,25",), ("-1",), (None,), ("",)], "s string")
    nums = [r[0] for r in df.select(parse_number("s")).collect()]
    assert nums == [2.0, 1.5, None, None, None, -1.0, None, None]
    whole = [r[0] for r in df.select(parse_whole("s")).collect()]
    assert whole == [2, None, None, None, None, -1, None, None]


def test_time_parsing(spark):
    df = spark.createDataFrame(
        [("2024-07-01 10:54:30",), ("03/02/2024 10:05",), ("2024-02-30 10:00:00",), ("N/A",), ("#VALUE!",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(parse_local_time("s")).collect()]
    assert got == [dt.datetime(2024, 7, 1, 10, 54, 30), dt.datetime(2024, 2, 3, 10, 5), None, None, None, None]
