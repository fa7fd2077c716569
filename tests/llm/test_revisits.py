"""Revisits against a plain search through all earlier responses."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillwise.llm import revisits

SCHEMA = f"record_id bigint, kind string, url string, captured_at timestamp, status int, headers {revisits.HEADERS}, body string, day string"


def test_as_of_join(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):  # made-up captures
        kind = rng.choice(["response", "revisit", "revisit", "metadata"])
        url = rng.choice(["http://A.org", "https://a.org:443/#top", "http://b.org/x?Q=1", "http://b.org/x?q=1", None, "http://c.org/y"])
        time = rng.choice([None, *[dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 200))] * 12])
        headers = [(n, v) for n, v in (("ETag", rng.choice(['"1"', 'W/"1"', '"2"'])), ("last-modified", rng.choice("ab"))) if rng.random() < 0.7]
        headers += [("Content-Length", str(i)), ("Date", str(i))]
        status = rng.choice([200, 200, 200, 404]) if kind == "response" else 304
        rows.append((i, kind, url, time, status, rng.choice([headers] * 9 + [None]), f"body {i}", "x"))
    page = {"http://A.org": "a.org/", "https://a.org:443/#top": "a.org/"}
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == sum(r[1] == "revisit" for r in rows)

    def validators(headers):
        values = {n.lower(): v for n, v in headers or []}
        return values.get("etag", "").removeprefix("W/"), values.get("last-modified", "")

    for i, kind, url, time, _, headers, _, _ in rows:
        if kind != "revisit":
            continue
        earlier = [
            (r[3], r[0])
            for r in rows
            if url and time and r[1] == "response" and r[4] == 200 and r[2] and r[3] and r[3] < time
            and page.get(r[2], r[2]) == page.get(url, url)
        ]
        source = rows[max(earlier)[1]] if earlier else None
        if source:
            (tag, date), (their_tag, their_date) = validators(headers), validators(source[5])
            same = tag == their_tag if tag and their_tag else date == their_date and bool(date or not (tag or their_tag))
            source = source if same else None
        assert got[i].source_id == (source and source[0])
        assert got[i].body == (source and source[6])
        assert (got[i].outcome == "resolved") == bool(source)
        if source and source[5] and headers:
            merged = {h.name.lower(): h.value for h in got[i].headers}
            assert merged["date"] == str(i) and merged["content-length"] == str(source[0])


def test_no_records(spark):
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_urls(spark):
    urls = {"HTTP://Ex.org:80?a=B#c": "ex.org/?a=B", "https://ex.org/A": "ex.org/A", " http://e.org ": "e.org/", "": None}
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r[0]: r[1] for r in frame.select("url", revisits.canonical_url(F.col("url"))).collect()} == urls
