"""Each query with reference SQL matches DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from tillwise.plans import queries as Q
from tillwise.plans.oracles import ORACLE_SQL

TABLES = ["pos_lines", "rec_requests", "basket_requests", "similar_requests", "user_factors", "item_factors"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def con(sf0001):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf0001, t)}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, con, sf0001, name):
    df = getattr(Q, name)(spark, sf0001)
    got = _rows(tuple(r) for r in df.collect())
    res = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in res.description]
    expect = _rows(res.fetchall())
    assert cols == df.columns
    assert len(got) == len(expect)
    for g, e in zip(got, expect):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), (name, g, e)
            else:
                assert a == b, (name, g, e)
