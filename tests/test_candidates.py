import datetime as dt
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tillwise.operators import serving as S
from tillwise.operators.model import Model


def _model(spark, users, items, owned, pop):
    def t(rows, schema):
        return spark.createDataFrame(rows, schema)

    return Model.from_tables(
        {
            "user_factors": t(users, "user_id string, features array<float>"),
            "item_factors": t(items, "item_id string, features array<float>"),
            "user_items": t(owned, "user_id string, item_id string, last_purchase timestamp_ntz"),
            "user_confidence": t([(u, 1.0, 0.5) for u, _ in users], "user_id string, signal_total double, confidence double"),
            "popularity": t(pop, "item_id string, avg_price double, popularity_score double, pop_rank int"),
        }
    )


def test_price_range_lookup_matches_brute_force(spark):
    rnd = random.Random(4)
    items = [(f"i{j}", rnd.choice([0.0, -1.0, rnd.uniform(0.01, 200)]), j + 1) for j in range(300)]
    ranges = [(r, rnd.choice([None, rnd.uniform(-2, 50)]), rnd.choice([None, rnd.uniform(0, 250)])) for r in range(40)]
    it = spark.createDataFrame(items, "item_id string, price double, pop_rank int")
    rg = spark.createDataFrame(ranges, "range_id bigint, lo double, hi double")
    got = {}
    for r in S.top_items_in_price_range(it, rg, 20).collect():
        got.setdefault(r.range_id, []).append((r["rank"], r.item_id))
    for rid, lo, hi in ranges:
        expect = [i for i, p, _ in sorted(items, key=lambda x: x[2]) if (lo is None or p >= lo) and (hi is None or p <= hi)][:20]
        assert [x[1] for x in sorted(got.get(rid, []))] == expect
