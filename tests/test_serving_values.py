"""The serving path on a small made-up shop, worked out by hand.

The loyal customer L owns A and B, the new customer N owns A, and X is unknown."""

import pytest
from tillwise.operators import serving as S
from tillwise.operators.model import Model, empty_table


@pytest.fixture(scope="module")
def model(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    neighbours = [("A", "C", 0.8, 1), ("A", "B", 0.5, 2), ("B", "D", 1.2, 1), ("B", "C", 0.4, 2)]
    return Model.from_tables({
        "similarity": table(neighbours, "item_id string, similar_item_id string, similarity double, rank int"),
        "item_confidence": table([("B", 0.1), ("C", 0.9)], "item_id string, confidence double"),
        "popularity": table(
            [("A", 1.0, 1.0, 1), ("D", 20.0, 0.6, 2), ("C", 12.0, 0.2, 3), ("B", 3.0, 0.1, 4)],
            "item_id string, avg_price double, popularity_score double, pop_rank int",
        ),
        "user_items": table([("L", "A", None), ("L", "B", None), ("N", "A", None)], "user_id string, item_id string, last_purchase timestamp_ntz"),
        "status": table([("L", True), ("N", False)], "user_id string, is_loyal boolean"),
        "bands": table([("average", 1.0, 3.0, 1)], "segment string, price_min double, price_max double, user_count bigint"),
        "user_confidence": table([("L", 0.7)], "user_id string, confidence double"),
        "user_factors": empty_table(spark, "user_factors"),
        "item_factors": empty_table(spark, "item_factors"),
    })


def listed(df, *columns):
    found = {}
    for r in df.orderBy("request_id", "rank").collect():
        found.setdefault(r.request_id, []).append(tuple(round(r[c], 4) if isinstance(r[c], float) else r[c] for c in columns))
    return found


def test_visitors_and_similar_items(spark, model):
    visits = spark.createDataFrame([(1, 2, 12.0), (2, None, None), (3, 21, None), (4, 3, 0.5)], "request_id bigint, n int, price_max double")
    assert listed(S.visitor_recommendations(visits, model), "item_id") == {1: [("A",), ("C",)], 2: [("A",), ("D",), ("C",), ("B",)]}
    asked = spark.createDataFrame([(1, "A", 1), (2, "B", None), (3, "?", 5)], "request_id bigint, item_id string, n int")
    assert listed(S.similar_items(asked, model), "item_id", "relevance_score", "confidence_score", "item_price") == {
        1: [("C", 0.8, 0.9, 12.0)], 2: [("D", 1.0, None, 20.0), ("C", 0.3333, 0.9, 12.0)]
    }


def test_price_bounds_apply_to_results(spark):
    recs = spark.createDataFrame([(1, 2.0), (1, 5.0), (2, 5.0), (3, 5.0)], "request_id bigint, item_price double")
    bounds = spark.createDataFrame([(1, 2.0, 4.0), (2, 0.0, None), (3, 6.0, None)], "request_id bigint, price_min double, price_max double")
    assert sorted(map(tuple, S.price_filter(recs, bounds).collect())) == [(1, 2.0), (2, 5.0)]
