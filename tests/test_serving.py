from tillwise.operators import serving as S
from tillwise.operators.cleaning import clean_basic
from tillwise.operators.features import user_items
from tillwise.plans import queries as Q
from tillwise.sources.tables import read_table


def test_basket_and_similar_items(spark, sf0001):
    baskets = {r.request_id: r for r in read_table(spark, sf0001, "basket_requests").collect()}
    for r in Q.basket_recommendations(spark, sf0001).collect():
        b = baskets[r.request_id]
        assert r.item_id not in set(b["items"] or [])
        assert r["rank"] <= (b.n if b.n is not None else 5)
    for r in Q.similar_items(spark, sf0001).collect():
        assert 0.0 <= r.relevance_score <= 1.0


def test_holdout_evaluation_against_brute_force(spark):
    from pyspark.sql import functions as F

    from tillwise.operators.serving import holdout_hit_rate

    # made-up recommendation and purchase rows
    recs = spark.createDataFrame(
        [("hybrid", "u1", "A"), ("hybrid", "u1", "B"), ("hybrid", "u2", "C"), ("item_cf", "u3", "A")],
        "primary_model string, user_id string, item_id string",
    )
    test = spark.createDataFrame(
        [("u1", "A"), ("u1", "A"), ("u1", "D"), ("u2", "E"), ("u3", "A"), (None, "A")], "user_id string, item_id string"
    )
    train = spark.createDataFrame([("u1", "D"), ("u9", "A")], "user_id string, item_id string")
    got = {r.primary_model: r for r in holdout_hit_rate(recs, train, test).collect()}
    h = got["hybrid"]
    assert h.customers == 2 and h.hit_rate == 0.5 and abs(h.precision - 1 / 3) < 1e-12 and h.recall == 0.5
    c = got["item_cf"]
    assert c.customers == 1 and c.hit_rate == 1.0 and c.precision == 1.0 and c.recall == 1.0
