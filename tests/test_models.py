import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import line, lines_df
from tillwise.operators import models as M
from tillwise.sources.tables import LINE_COLUMNS


def _signal_lines(spark, baskets):
    rows = []
    for t, items in enumerate(baskets):
        for j, it in enumerate(items):
            rows.append(line(ticket=t, item=it, pos=j, user=f"u{t}"))
    df = lines_df(spark, rows)
    return df.withColumn("implicit_signal", F.lit(1.0))


def test_copurchase_hand_case(spark):
    sig = _signal_lines(spark, [["A", "A", "B"], ["A", "B"], ["A"]])
    from tillwise.config import Params

    sims = M.copurchase_similarity(sig, Params(item_cf_min_weight=0.0))
    got = {(r.item_id, r.similar_item_id): (r.weight, r.similarity) for r in sims.collect()}
    assert abs(got[("A", "B")][0] - 3.0) < 1e-12 and abs(got[("A", "B")][1] - 3 / math.sqrt(6)) < 1e-9
    assert abs(got[("A", "A")][0] - 2.0) < 1e-12 and abs(got[("A", "A")][1] - 2 / 3) < 1e-9


def test_copurchase_matches_line_pairs(spark):
    rnd = random.Random(11)
    baskets = [[rnd.choice("ABCDEF") for _ in range(rnd.randint(1, 6))] for _ in range(60)]
    rows = []
    for t, items in enumerate(baskets):
        for j, it in enumerate(items):
            rows.append((line(ticket=t, item=it, pos=j, user="u"), rnd.uniform(0.1, 2.0)))
    df = spark.createDataFrame([r + (s,) for r, s in rows], lines_df(spark, []).schema.add("implicit_signal", "double"))
    from tillwise.config import Params

    got = {(r.item_id, r.similar_item_id): r.similarity for r in M.copurchase_similarity(df, Params(item_cf_min_weight=0.0)).collect()}
    w, n = {}, {}
    by_ticket = {}
    for (r, s) in rows:
        by_ticket.setdefault(r[1], []).append((r[5], s))
    for t, ls in by_ticket.items():
        if len(ls) < 2:
            continue
        for it, s in ls:
            n[it] = n.get(it, 0) + s
        for (i, (a, sa)), (j, (b, sb)) in itertools.product(enumerate(ls), repeat=2):
            if i != j:
                w[(a, b)] = w.get((a, b), 0) + math.sqrt(sa * sb)
    for (a, b), wt in w.items():
        sim = wt / math.sqrt(n[a] * n[b])
        if sim >= 0.01:
            assert abs(got[(a, b)] - sim) < 1e-9


def test_copurchase_pairs_numbers_and_orders_ties_by_id(spark, monkeypatch):
    kinds, products = [], M.products_in_tiles
    monkeypatch.setattr(M, "products_in_tiles", lambda tiles, *rest: kinds.append(tiles.schema["held"].dataType.elementType["item_id"].dataType) or products(tiles, *rest))
    sims = M.copurchase_similarity(_signal_lines(spark, [["b", "10", "9", "B"]] * 3)).collect()
    got = {a: [r.similar_item_id for r in sorted(sims, key=lambda r: r["rank"]) if r.item_id == a] for a in ("b", "10", "9", "B")}
    assert got == {"b": ["10", "9", "B"], "10": ["9", "B", "b"], "9": ["10", "B", "b"], "B": ["10", "9", "b"]}
    assert [k.simpleString() for k in kinds] == ["int"]


def test_products_of_groups_in_several_lists(spark):
    rnd = random.Random(4)
    held = {(g, f"I{i}"): rnd.randint(1, 9) for g, n in (("large", 40), ("small", 4), ("single", 1)) for i in range(n)}
    rows = spark.createDataFrame([(*k, v) for k, v in held.items()], "g string, item_id string, v bigint")
    tiles = M.in_tiles(rows, "g", ["v"], tile=8)
    lists = tiles.collect()
    assert sorted((r.g, x.item_id, x.v) for r in lists for x in r.held) == sorted((*k, v) for k, v in held.items())
    assert max(len(r.held) for r in lists) < 40
    got = {(r.a, r.b): r["product"] for r in M.products_in_tiles(tiles, "g", "v").collect()}
    expect = {}
    for (g, a), va in held.items():
        for (h, b), vb in held.items():
            if g == h and a < b:
                expect[a, b] = expect.get((a, b), 0) + va * vb
    assert got == expect


def test_cosine_matches_numpy(spark):
    rnd = random.Random(2)
    rows = [line(user=f"u{rnd.randint(0, 9)}", item=f"I{rnd.randint(0, 7)}", ticket=i) for i in range(120)]
    df = lines_df(spark, rows)
    got = {(r.item_id, r.similar_item_id): r.similarity for r in M.cosine_similarity(df).collect()}
    users = sorted({r[4] for r in rows})
    items = sorted({r[5] for r in rows})
    mat = np.zeros((len(items), len(users)))
    for r in rows:
        mat[items.index(r[5]), users.index(r[4])] += 1
    norm = np.linalg.norm(mat, axis=1)
    for i, a in enumerate(items):
        for j, b in enumerate(items):
            if i != j:
                c = mat[i] @ mat[j] / (norm[i] * norm[j])
                if c > 0.01:
                    assert abs(got[(a, b)] - c) < 1e-9


def test_popularity_scores(spark):
    rows = [line(item="A", user="u1", ticket=1), line(item="A", user="u2", ticket=2), line(item="B", user="u1", ticket=3, ts=dt.datetime(2025, 1, 3, 10))]
    pop = {r.item_id: r for r in M.popularity_model(lines_df(spark, rows)).collect()}
    assert pop["A"].popularity_score == 1.0 and pop["B"].popularity_score == 0.0
    assert pop["A"].pop_rank == 1 and pop["B"].pop_rank == 2
    assert pop["B"].recency_score == 1.0 and pop["A"].recency_score == 0.0


@pytest.mark.parametrize("large", [0, 2, 64])
def test_cosine_of_customers_with_many_tiles(spark, large):
    rnd = random.Random(8)
    # two customers with long histories and many short ones
    rows = [line(user="big1", item=f"I{j}", ticket=j) for j in range(25)]
    rows += [line(user="big2", item=f"I{j}", ticket=100 + j) for j in range(0, 30, 2)]
    rows += [line(user=f"u{rnd.randint(0, 15)}", item=f"I{rnd.randint(0, 34)}", ticket=200 + i) for i in range(150)]
    # items that nobody else buys
    rows += [line(user=u, item=f"own-{u}-{j}", ticket=500 + j) for u in ("big1", "big2") for j in range(9)]
    rows += [line(user=u, item=f"both-{j}", ticket=600 + n + j) for n, u in enumerate(("big1", "big2", "big2")) for j in range(7)]
    df = lines_df(spark, rows)
    found = M.cosine_similarity(df, top=5, tile=5, large_histories=large).collect()
    got = {(r.item_id, r.similar_item_id): (r.similarity, r["rank"]) for r in found}
    users = sorted({r[4] for r in rows})
    items = sorted({r[5] for r in rows})
    mat = np.zeros((len(items), len(users)))
    for r in rows:
        mat[items.index(r[5]), users.index(r[4])] += 1
    norm = np.linalg.norm(mat, axis=1)
    for i, a in enumerate(items):
        cands = []
        for j, b in enumerate(items):
            if i != j:
                c = mat[i] @ mat[j] / (norm[i] * norm[j])
                if c > 0.01:
                    cands.append((-c, b))
        cands.sort()
        for rank, (negc, b) in enumerate(cands[:5], start=1):
            sim, r = got[(a, b)]
            assert abs(sim + negc) < 1e-9 and r == rank
        assert len([k for k in got if k[0] == a]) == min(5, len(cands))


def test_factors_cover_every_id_and_prefer_what_was_bought(spark):
    rnd = random.Random(5)
    # two groups of customers who buy from two halves of the shop
    bought = {(f"u{u}", f"I{rnd.randrange(12) + 12 * (u % 2)}") for u in range(24) for _ in range(7)}
    pairs = spark.createDataFrame([(u, i, rnd.uniform(0.5, 3)) for u, i in sorted(bought)], "user_id string, item_id string, signal_sum double")
    users, items = (sorted({pair[k] for pair in bought}) for k in (0, 1))
    index = spark.createDataFrame([("user", u, n) for n, u in enumerate(users)] + [("item", i, n) for n, i in enumerate(items)], "kind string, id string, idx int")
    rows = M.als_model(pairs, index).collect()
    assert sorted((r.kind, r.id) for r in rows) == sorted([("user", u) for u in users] + [("item", i) for i in items])
    vectors = {(r.kind, r.id): np.array(r.features) for r in rows}
    assert all(len(v) == 64 and np.isfinite(v).all() for v in vectors.values())
    for u in users:
        scores = {i: vectors["user", u] @ vectors["item", i] for i in items}
        mine = [s for i, s in scores.items() if (u, i) in bought]
        assert np.mean(mine) > np.mean([s for i, s in scores.items() if (u, i) not in bought])
