"""The impact-ordered index against all inner products."""

import math
import random

import numpy as np

from tillwise.llm import topk


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 150)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 9)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(400)]
    rows += [(i, rows[i % 10][1]) for i in range(400, 500)]
    rows += [(500, None), (550, [math.nan] * 6), (551, [None] + [0.5] * 5), (600, [0.0] * 6), (650, [1.0, math.inf]), (700, [0.4, -0.2]), (750, [])]
    rows += [(3, [0.9] * 6), (3, [0.9] * 6)]
    frame = spark.createDataFrame(rows, "id bigint, vector array<float>")
    whole = {}
    for i, v in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole.setdefault(i, []).append([math.floor(256 * float(np.float32(x))) for x in v] + [0] * (6 - len(v)))
    got = {}
    for r in topk.top_k(frame, frame.filter("id % 50 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    expected = {}
    for q in (i for i in whole if i % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q][0], v, strict=True)), i) for i, vs in whole.items() if i != q for v in vs]
        expected[q] = [(n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert {q: sorted(x) for q, x in got.items()} == expected


def test_repeated_queries_are_searched_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [2.0, 0.0]), *((i, [i / 8, 1.0]) for i in range(1, 6))]
    frame = spark.createDataFrame(rows, "id bigint, vector array<float>")
    got = sorted(map(tuple, topk.top_k(frame, frame.filter("id = 0"), 3).collect()))
    assert got == [(0, n, 6 - n, (6 - n) * 32 * 256) for n in (1, 2, 3)]


def test_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], "id bigint, vector array<float>")
    assert [tuple(r) for r in topk.top_k(frame, frame.filter("id = 0"), 5).collect()] == [(0, 1, 1, -65536)]
    assert topk.top_k(frame.filter("id > 5"), frame, 5).count() == 0
    assert topk.top_k(frame, frame.filter("id > 5"), 5).count() == 0
