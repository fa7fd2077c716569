"""Hard negatives by residue arithmetic against plain whole-number products."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tillwise.llm import negatives


def expected(rows, every=5):
    """Brute force over (id, label, vector) with Python's whole numbers."""
    known = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            known[i, label, tuple(math.floor(256 * float(np.float32(x))) for x in v)] = None
    out = []
    for a, label, vector in known:
        if a % every:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, other, v in known if i != a)
        positives = [(i, -s) for s, i, other in scored if other == label][:5]
        for positive, high in positives:
            fitting = [(i, -s) for s, i, other in scored if other != label and 50 * high <= -100 * s <= 95 * high]
            out += [(a, positive, n, i, high, s) for n, (i, s) in enumerate(fitting[:3], 1)]
    return sorted(out)


@pytest.fixture
def small_blocks(monkeypatch):
    for name, size in (("BLOCK", 60), ("ANCHOR_BLOCK", 11), ("STEP", 4)):
        monkeypatch.setattr(negatives, name, size)


def test_equals_brute_force(spark, small_blocks):
    rng = random.Random(8)
    base = [[rng.gauss(0, 0.4) for _ in range(5)] for _ in range(6)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, 0.2) for x in rng.choice(base)]) for i in range(250)]
    rows += [(i, i % 3, rows[i % 20][2]) for i in range(250, 300)]
    rows += rows[:25]
    rows += [(5, 1, [0.5] * 5), (300, None, [0.1] * 5), (305, 1, None), (None, 1, [0.3] * 5), (310, 1, [math.nan] * 5)]
    rows += [(315, 1, [None] + [0.5] * 4), (320, 2, [0.0] * 5), (325, 2, [math.inf] * 5), (330, 2, [1.0, 0.5]), (335, 7, [0.3] * 5), (340, 1, [])]
    frame = spark.createDataFrame(rows, "id bigint, label int, vector array<float>")
    got = negatives.hard_negatives(frame, "id % 5 = 0")
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert negatives.hard_negatives(frame.filter("id > 900"), "id % 5 = 0").count() == 0


@pytest.mark.parametrize("size", [1.0, 1e4, 1e9, 3e38])
def test_scores_of_any_size_are_exact(size):
    rng = np.random.default_rng(3)
    one, other = ((rng.uniform(-size, size, (7, 1200))).astype(np.float32) for _ in range(2))
    whole = [negatives.quantised(pa.chunked_array([pa.array(list(x))])) for x in (one, other)]
    found = negatives.Residues(*whole).scores(slice(2, 6))
    plain = [[[int(x) for x in row] for row in block] for block in whole]
    for i, row in enumerate(plain[0][2:6]):
        for j, column in enumerate(plain[1]):
            score = sum(map(int.__mul__, row, column))
            assert found[i, j] == min(max(score, -(2**63)), 2**63 - 1)


def test_window_below_a_positive():
    scores = np.array([-7, 0, 1, 19, 20, 199, 2**62])
    lowest, highest = negatives.window_below(scores)
    assert lowest.tolist() == [-(-50 * int(s) // 100) for s in scores]
    assert highest.tolist() == [95 * int(s) // 100 for s in scores]
