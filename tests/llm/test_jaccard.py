"""The Jaccard join against a comparison of all pairs, on made-up texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from tillwise.llm import jaccard


def shingles(text, words):
    found = (text or "").lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(texts, words, percent):
    """Per id: number of shingles and smallest id reachable."""
    sets = {i: shingles(t, words) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            one, other = root[a], root[b]
            root = {i: min(one, other) if r in (one, other) else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def edited(rng, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = rng.choices(vocabulary, k=rng.randrange(3))
    return words


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (1, 75)])
def test_equals_brute_force(spark, monkeypatch, words, percent):
    monkeypatch.setattr(jaccard, "_PAIRS", 50)
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(600)]
    shared = rng.choices(vocabulary, k=30)
    texts = [rng.choices(vocabulary, k=rng.randint(1, 90)) for _ in range(60)]
    texts += [[*t, *shared] for t in texts[:25]]
    base = rng.choices(vocabulary, k=120)
    texts += [edited(rng, base, rng.randrange(9), vocabulary) for _ in range(80)]
    texts += [edited(rng, t, rng.randrange(4), vocabulary) for t in texts[:60]]
    texts = [" ".join(t) for t in texts] + [None, "", " \t", "one", "ONE", "two words", "W1 W2 w3 w4 w5", "w1 w2 w3 w4 w5", " ".join(base).upper()]
    texts += [texts[100]] * 5
    named = dict(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in named.items()], "doc_id bigint, text string, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs.repartition(3), words, percent).collect()}
    assert got == brute_force(named, words, percent)


def test_rows_with_repeated_ids_or_none(spark):
    long, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "vu")
    rows = [(None, long), (4, long), (4, other), (7, other + " end"), (9, None), (9, "x"), (None, None), (5, "start " + long)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id or 0), r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 0, 0), (0, 36, 0), (4, 36, 4), (4, 36, 4), (5, 37, 4), (7, 37, 4), (9, 0, 9), (9, 1, 9)
    ]
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_similar_sets_always_share_an_index_key():
    rng = np.random.default_rng(5)
    for _ in range(4000):
        percent = int(rng.choice([75, 80, 85, 93]))
        both = rng.choice(10_000, rng.integers(1, 75), replace=False)
        cut = np.sort(rng.integers(0, max(1, len(both) // 4) + 1, 2))
        one, other = np.sort(both[cut[0] :]), np.sort(np.r_[both[: cut[0]], both[cut[1] :]])
        common = np.sort(rng.choice(10_000, rng.integers(0, 10_000), replace=False))
        shared = len(np.intersect1d(one, other))
        if 100 * shared < percent * len(np.union1d(one, other)) or np.array_equal(one, other):
            continue
        (a, a_left), (b, b_left) = (jaccard.index_keys(x, common, percent) for x in (one, other))
        met, i, j = np.intersect1d(a, b, return_indices=True)
        assert len(met)
        assert np.minimum(a_left[i], b_left[j]).max() >= shared


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(6)
    for size in (1, 2, 5, 60, 300, 4000):
        one = rng.integers(-(1 << 63), (1 << 63) - 1, size)
        for kept, added in ((size, 0), (size - size // 8, size // 9), (0, size), (size, 3 * size)):
            other = np.r_[one[:kept], rng.integers(-(1 << 63), (1 << 63) - 1, added)]
            if len(other):
                distance = jaccard.parity_distance(jaccard.parities(one), jaccard.parities(other))
                assert distance <= size - kept + added and distance % 2 == (size - kept + added) % 2
