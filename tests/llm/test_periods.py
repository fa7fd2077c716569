"""Periodic runs against a search by every period, on made-up loops."""

import hashlib
import random

import numpy as np
import pytest

from tillwise.llm import periods


def brute_force(words, length=6, least=4):
    """Every run as (start, length, period), by comparing words one period apart."""
    out = []
    for period in range(1, len(words) // least + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            run = words[start : start + size]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and size >= max(length, least * period) and not shorter:
                out.append((start, size, period))
            start = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def looped(rng, letters, size):
    words = [rng.choice(letters) for _ in range(size)]
    for _ in range(rng.randrange(3)):
        start, period = rng.randrange(size), rng.randint(1, 7)
        for i in range(start + period, min(size, start + rng.randint(2, 8) * period)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize(("length", "least"), [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_brute_force(length, least):
    rng = random.Random(length)
    for _ in range(400):
        texts = [looped(rng, range(rng.randint(1, 5)), rng.randint(1, 70)) for _ in range(4)]
        sizes = list(map(len, texts))
        got = periods.find_runs(np.array(sum(texts, [])), np.repeat(np.arange(4), sizes), length, least)
        starts = np.cumsum([0, *sizes])
        want = [(s + int(o), n, p) for o, t in zip(starts, texts, strict=False) for s, n, p in brute_force(t, length, least)]
        assert [tuple(r) for r in got.tolist()] == want


def test_lyndon_lengths():
    # "banana" as numbers; each length reaches the next smaller suffix.
    assert periods.lyndon_lengths([2, 1, 3, 1, 3, 1, 0, 3], 3) == [1, 2, 1, 2, 1, 1, 0, 1]


def test_documents(spark):
    rng = random.Random(3)
    texts = [" ".join(looped(rng, "abcdefgh", rng.randint(1, 90))) for _ in range(60)]
    texts += [None, "", " \n", "la " * 5, "la " * 6, "la\tla\nla la la  la!", "a b " * 300 + "c", "Ü ü " * 4 + "Ü", "x  y\n" * 5 + "z"]
    rows = [(None if i % 9 == 0 else i // 2, t, i, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int, start string")
    collapsed = {r.runs: r for r in periods.collapse_runs(docs).collect()}
    marked = {r["runs"]: r for r in periods.mark_runs(docs, "found").collect()}
    digests = periods.run_digests(docs).collect()
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs, gone = brute_force(words), set()
        for start, size, period in runs:
            gone.update(range(start + period, start + size))
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert [tuple(r) for r in marked[i].found] == runs and marked[i].start == "s"
        assert (collapsed[i].text or "").split() == kept and (gone or collapsed[i].text == text)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        first = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        want.append((rows[i][0], len(runs), *first, *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, " ".join(kept)))))
    assert sorted(map(tuple, digests), key=str) == sorted(want, key=str)
    assert periods.run_digests(docs.filter("doc_id < 0")).count() == 0
