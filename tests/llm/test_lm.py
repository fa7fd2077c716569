"""The language model: gradients, probabilities and held-out scores."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import gated_lm, lm_scoring


@pytest.fixture()
def model():
    return gated_lm.GatedModel(np.array([*range(150, 0, -1), 40.0]))


def test_probabilities_add_up(model):
    states = np.random.default_rng(0).normal(size=(3, gated_lm.HIDDEN)).astype(np.float32)
    total = sum(np.exp(model.log_probability(states, np.full(3, word))) for word in range(151))
    assert total == pytest.approx(np.ones(3), abs=1e-4)


def test_gradients_match_differences(model):
    rng = np.random.default_rng(1)
    model.p = {name: x.astype(np.float64) for name, x in model.p.items()}
    tokens, state = rng.integers(0, 151, (6, 4)), rng.normal(size=(4, gated_lm.HIDDEN))

    def loss():
        now, total = state, 0.0
        for token in tokens:
            total -= model.log_probability(now, token).mean() / len(tokens)
            now = model.step(now, token)[0]
        return total

    grad = model._gradients(state, tokens)[1]
    word = int(tokens[0, 0])
    for name, x in model.p.items():
        at = (word, 3) if name == "input" else tuple(s // 3 for s in x.shape)
        mine = grad[name][1][list(grad[name][0]).index(word), 3] if name == "input" else grad[name][at]
        x[at] += 1e-5
        more = loss()
        x[at] -= 2e-5
        less = loss()
        x[at] += 1e-5
        assert mine == pytest.approx((more - less) / 2e-5, abs=2e-6)


def test_whole_texts_in_any_company(model):
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 151, n) for n in (1, 70, 33, 0, 32)]
    together = model.score(texts)
    assert together == pytest.approx([model.score([t])[0] for t in texts], abs=1e-3)
    state, total = np.zeros((1, gated_lm.HIDDEN), np.float32), 0.0
    for token in texts[1]:
        total += model.log_probability(state, np.array([token]))[0]
        state = model.step(state, np.array([token]))[0]
    assert together[1] == pytest.approx(total, abs=1e-3)


def test_every_token_is_trained_on(spark):
    texts = spark.createDataFrame([(f"w{i % 97} w{i % 89} again".encode() * 5,) for i in range(300)], "text binary").coalesce(1)
    known = lm_scoring.lexicon(lm_scoring.count_tokens(texts))
    pieces = lm_scoring._pieces(texts, spark.sparkContext.broadcast(known)).collect()
    trained = Counter(np.frombuffer(b"".join(r.tokens for r in pieces), known.model_ids(np.array([0])).dtype).tolist())
    expected = Counter(i for r in texts.collect() for i in known.model_ids(known.ranks(lm_scoring.tokens_of(r.text))).tolist())
    assert not expected - trained
    assert (trained - expected).total() < lm_scoring.PIECE


def test_vocabulary_grows_with_the_tokens():
    words = [b"%d" % i for i in range(50_000)]
    sizes = [lm_scoring.Lexicon(words, [1] * len(words), tokens, len(words)).size for tokens in (10**5, 10**8, 10**10)]
    assert sizes == [4096, 20_000, 50_000]
    known = lm_scoring.Lexicon(words, [1] * len(words), 10**10, len(words))
    assert known.model_ids(np.array([-1, 0, 49_999])).tolist() == [50_000, 0, 49_999]


def test_probabilities_add_up_in_wide_classes():
    model = gated_lm.GatedModel(np.array([*range(5000, 0, -1), 40.0]))
    state = np.random.default_rng(0).normal(size=(1, gated_lm.HIDDEN)).astype(np.float32)
    every = np.arange(5001)
    assert np.exp(model.log_probability(np.repeat(state, 5001, axis=0), every)).sum() == pytest.approx(1, abs=1e-3)


def test_scores(spark, data_root, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT", 5000)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "The the"), (-1, None)], "doc_id bigint, text string")
    docs = docs.union(odd)
    rows = lm_scoring.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    texts = docs.collect()
    counts = Counter()
    for r in texts:
        if r.doc_id is None or r.doc_id % 7 != 2:
            counts.update([*(r.text or "").encode().lower().split(), b"\n"])
    n, v = sum(counts.values()), len(counts)
    expected = []
    for r in texts:
        tokens = [*(r.text or "").encode().lower().split(), b"\n"]
        base = sum(np.log10((counts[t] + 1) / (n + v + 1)) for t in tokens)
        expected.append((r.doc_id or 0, len(tokens), sum(t in counts for t in tokens), n, round(base, 3)))
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in rows) == sorted(expected)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)
    assert lm_scoring.score_texts(docs.filter("doc_id > 5000"), F.lit(True)).count() == 0
