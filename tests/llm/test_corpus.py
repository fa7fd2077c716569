"""Corpus operators against plain brute-force versions, on small made-up texts."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from tillwise.llm import byte_bpe, content_lines, mixing, repeats, sharding, simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, count string, size string"


def words_of(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(120)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    out = [*prose, *prose[:10]]
    out += [f"{a} {passage}\n{b}" for a, b in zip(prose[20:30], prose[30:40], strict=True)]
    out += [p + " end" for p in prose[40:60]]
    out += [None, "", " \n\t ", "one", "two words", "Ünïcode    ok\x0b\x1f x", "the same " * 4000, passage]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "a", "b") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repeated_passages(spark, docs, texts):
    first = {}
    for i, text in texts.items():
        words = words_of(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    got = {r.doc_id: r for r in repeats.repeat_digests(docs).collect()}
    cut = {r.doc_id: r for r in repeats.cut_repeats(docs).collect()}
    assert got.keys() == texts.keys() == cut.keys()
    for i, text in texts.items():
        words, gone = words_of(text), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].kept_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
        assert words_of(cut[i].text) == kept
        assert cut[i].text == text or gone
        assert cut[i]["count"] == "a" and (text is None or cut[i].n_chars == len(cut[i].text))


def test_repeats_with_the_same_id_or_none(spark):
    long = " ".join(f"v{i}" for i in range(20))
    rows = [(1, long), (1, long), (1, "x " + long), (None, long), (2, long + " y")]
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.repeat_digests(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (1, 0), (2, 20)]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance=3):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_near_duplicates(docs, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    expected = groups_of(prints)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == expected
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_rows_with_one_id_follow_their_own_groups(spark):
    words = [" ".join(f"{name}{i}" for i in range(400)) for name in ("red", "blue", "green")]
    longer = (words[2] + " end" * n for n in range(1, 100))
    close = next(t for t in longer if 0 < (fingerprint(words[2]) ^ fingerprint(t)).bit_count() <= simhash.DISTANCE)
    rows = [(1, words[0]), (2, words[0]), (2, words[1]), (3, words[2]), (3, close), (3, words[1]), (None, words[0])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = sorted((r.doc_id or 0, r.text.split()[0]) for r in kept)
    assert found == [(0, "red0"), (1, "red0"), (2, "blue0"), (3, "green0")]


def test_vantage_trees_find_all_links(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 1200, dtype=np.uint64)
    near = base[:600] ^ (np.uint64(1) << rng.integers(0, 63, 600, dtype=np.uint64)) ^ np.uint64(5)
    dense = np.uint64(7) ^ (np.uint64(1) << rng.integers(0, 63, 300, dtype=np.uint64))
    values = np.unique(np.r_[base, near, dense])
    apart = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    for rows in (10_000, 200):
        forest = simhash.Forest(len(values))
        links = simhash.fingerprint_links(frame, shard_rows=rows).collect()
        a, b = (np.array([place[r[k]] for r in links]) for k in (0, 1))
        forest.join(a, b)
        whole = simhash.Forest(len(values))
        whole.join(*np.nonzero(apart))
        assert (forest.root == whole.root).all()


def base_measures(text):
    words, lines = words_of(text), [x for x in (text or "").split("\n") if x.encode().split()]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered.update(range(i, i + 5))
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_quality_measures(docs, texts):
    got = {r.doc_id: r for r in content_lines.score_documents(docs, None).collect()}
    for i, text in texts.items():
        expected = base_measures(text)
        assert tuple(got[i])[1:6] == expected
        assert got[i].base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert got[i].kept == (not got[i].base_failed)


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    for _ in range(50):
        model = content_lines.LineModel(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
        x = rng.normal(size=(6, 3))
        scores = x @ model.weights

        def total(path, scores=scores, model=model):
            return sum(scores[t, y] for t, y in enumerate(path)) + sum(
                model.transitions[a, b] for a, b in zip(path, path[1:], strict=False)
            )

        best = max((tuple(n >> t & 1 for t in range(6)) for n in range(64)), key=total)
        assert tuple(content_lines.viterbi(model, x)) == best


def test_line_model_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = content_lines.train(docs.filter("doc_id % 2 = 0"), labels)
    scored = content_lines.score_documents(docs.filter("doc_id % 2 = 1"), model).join(labels, "doc_id").collect()
    assert np.mean([r.kept == bool(r.quality) for r in scored]) > 0.95
    kept = content_lines.keep_content(docs, model)
    assert kept.schema == docs.schema and 0 < kept.count() < docs.count()


def test_source_mix(docs, texts):
    rows = mixing.plan_mix(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert sorted(rows) == sorted(mixing.plan_mix(docs.repartition(3)).collect())
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(words_of(texts[r.doc_id])) and r.taken == r.copies * r.size <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    free, left, expected = set(sizes), sum(sizes.values()), {}
    while True:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        expected |= {s: 3 * sizes[s] for s in over}
        left, free = left - sum(3 * sizes[s] for s in over), free - over
    expected |= {s: level * weights[s] for s in free}
    assert target == pytest.approx(expected)
    for s in sizes:
        longest = max(r["size"] for r in rows if r.source == s)
        assert abs(taken[s] - target[s]) < (0.02 if longest < target[s] / 2 else 1) * target[s] + 5
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_blocks_of_a_large_source_balance(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 60)
    rows = [(i, "w " * (1 + i * i % 97), "ab"[i % 5 == 0]) for i in range(900)]
    rows = mixing.plan_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(rows) == 900
    for source in "ab":
        some = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in some) - some[0].target) < 0.005 * some[0].target


def test_shards(spark, docs, texts, scratch):
    rows = sharding.shard_documents(docs, 5, f"{scratch}/maps").collect()
    loads, places = Counter(), {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        loads[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.place)
    assert len(rows) == len(texts) and all(sorted(p) == list(range(len(p))) for p in places.values())
    rest = sorted(loads.values())[:-1]  # one document is larger than an equal share
    assert max(rest) - min(rest) < 0.02 * max(rest)
    maps = spark.read.parquet(f"{scratch}/maps")
    assert {r.version: r["count"] for r in maps.groupBy("version").count().collect()} == {1: 8192, 2: 8192}
    again = sharding.shard_documents(docs, 5, f"{scratch}/maps")
    assert again.count() == len(texts) and sharding.load_map(spark, f"{scratch}/maps").first().version == 3
    with pytest.raises(ValueError, match="version 3"):
        sharding.save_map(sharding.load_map(spark, f"{scratch}/maps"), f"{scratch}/maps")


def test_one_more_shard_moves_few_slots(spark):
    loads = spark.range(64).selectExpr("id as slot", "100 as bytes")
    old = sharding.rebalance(sharding.first_map(spark, 4, 64), loads, 4)
    new = sharding.rebalance(old, loads, 5)
    moved = old.join(new.select("slot", new["shard"].alias("to")), "slot").filter("shard != to").collect()
    assert len(moved) <= 16 and sum(r.to == 4 for r in moved) == 12


def test_byte_tokens(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    codec = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == codec.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_empty_tables(docs, scratch):
    none = docs.filter("doc_id < 0")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for made in (
        content_lines.score_documents(none, None),
        simhash.near_duplicates(none),
        simhash.drop_near_duplicates(none),
        repeats.cut_repeats(none),
        mixing.apply_mix(none),
        sharding.shard_documents(none, 4, f"{scratch}/maps"),
        byte_bpe.token_digests(none, path),
    ):
        assert made.count() == 0


def test_every_character_is_encoded_as_by_tiktoken():
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c}{c} {c}!" for c in every[i : i + 4000]) for i in range(0, len(every), 4000)]
    for text, ids in zip(texts, byte_bpe.Encoder(tokens).encode(texts), strict=True):
        assert ids.as_py() == known.encode_ordinary(text), hex(ord(text[1]))
