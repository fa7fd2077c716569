"""Score whole texts by a language model learned from the corpus.

Counts of all training tokens give the vocabulary, the base score (smoothed
unigram) and the probabilities of rare words. A gated recurrent model is trained
on all training texts, in pieces of ``PIECE`` tokens; several tasks train side by
side and their parameters are averaged after each round. Every document is then
scored from its first token to its end.

A text's tokens are its words, with A-Z as a-z, and one end token. Words outside
the model's vocabulary get the model's probability of "another word" times
their smoothed share of all such words.

Null texts are empty and consist of the end token alone. Repeated rows are
scored one by one. Without training documents the base score is the model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.materialize import materialize
from tillwise.llm.gated_lm import GatedModel
from tillwise.llm.text import record_batch, slices, text_bytes

END = b"\n"
#: The recurrent model tells apart this many words at least, and more as the
#: training tokens grow: ``GROWTH`` times their square root.
VOCABULARY, GROWTH = 4096, 2
#: Most frequent words, whose counts every task gets; the counts of others are joined.
FREQUENT = 1 << 18
PIECE, ROUNDS = 64, 3
#: Pieces that one task trains on in a round, for each word of the vocabulary, so
#: that the models sent around stay small beside the text.
TRAINER_ROWS = 4
_DISTINCT = 1 << 19


def tokens_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def count_tokens(texts: DataFrame) -> DataFrame:
    """Columns ``word`` and ``n``; each task adds up its own words first."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(tokens_of(text))
            if len(counts) > _DISTINCT:
                yield record_batch(schema, list(counts), list(counts.values()))
                counts = Counter()
        yield record_batch(schema, list(counts), list(counts.values()))

    return texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon:
    """Ranks and counts of frequent words, with totals over all training tokens."""

    def __init__(self, words: list[bytes], counts: list[int], tokens: int, distinct: int) -> None:
        self.rank = {word: i for i, word in enumerate(words)}
        self.size = min(max(VOCABULARY, int(GROWTH * tokens**0.5)), len(words))
        self.id_type = np.min_scalar_type(self.size)
        self.logs = np.log10(np.array(counts, np.float64) + 1)
        self.tokens, self.distinct = tokens, distinct
        self.vocabulary_counts = np.array([*counts[: self.size], 0], np.float64)
        self.vocabulary_counts[-1] = tokens - self.vocabulary_counts.sum()
        self.others = float(np.log10(self.vocabulary_counts[-1] + distinct - self.size + 1))

    def ranks(self, tokens: list[bytes]) -> np.ndarray:
        """Rank of every token, -1 for words that are not frequent."""
        return np.fromiter((self.rank.get(token, -1) for token in tokens), np.int32, len(tokens))

    def model_ids(self, ranks: np.ndarray) -> np.ndarray:
        return np.where((ranks < 0) | (ranks >= self.size), self.size, ranks).astype(self.id_type)


def lexicon(counts: DataFrame) -> Lexicon:
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    order = sorted(zip(top["n"].to_pylist(), top["word"].to_pylist(), strict=True), key=lambda x: (-x[0], x[1]))
    return Lexicon([w for _, w in order], [n for n, _ in order], tokens, distinct)


def _pieces(texts: DataFrame, words) -> DataFrame:
    """The texts laid end to end and cut into pieces, dealt out to rounds."""
    schema = pa.schema([("round", pa.int32()), ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            known = words.value
            ids = [known.model_ids(known.ranks(tokens_of(text))) for text in batch.column("text").to_pylist()]
            stream = np.concatenate(ids)
            stream = np.resize(stream, -(-len(stream) // PIECE) * PIECE).reshape(-1, PIECE)
            yield record_batch(schema, np.arange(len(stream)) % ROUNDS, [x.tobytes() for x in stream])

    return texts.mapInArrow(run, "round int, tokens binary")


def train(texts: DataFrame, words, seed: int = 1) -> GatedModel:
    """Train on ``texts`` in rounds; ``words`` is a broadcast ``Lexicon``."""
    model = GatedModel(words.value.vocabulary_counts, seed)
    if not words.value.tokens:
        return model
    pieces, context = materialize(_pieces(texts, words)), texts.sparkSession.sparkContext
    for turn in range(ROUNDS):
        some = pieces.filter(F.col("round") == turn)
        start = context.broadcast(model.pack())

        def fit(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            rows = [row for batch in batches for row in batch.column("tokens").to_pylist()]
            if rows:
                own = GatedModel(words.value.vocabulary_counts).unpack(start.value)
                order = np.random.default_rng(seed).permutation(len(rows))
                own.train(np.frombuffer(b"".join(sorted(rows)), words.value.id_type).reshape(-1, PIECE)[order])
                yield pa.record_batch({"part": [0], "n": [len(rows)], "model": [own.pack()]})

        schema = "part bigint, n bigint, model binary"
        trainers = max(1, -(-some.count() // (TRAINER_ROWS * max(VOCABULARY, words.value.size))))
        fitted = some.repartition(trainers).mapInArrow(fit, schema)
        averaged = fitted.repartition(min(trainers, 8)).mapInArrow(_average, schema)
        models = list(_average(averaged.toArrow().to_batches()))
        if models:
            model.unpack(models[0].column("model")[0].as_py())
    return model


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of packed models, weighted by rows, as one row."""
    total, rows = 0.0, 0
    for batch in batches:
        for n, model in zip(batch.column("n").to_pylist(), batch.column("model").to_pylist(), strict=True):
            total, rows = total + n * np.frombuffer(model, np.float32).astype(np.float64), rows + n
    if rows:
        yield pa.record_batch({"part": [0], "n": [rows], "model": [(total / rows).astype(np.float32).tobytes()]})


_PARTIAL = (
    "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, n_others bigint,"
    " base double, score double, rare array<struct<word: binary, n: bigint>>"
)


def _score(texts: DataFrame, words, model: GatedModel) -> DataFrame:
    """Scores without the counts of words that are not frequent; these are listed."""
    packed = texts.sparkSession.sparkContext.broadcast(model.pack())
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.value
        own = GatedModel(known.vocabulary_counts).unpack(packed.value)
        for batch in slices(batches, "text", 8 << 20):
            rows, ids = [], []
            for text in batch.column("text"):
                tokens = tokens_of(text.as_py())
                ranks = known.ranks(tokens)
                rare = Counter(tokens[i] for i in np.flatnonzero(ranks < 0).tolist())
                frequent = ranks[ranks >= 0]
                others = frequent[frequent >= known.size]
                n_others = len(others) + len(tokens) - len(frequent)
                ids.append(known.model_ids(ranks))
                rows.append(
                    (
                        len(tokens),
                        len(frequent),
                        n_others,
                        known.logs[frequent].sum(),
                        known.logs[others].sum() - n_others * known.others,
                        [{"word": w, "n": n} for w, n in rare.items()],
                    )
                )
            n, seen, n_others, base, score, rare = zip(*rows, strict=True)
            columns = {c: batch.column(c) for c in ("row", "doc_id", "held_out")}
            columns |= {"n_tokens": n, "n_known": seen, "n_others": n_others, "base": base}
            columns |= {"score": own.score(ids) / np.log(10) + np.array(score), "rare": pa.array(rare, rare_type)}
            yield pa.record_batch({c: x if isinstance(x, pa.Array) else pa.array(x) for c, x in columns.items()})

    return texts.mapInArrow(run, _PARTIAL)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` and ``score`` (log10 probabilities)."""
    marked = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_bytes().alias("text"),
    )
    training = marked.filter("not held_out").select("text")
    counts = materialize(count_tokens(training))
    known = lexicon(counts)
    words = docs.sparkSession.sparkContext.broadcast(known)
    scored = materialize(_score(marked, words, train(training, words)))
    rare = scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", F.col("rare.n").alias("times"))
    found = rare.join(counts, "word").groupBy("row")
    found = found.agg(F.sum("times").alias("seen"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(known.tokens + known.distinct + 1))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
