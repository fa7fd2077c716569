"""Quality rules: a linear-chain conditional random field labels each line.

Every line with a word is marked content or boilerplate by Viterbi decoding of
a two-label chain over a few shape features (symbols, capitals, separators,
word lengths, repeats). A document stays if at least half of its words stand in
content lines and it passes two base rules: ten words or more, and at most a
fifth of the words inside repeated five-word windows.

The chain is fitted on a bounded sample of labelled documents (``sample``);
each of their lines carries the label of its document. Without labels of both
kinds the base rules alone decide.

Null texts count as empty and fail. Repeated rows are judged one by one. Other
columns pass through untouched, whatever their names are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import SEPARATORS, mix64, record_batch, slices, text_bytes, window_hashes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
FEATURES = 10

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_MARKS = b"!?=~_^@/\\{}[]+"

SCORES = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, content_share double, content_lines array<boolean>"
)
_SCORES = pa.schema(
    [("doc_id", pa.int64())]
    + [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("content_share", pa.float64())]
    + [("content_lines", pa.list_(pa.bool_()))]
)


@dataclass(frozen=True)
class LineModel:
    """Weights of the two-label chain; label 1 is content."""

    weights: np.ndarray
    transitions: np.ndarray


def _count(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _lines(text: bytes) -> list[bytes]:
    """Lines that hold a word."""
    return [line for line in text.split(b"\n") if line.strip()]


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row per line: bias and shape features between 0 and about 2."""
    rows, seen = [], set()
    for line in lines:
        split = line.split()
        words = len(split)
        size = len(line) - _count(line, SEPARATORS)
        letters = _count(line, _LETTERS)
        rows.append(
            (
                1.0,
                min(2.0, _count(line, SYMBOLS) / words),
                min(2.0, _count(line, _MARKS) / words),
                _count(line, _UPPER) / max(letters, 1),
                _count(line, _DIGITS) / size,
                1 - letters / size,
                min(2.0, size / words / 10),
                min(2.0, np.log1p(words) / 3),
                sum(map(eq, split, split[1:])) / words,
                float(line in seen),
            )
        )
        seen.add(line)
    return np.array(rows).reshape(len(rows), FEATURES)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit(features: list[np.ndarray], labels: list[int], steps: int = 150, penalty: float = 1e-5) -> LineModel | None:
    """Maximise the conditional likelihood of whole line sequences by gradient steps.

    Sequences longer than 16 lines are cut into pieces. Returns None unless
    both labels occur.
    """
    pieces = [(x[i : i + 16], y) for x, y in zip(features, labels, strict=True) for i in range(0, len(x), 16)]
    if len({y for _, y in pieces}) < 2:
        return None
    n, longest, width = len(pieces), max(len(x) for x, _ in pieces), pieces[0][0].shape[1]
    data, mask, target = np.zeros((n, longest, width)), np.zeros((n, longest)), np.zeros((n, longest, 2))
    for i, (x, y) in enumerate(pieces):
        data[i, : len(x)], mask[i, : len(x)], target[i, : len(x), y] = x, 1, 1
    both = mask[:, 1:] * mask[:, :-1]
    observed = np.einsum("nta,ntb->ab", target[:, :-1], target[:, 1:])
    state = np.zeros(width * 2 + 4)
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, transitions = state[:-4].reshape(width, 2), state[-4:].reshape(2, 2)
        scores = (data @ weights) * mask[:, :, None]
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            go = _log_sum(ahead[:, t - 1, :, None] + transitions, 1) + scores[:, t]
            ahead[:, t] = np.where(mask[:, t, None] > 0, go, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            go = _log_sum(transitions + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(mask[:, t + 1, None] > 0, go, 0)
        total = _log_sum(ahead[:, -1], 1)
        marginal = np.exp(ahead + behind - total[:, None, None]) * mask[:, :, None]
        pair = np.exp(
            ahead[:, :-1, :, None] + transitions + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        ) * both[:, :, None, None]
        gradient = np.r_[
            np.einsum("ntk,nta->ka", data, target - marginal).ravel(),
            (observed - pair.sum(axis=(0, 1))).ravel(),
        ] / mask.sum() - penalty * state
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        state = state + 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineModel(state[:-4].reshape(width, 2), state[-4:].reshape(2, 2))


def viterbi(model: LineModel, features: np.ndarray) -> np.ndarray:
    """The most likely label of every line; 1 is content, which also wins ties."""
    (stay0, go1), (go0, stay1) = model.transitions.tolist()
    steps, back = (features @ model.weights).tolist(), []
    bad, good = steps[0]
    for emit0, emit1 in steps[1:]:
        from0, from1 = (bad + stay0 > good + go0), (bad + go1 > good + stay1)
        back.append((0 if from0 else 1, 0 if from1 else 1))
        bad, good = (
            (bad + stay0 if from0 else good + go0) + emit0,
            (bad + go1 if from1 else good + stay1) + emit1,
        )
    labels = [0 if bad > good else 1]
    for origin in reversed(back):
        labels.append(origin[labels[-1]])
    return np.array(labels[::-1])


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five that occur twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    keys = window_hashes(mix64(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)), WINDOW)
    order = np.sort(keys)
    repeated = order[1:][order[1:] == order[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(keys, repeated))
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((np.cumsum(edge)[:-1] > 0).sum())


def judge(text: bytes, model: LineModel | None) -> tuple:
    """Measures, verdicts, content share and line labels of one text."""
    words, lines = text.split(), _lines(text)
    repeated = repeated_words(words)
    characters = _count(text, bytes(range(128)) + bytes(range(192, 256))) - _count(text, SEPARATORS)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    labels = viterbi(model, line_features(lines)) if model and lines else np.ones(len(lines), np.int64)
    sizes = np.array([len(line.split()) for line in lines], np.int64)
    share = float(sizes @ labels / sizes.sum()) if lines else 0.0
    return (
        len(words),
        characters,
        _count(text, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        not failed and share >= MIN_CONTENT_SHARE,
        share,
        labels.astype(bool).tolist(),
    )


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> LineModel | None:
    """Fit the chain on at most ``sample`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.filter("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id")

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32()), ("features", pa.binary())])
        for batch in slices(batches, "text"):
            found = [line_features(_lines(text)).tobytes() for text in batch.column("text").to_pylist()]
            yield record_batch(schema, batch.column("doc_id"), batch.column("quality"), found)

    rows = texts.mapInArrow(shapes, "doc_id bigint, quality int, features binary").collect()
    rows = sorted((r.doc_id, r.quality, bytes(r.features)) for r in rows if r.features)
    return fit([np.frombuffer(x).reshape(-1, FEATURES) for _, _, x in rows], [y for _, y, _ in rows])


def score_documents(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """Measures, verdict and line labels of every document (columns as in ``SCORES``)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = zip(*(judge(text, model) for text in batch.column("text").to_pylist()), strict=True)
            yield record_batch(_SCORES, batch.column("doc_id"), *found)

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(score, SCORES)


def keep_content(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """The documents that pass, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([judge((text or "").encode(), model)[6] for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
