"""Periodic runs of words, found from Lyndon roots.

A run is a stretch of consecutive words that repeats with a smallest period and
that no neighbouring word extends. Loops of generated or badly scraped text show
up as runs of many periods.

Every run holds its Lyndon root, the rotation of its period that is smaller than
all of its own suffixes, under the order of words or under the inverse order.
Phase one of Baier's suffix sorting gives the longest Lyndon word at each
position directly: suffixes are grouped by that word, the groups are worked off
from the highest to the lowest, and each of their suffixes is appended to the
nearest suffix on its left that is still in a lower group. This runs once for
each order. Positions whose Lyndon word is followed by equal ones are extended
in both directions as far as words one period apart agree.

Beforehand, words without another of their kind close enough to be in a run
of the stretch around them are cut out, again and again, so that ordinary prose
costs a few sorts. Words cut out are in no run and extend none.

Null and empty texts have no runs. Each row is taken by itself, so rows may
share an id or have none, and other columns pass through untouched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.repeats import cut
from tillwise.llm.text import record_batch, slices, unused

#: A run has at least this many words, and this many periods (2 or more).
LENGTH, PERIODS = 6, 4
_RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"


def lyndon_lengths(words: list[int], highest: int) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    ``words`` are numbers from 1 to ``highest``; 0 ends a stretch and sorts first."""
    left, right = list(range(-1, len(words))), list(range(1, len(words) + 2))
    group, lengths = words[:], [0] * len(words)
    members: list[list[int]] = [[] for _ in range(highest + 1)]
    for place, word in enumerate(words):
        members[word].append(place)
    below, above = list(range(-1, highest)), list(range(1, highest + 2))
    current = highest
    while current > 0:
        # How many suffixes of this group each suffix to their left takes in.
        taken: dict[int, int] = {}
        for place in members[current]:
            if group[place] == current:
                before, after = left[place], right[place]
                lengths[place] = after - place
                right[before], left[after] = after, before
                if before >= 0 and group[before]:
                    taken[before] = taken.get(before, 0) + 1
        members[current] = []
        # Those that take in more move further up, each group right above its old one.
        raised: dict[tuple[int, int], list[int]] = {}
        for place, times in taken.items():
            raised.setdefault((-times, group[place]), []).append(place)
        for times, old in sorted(raised) if len(raised) > 1 else raised:
            new, upper = len(members), above[old]
            members.append(raised[times, old])
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for place in members[new]:
                group[place] = new
        current = below[current]
    return lengths


def periodic_places(words: np.ndarray, texts: np.ndarray, length: int = LENGTH, periods: int = PERIODS) -> np.ndarray:
    """Places whose words can be in a run, given each word's number and text."""
    places, stretch = np.arange(len(words)), texts
    while len(places):
        # A word in a run has an equal one within a period, so within this share of its stretch.
        order = np.lexsort((words[places], stretch))
        gap = np.diff(places[order])
        same = (np.diff(words[places[order]]) == 0) & (np.diff(stretch[order]) == 0)
        gap = np.r_[len(words), np.where(same, gap, len(words)), len(words)]
        nearest = np.empty(len(places), np.int64)
        nearest[order] = np.minimum(gap[1:], gap[:-1])
        size = np.bincount(stretch)[stretch]
        possible = (size >= length) & (periods * nearest <= size)
        if possible.all():
            break
        places, before = places[possible], stretch[possible]
        stretch = np.cumsum(np.r_[False, (np.diff(places) > 1) | (np.diff(before) != 0)])
    return places


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many items from the start of both arrays are equal."""
    size, done, end = 32, 0, min(len(one), len(other))
    while done < end:
        stop = min(done + size, end)
        differ = one[done:stop] != other[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        size, done = 2 * size, stop
    return end


def find_runs(words: np.ndarray, texts: np.ndarray, length: int = LENGTH, periods: int = PERIODS) -> np.ndarray:
    """Rows of start, length and period, in this order, of all runs in a list of
    numbered words that belong to ascending ``texts``."""
    places = periodic_places(words, texts, length, periods)
    if not len(places):
        return np.empty((0, 3), np.int64)
    # Stretches side by side, a separator of its own before each and after the last.
    breaks = np.flatnonzero(np.r_[True, (np.diff(places) > 1) | (np.diff(texts[places]) != 0)])
    numbers = np.unique(words[places], return_inverse=True)[1] + 1
    line = np.r_[np.insert(numbers, breaks, -np.arange(1, len(breaks) + 1)), -len(breaks) - 1]
    origin = np.r_[np.insert(places, breaks, -1), -1]
    ranks, highest, found = np.maximum(line, 0), int(numbers.max()), set()
    for ordered in (ranks, np.where(ranks > 0, highest + 1 - ranks, 0)):
        root = np.array(lyndon_lengths(ordered.tolist(), highest), np.int64)
        start = np.flatnonzero(root)
        for step in range(1, periods):
            start = start[start + step * root[start] < len(line)]
            ahead = start + step * root[start]
            start = start[(line[start] == line[ahead]) & ((root[start] == root[ahead]) | (step == periods - 1))]
        reached: dict[int, int] = {}
        for place, period in zip(start.tolist(), root[start].tolist(), strict=True):
            if place + period < reached.get(period, 0):
                continue
            end = place + period + _agreeing(line[place:], line[place + period :])
            first = place - _agreeing(line[:place][::-1], line[: place + period][::-1])
            reached[period] = end
            if end - first >= max(length, periods * period):
                found.add((int(origin[first]), end - first, period))
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _runs_of(batch: pa.RecordBatch, length: int, periods: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and runs of each text."""
    numbers: dict[bytes, int] = {}
    texts = [(text or b"").split() for text in batch.column("text").cast(pa.binary()).to_pylist()]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for text in texts for w in text), np.int64, sizes.sum())
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes), length, periods)
    starts = np.cumsum(sizes) - sizes
    parts = np.searchsorted(runs[:, 0], np.r_[starts, sizes.sum()])
    for i, text in enumerate(texts):
        yield text, runs[parts[i] : parts[i + 1]] - [starts[i], 0, 0]


def repeated_words(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Which words a run contains after its first period."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edge)[:-1] > 0


def mark_runs(docs: DataFrame, column: str = "runs", length: int = LENGTH, periods: int = PERIODS) -> DataFrame:
    """Add ``column``: the runs of each text by start (in words, from 0) and period."""
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [
                [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()]
                for _, runs in _runs_of(batch, length, periods)
            ]
            yield pa.record_batch([*batch.columns, pa.array(found, kind)], [*batch.schema.names, column])

    wanted = docs.withColumn(column, F.lit(None).cast(_RUN)).schema
    return docs.mapInArrow(run, wanted)


def collapse_runs(docs: DataFrame, length: int = LENGTH, periods: int = PERIODS) -> DataFrame:
    """The documents with only the first period of every run left in their texts."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            for i, (words, runs) in enumerate(_runs_of(batch, length, periods)):
                if len(runs):
                    texts[i] = cut(texts[i].encode(), repeated_words(len(words), runs)).decode()
            yield pa.record_batch({c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string())})

    return docs.mapInArrow(run, docs.schema)


def run_digests(docs: DataFrame, length: int = LENGTH, periods: int = PERIODS) -> DataFrame:
    """Per document: how many runs it has, the longest of them (the first of equals;
    null without runs), and the SHA-256 of the list of runs and of the words that stay."""
    counts = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli"]
    digests = ["runs_sha256", "collapsed_sha256"]
    schema = pa.schema([(c, pa.int64()) for c in counts] + [(c, pa.string()) for c in digests])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for words, runs in _runs_of(batch, length, periods):
                longest = (None,) * 4
                if len(runs):
                    start, size, period = runs[np.argmax(runs[:, 1])].tolist()
                    longest = (start, size, period, 1000 * size // period)
                    words = compress(words, (~repeated_words(len(words), runs)).tolist())
                listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist())
                both = (hashlib.sha256(x).hexdigest() for x in (listed.encode(), b" ".join(words)))
                rows.append((len(runs), *longest, *both))
            yield record_batch(schema, batch.column("doc_id"), *zip(*rows, strict=True))

    types = ", ".join([f"{c} bigint" for c in counts] + [f"{c} string" for c in digests])
    return docs.select("doc_id", "text").mapInArrow(run, types)
