"""Substring de-duplication: passages that an earlier document already has.

A window is ``WINDOW`` consecutive words. Each word covered by a window that
also starts in a document with a smaller id is removed. Windows are found by
super-k-mer partitioning: the minimiser of a window is its three-word group
with the smallest hash, and consecutive windows with the same minimiser travel
together, as one packed string of all their words, to where all windows with
that minimiser meet. There they arrive in order of document id, so the first
document that shows a window is the one that keeps it.

Most minimisers occur in one document only, and their windows cannot repeat
elsewhere. A first pass counts documents by minimiser hash, and only strings of
shared minimisers are packed and sent. Hashes are as long as the number of
documents asks for. Collisions send more, never less; windows are compared as
text.

Null texts hold no words. Documents without an id keep every word and take none
from others. Rows with the same id count as one document: they take no words
from each other. Other columns pass through untouched.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.text import SEPARATORS, record_batch, slices, unused, window_hashes

WINDOW = 13
MINIMISER = 3
#: Hash values for each document, about 30 times the runs it has.
HASHES_PER_DOCUMENT = 1 << 11

def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Minimum of every ``length`` consecutive values."""
    reach, out = 1, values
    while 2 * reach <= length:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = length - reach
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def super_kmers(words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser hash, first window and window after the last, for each run of
    windows that share a minimiser."""
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    smallest = _sliding_minimum(window_hashes(hashes, MINIMISER), window - MINIMISER + 1)
    edges = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
    first = np.r_[0, edges]
    return smallest[first], first, np.r_[edges, len(smallest)]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _minimisers(docs: DataFrame, window: int, mask: int) -> DataFrame:
    """Columns ``doc_id`` and ``minimiser``, one row for each run."""
    schema = pa.schema([("doc_id", pa.int64()), ("minimiser", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [super_kmers(text.split(), window)[0] for text in _texts(batch)]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in found])
            yield record_batch(schema, ids, np.concatenate(found).view(np.int64) & mask)

    known = docs.filter("doc_id is not null and text is not null").select("doc_id", "text")
    return known.mapInArrow(run, "doc_id bigint, minimiser bigint")


def _packed(docs: DataFrame, shared_column: str, window: int, mask: int) -> DataFrame:
    """The runs whose minimiser is in the document's list of shared ones, as
    packed strings; ``version`` tells texts with the same id apart."""
    schema = pa.schema(
        [("minimiser", pa.int64()), ("doc_id", pa.int64()), ("version", pa.int32())]
        + [("first", pa.int32()), ("words", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.filter(batch.column(shared_column).is_valid())
            found, strings = [np.empty((4, 0), np.int64)], []
            ids = batch.column("doc_id").to_pylist()
            for doc_id, text, shared in zip(ids, _texts(batch), batch.column(shared_column), strict=True):
                words = text.split()
                key, first, end = super_kmers(words, window)
                key = key.view(np.int64) & mask
                some = np.flatnonzero(np.isin(key, shared.values.to_numpy()))
                same = np.ones(len(some), np.int64)
                found.append(np.array([key[some], same * doc_id, same * version(text), first[some]]))
                ends = (end[some] + window - 1).tolist()
                strings += [b" ".join(words[s:e]) for s, e in zip(first[some].tolist(), ends, strict=True)]
            yield record_batch(schema, *np.concatenate(found, axis=1), strings)

    return docs.mapInArrow(run, "minimiser bigint, doc_id bigint, version int, first int, words binary")


def version(text: bytes) -> int:
    """A short hash of a whole text."""
    return xxhash.xxh32_intdigest(text) >> 1


def _repeated(packed: DataFrame, window: int) -> DataFrame:
    """Word spans ``first`` to ``last`` of windows that an earlier document has."""
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int32()) for c in ("version", "first", "last"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, owners = None, {}
        for batch in batches:
            found: list[tuple[int, int, int, int]] = []
            for key, doc_id, text, first, string in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != current:
                    current, owners = key, {}
                breaks = [-1, *np.flatnonzero(np.frombuffer(string, np.uint8) == 32).tolist(), len(string)]
                repeated = [
                    i
                    for i in range(len(breaks) - window)
                    if owners.setdefault(string[breaks[i] + 1 : breaks[i + window]], doc_id) != doc_id
                ]
                while repeated:
                    length = 1
                    while length < len(repeated) and repeated[length] == repeated[0] + length:
                        length += 1
                    start = first + repeated[0]
                    found.append((doc_id, text, start, start + length + window - 2))
                    repeated = repeated[length:]
            if found:
                yield record_batch(schema, *zip(*found, strict=True))

    met = packed.repartition("minimiser").sortWithinPartitions("minimiser", "doc_id")
    return met.mapInArrow(run, "doc_id bigint, version int, first int, last int")


def mark_repeats(docs: DataFrame, column: str, window: int = WINDOW) -> DataFrame:
    """Add ``column``: the word ranges (``first`` to ``last``, counted from 0) that
    repeat an earlier document, each with the ``version`` of the text it is for.
    Null where nothing repeats."""
    mask = (1 << min(63, 8 * math.ceil(math.log2(HASHES_PER_DOCUMENT * max(1, docs.count())) / 8))) - 1
    runs = _minimisers(docs, window, mask)
    same = Window.partitionBy("minimiser")
    shared = runs.withColumn("several", F.min("doc_id").over(same) < F.max("doc_id").over(same))
    shared = shared.filter("several").groupBy("doc_id")
    # Both joins read the documents in the same way, so that Spark moves their texts once.
    chosen = docs.join(shared.agg(F.collect_set("minimiser").alias(column)), "doc_id", "left")
    spans = _repeated(_packed(chosen, column, window, mask), window).groupBy("doc_id")
    return docs.join(
        spans.agg(F.collect_list(F.struct("version", "first", "last")).alias(column)), "doc_id", "left"
    )


def removed_words(text: bytes, n_words: int, spans: list[dict] | None) -> np.ndarray:
    """Which of the text's words its spans cover."""
    edge, own = np.zeros(n_words + 1, np.int64), version(text) if spans else 0
    for span in spans or ():
        if span["version"] == own:
            edge[span["first"]] += 1
            edge[span["last"] + 1] -= 1
    return np.cumsum(edge)[:-1] > 0


def cut(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the removed words and the separators that follow them."""
    data = np.frombuffer(text, np.uint8)
    space = np.isin(data, np.frombuffer(SEPARATORS, np.uint8))
    word = np.cumsum(~space & np.r_[True, space[:-1]])
    return data[~np.r_[False, removed][word]].tobytes()


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut from their texts. Every row stays,
    and ``n_chars``, if there, is counted anew."""
    column, names = unused(docs, "spans"), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column(column).to_pylist()):
                if spans:
                    text = texts[i].encode()
                    texts[i] = cut(text, removed_words(text, len(text.split()), spans)).decode()
            kept = {c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string())}
            yield pa.record_batch(kept)

    done = mark_repeats(docs, column, window).select(*docs.columns, column).mapInArrow(run, docs.schema)
    if "n_chars" not in docs.columns:
        return done
    counted = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return done.withColumn("n_chars", F.when(F.col("text").isNotNull(), counted).otherwise(F.col("n_chars")))


def repeat_digests(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, removed words, and the SHA-256 of the words that stay."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_words", "n_removed")] + [("kept_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, spans in zip(_texts(batch), batch.column("spans").to_pylist(), strict=True):
                words = text.split()
                removed = removed_words(text, len(words), spans)
                kept = compress(words, (~removed).tolist())
                rows.append((len(words), int(removed.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield record_batch(schema, batch.column("doc_id"), *zip(*rows, strict=True))

    marked = mark_repeats(docs.select("doc_id", "text"), "spans", window)
    return marked.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
