"""Words, byte-bounded Arrow batches and other small helpers for whole texts.

A word is a run of characters other than the space and the control characters
tab to carriage return. ``bytes.split()`` cuts UTF-8 text at exactly these six
separators, so tasks work on bytes and never decode a text to find its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = b" \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that a task holds in Python at a time; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def text_bytes(column: str = "text") -> Column:
    """UTF-8 bytes of a text column, null as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def word_count(column: str = "text") -> Column:
    """Number of words of a text column, null as the empty text."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("bigint")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that each hold about ``limit`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // limit
        starts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            yield batch.slice(int(start), int(end - start))


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch of the given columns, numpy arrays or lists, in schema order."""
    return pa.record_batch([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` consecutive items."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mix64(out + hashes[i : i + n])
    return out
