"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is serialised straight from a rank file (one base64 token and its
rank per line). Each byte becomes one character of a block of 256, so that a
token is a piece of ordinary characters; a piece scores the negative of its
rank, and normalisation changes nothing. Sentencepiece then merges the pair
with the lowest rank first, leftmost on ties, as byte-level BPE does, and piece
ids equal ranks.

Texts are split into pre-tokens by the vocabulary's pattern and each pre-token
is encoded on its own. A pre-token that is a token as a whole is that token.
Special tokens are ordinary text. Decoding maps every id back to its bytes.

A pre-token never reaches over a single space between two other characters, so
texts are first cut there, and a task remembers the ids of the pieces it met.

Null and empty texts have no ids. Letters and digits are those of the tiktoken
library, whose Unicode version may differ from that of the ``regex`` package.
"""

from __future__ import annotations

import base64
import codecs
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that stand for the bytes 0 to 255: the braille patterns.
FIRST_CHARACTER = 0x2800
#: Characters of pieces of text that a task remembers before it starts afresh.
REMEMBERED = 1 << 21
#: Bytes of text that are cut into pieces at a time.
SLICE_BYTES = 1 << 20
#: Token ids that are turned into bytes at a time.
DECODED_IDS = 1 << 16

_CHARACTERS = "".join(chr(FIRST_CHARACTER + byte) for byte in range(256))
_CUT = re.compile(r"(?<=\S) (?=\S)")
_NO_PLAIN_CUT = re.compile(r" \s|\s |^ | $")


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, in order of rank; ranks must run from 0 without gaps."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in file if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks of {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _characters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _CHARACTERS)[0]


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialise(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the tokens' ranks."""
    pieces = [
        _field(1, _characters(token).encode()) + _field(2, float(-rank)) + _field(3, 1)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normaliser)


def _pieces(text: str) -> list[str]:
    """The text cut before single spaces between other characters."""
    first, *rest = _CUT.split(text) if _NO_PLAIN_CUT.search(text) else text.split(" ")
    return [first, *[f" {piece}" for piece in rest]]


@lru_cache(maxsize=1)
def stand_ins() -> dict[int, str]:
    """For each character that only one of both libraries counts as a letter or digit,
    one that is to ``regex`` what the character is to tiktoken."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    ranks = {bytes([byte]): byte for byte in range(256)}
    out: dict[int, str] = {}
    for kind, letter in ((r"\p{L}+", "x"), (r"\p{N}+", "0")):
        known = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=ranks, special_tokens={})
        theirs = set(known.decode_bytes(known.encode_ordinary(every)).decode())
        ours = set("".join(regex.findall(kind, every)))
        out = {ord(c): "!" for c in ours - theirs} | out | {ord(c): letter for c in theirs - ours}
    return out


class Encoder:
    """Encoder of one vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.whole = {token: struct.pack("i", rank) for rank, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise(tokens))
        self.find = regex.compile(PATTERN).findall
        self.odd = frozenset(map(chr, stand_ins()))
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text."""
        if text.isascii() or self.odd.isdisjoint(text):
            return self.find(text)
        ends = list(accumulate(map(len, self.find(text.translate(stand_ins()))), initial=0))
        return [text[start:end] for start, end in pairwise(ends)]

    def _learn(self, pieces: list[str]) -> None:
        parts = [self.split(piece) for piece in pieces]
        new = list(set(chain.from_iterable(parts)))
        data = [part.encode() for part in new]
        merged = [part for part in data if part not in self.whole]
        found = self.model.encode([_characters(part) for part in merged], num_threads=1)
        ids = self.whole | {part: struct.pack(f"{len(x)}i", *x) for part, x in zip(merged, found, strict=True)}
        ids = {part: ids[x] for part, x in zip(new, data, strict=True)}
        self.remembered += sum(map(len, pieces))
        self.known.update((piece, b"".join(map(ids.__getitem__, part))) for piece, part in zip(pieces, parts, strict=True))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text."""
        if self.remembered > REMEMBERED:
            self.known, self.remembered = {}, 0
        pieces = [_pieces(text) if text else [] for text in texts]
        self._learn(list(set(chain.from_iterable(pieces)).difference(self.known)))
        ids = [b"".join(map(self.known.__getitem__, some)) for some in pieces]
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


class Decoder:
    """Decoder of one vocabulary; it needs the bytes of the tokens only."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def _bytes(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.data[places + np.arange(len(places))].tobytes()

    def decode(self, encoded: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of token ids stands for."""
        ids = encoded.flatten().to_numpy()
        data = b"".join(self._bytes(ids[i : i + DECODED_IDS]) for i in range(0, len(ids), DECODED_IDS))
        ends = np.r_[0, np.cumsum(self.lengths[ids])]
        offsets = ends[encoded.offsets.to_numpy() - encoded.offsets[0].as_py()].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(encoded), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


@lru_cache(maxsize=2)
def _encoder(tokens: tuple[bytes, ...]) -> Encoder:
    return Encoder(list(tokens))


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """Columns ``doc_id`` and ``ids``, an array of token ids. ``ranks`` is the
    path of the rank file, read where the job is started."""
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = _encoder(tokens.value).encode(batch.column("text").to_pylist())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": found})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add the column ``decoded``, the bytes of the token ids in ``ids``."""
    tokens = encoded.sparkSession.sparkContext.broadcast(tuple(read_ranks(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokens.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                yield some.append_column("decoded", decoder.decode(some.column("ids")))

    schema = encoded.select("*", F.lit(b"").alias("decoded")).schema
    return encoded.mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of the ids and of the decoded text."""
    both = decode(encode(docs, ranks), ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
