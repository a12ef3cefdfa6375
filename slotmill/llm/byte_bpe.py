"""Byte-level BPE on a sentencepiece model made from a rank vocabulary.

Every byte is written as one printable character, so a token of any bytes is an
ordinary piece. A piece's score is its negative rank: sentencepiece then merges
in rank order, as the vocabulary was built, and a piece's id is its rank.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces whose ids a task remembers; beyond that it starts afresh.
REMEMBERED = 400_000

#: Byte b is written as this character: itself where printable and not a space, else one from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: chr(b) for b in _PRINTABLE}
BYTE_CHARACTERS |= {b: chr(0x100 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


def read_ranks(lines: list[str]) -> list[bytes]:
    """Tokens in rank order from lines of a base64 token and its rank, which must run from 0 without gaps."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the ranks of the vocabulary have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: int | bytes | float) -> bytes:
    """One field of a protocol buffer message."""

    def varint(x: int) -> bytes:
        out = bytearray()
        while x > 127:
            out.append(x & 127 | 128)
            x >>= 7
        return bytes([*out, x])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The serialised model: one piece per token in rank order, then the unknown piece.

    Field numbers are those of sentencepiece's public model format.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, "".join(map(BYTE_CHARACTERS.get, token)).encode()) + _field(2, -float(rank)) + _field(3, normal))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    no_token = (1 << 64) - 1
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens)) + b"".join(_field(n, no_token) for n in (41, 42, 43))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


class PieceIds(dict):
    """The ids of pieces as little-endian unsigned 32-bit integers; a piece is encoded when it is first looked up."""

    #: All bytes have an entry, as ``str.translate`` is slow for characters without one.
    _WRITTEN = "".join(BYTE_CHARACTERS[b] for b in range(256))

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens)).encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self._encode(piece.encode().decode("latin-1").translate(self._WRITTEN))
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, tokens: list[bytes]):
        self._tokens = tokens
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._ids = PieceIds(tokens)

    def encode(self, text: str) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit integers."""
        return np.frombuffer(b"".join(map(self._ids.__getitem__, self._split(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id``, the columns in ``keep``, ``ids`` and ``decoded``.

    ``vocabulary`` is the path of a rank file. ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers in one binary value, ``decoded`` the bytes
    they stand for. A null or empty text has no ids.
    """
    spark = docs.sparkSession
    tokens = spark.sparkContext.broadcast(read_ranks([r.value for r in spark.read.text(vocabulary).collect()]))
    carried = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    rows = docs.select(F.col(doc_id).alias("doc_id"), *carried, F.col(text).alias("text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokens.value)
        for batch in batches:
            for part in small_batches(batch):
                ids = [bpe.encode(t or "") for t in part.column("text").to_pylist()]
                decoded = [bpe.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(decoded, pa.binary())],
                    names=schema.names)

    return rows.mapInArrow(encode, schema).select(
        "doc_id", *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "ids", "decoded")


def small_batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batch in parts of few rows, so that a task holds few texts and results at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
