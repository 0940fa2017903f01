"""Byte-level BPE by sentencepiece, with a model written straight from a rank file.

A token's bytes become the characters with the same numbers, so that a byte-level
vocabulary is one of ordinary pieces.  Sentencepiece joins the pair with the best
score first; with the negative rank as the score, that is the pair of the lowest rank.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is split before merging; no token reaches over a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces cannot hold the character 0, so byte 0 takes the first one that no other byte has.
ZERO = "Ā"
#: Parts that a task remembers with their ids, and the longest of them.
REMEMBERED, SHORT = 500_000, 64
#: Texts that a task has in hand.
TEXTS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line.  Read where the job is started."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def as_piece(token: bytes) -> str:
    return token.decode("latin-1").replace("\0", ZERO)


def as_bytes(piece: str) -> bytes:
    return piece.replace(ZERO, "\0").encode("latin-1")


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes([*out, number])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialised(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece model whose ids are the ranks, which have to run from 0 without gaps."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("the ranks do not run from 0 without gaps")
    # piece: 1 text, 2 score, 3 type (1 normal, 2 unknown)
    pieces = [_field(1, as_piece(t).encode()) + _field(2, -float(i)) + _field(3, 1) for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2)  # model type BPE
    # 1 name; off: 3 a space in front, 4 removal of extra spaces, 5 a mark for spaces
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*(_field(1, p) for p in pieces), _field(2, trainer), _field(3, normaliser)])


class Codec:
    """Encodes and decodes texts, and remembers the ids of short parts."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [as_bytes(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size() - 1)]
        self.whole = {token: i for i, token in enumerate(self.tokens)}
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        parts = [self.split(text or "") for text in texts]
        new = list(set(chain.from_iterable(parts)).difference(self.known))
        ids = self.model.encode([as_piece(part.encode()) for part in new], num_threads=1)
        for part, found in zip(new, ids):
            # a part that is a token stays whole, even if no merges lead to it
            whole = self.whole.get(part.encode())
            self.known[part] = array("i", found if whole is None else [whole]).tobytes()
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in parts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for part in new:
            if len(part) > SHORT:
                self.known.pop(part, None)
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the ``ids`` of the whole ``text`` (array of int) and ``decoded``, the bytes that they give back.

    A null text has no ids, like an empty one.  Repeated rows are encoded as
    often as they occur, and an empty table gives an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(serialised(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                ids = codec.encode(part.column("text").to_pylist())
                places = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(places, np.concatenate(ids)),
                     pa.array(map(codec.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, ids array<int>, decoded binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the token ids in ``ids`` stand for."""
    model = encoded.sparkSession.sparkContext.broadcast(serialised(ranks))

    @F.pandas_udf("binary")
    def bytes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(model.value)
        for rows in batches:
            yield pd.Series([codec.decode(ids) for ids in rows], dtype=object)

    return encoded.withColumn("decoded", bytes_of("ids"))
