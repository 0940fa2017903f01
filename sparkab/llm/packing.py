"""Packing examples into training sequences under several limits at once.

Every sequence has room for so many tokens, segments and loss-bearing tokens.
A bin's free room and an example's needs are vectors of shares of these
limits; the example with the largest dot product among those that fit is
placed next, so that scarce room goes to what needs it most.  When nothing
fits any more, an example is cut to fill the gap.

Each task packs the documents it reads, so no text moves between machines and
a lost task's sequences come out the same when it runs again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkab.llm import byte_bpe

#: How byte-level BPE splits a text into pieces before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The id after the last one of each document.
END = np.zeros(1, np.uint32)
#: Sequences that one task can number.
PER_TASK = 1 << 40


@dataclass(frozen=True)
class Limits:
    """What one sequence holds.  ``pool`` examples are at hand for the choice of the next one."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    pool: int = 256


def read_vocabulary(folder: str) -> dict[bytes, int]:
    """The ranks in ``byte_bpe_50k.tiktoken``, which are also the ids of ``byte_bpe_50k.json``."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@dataclass
class Piece:
    """The tokens ``start`` to ``start + len(ids)`` of document number ``row``; those from ``loss_from`` on bear loss."""

    row: int
    start: int
    ids: np.ndarray
    loss_from: int

    @property
    def loss(self) -> int:
        return min(len(self.ids), max(0, self.start + len(self.ids) - self.loss_from))

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (Piece(self.row, self.start, self.ids[:tokens], self.loss_from),
                Piece(self.row, self.start + tokens, self.ids[tokens:], self.loss_from))

    @property
    def prompt(self) -> int:
        """Its first tokens that bear no loss, and more than there are if none does."""
        return max(0, self.loss_from - self.start)


def sequences(pieces: Iterator[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Fill one sequence after the other from a pool of waiting pieces.

    Holds at most ``limits.pool`` pieces and one sequence.  Only the last
    sequence can be left with room that no piece was there to fill, unless
    the segments or the loss-bearing tokens run out first.
    """
    full = np.array([limits.tokens, 1.0 * limits.segments, limits.loss_tokens])
    pool: list[Piece | None] = [None] * limits.pool
    needs, prompts = np.full((limits.pool, 3), np.inf), np.zeros(limits.pool)
    free = list(range(limits.pool))

    def put(place: int, piece: Piece | None) -> None:
        pool[place] = piece
        needs[place] = np.inf if piece is None else (len(piece.ids), 1, piece.loss)
        prompts[place] = piece.prompt if piece else 0

    whole: list[Piece] = []

    def refill() -> bool:
        """Put waiting pieces into free places.  One that fills a sequence by itself needs none."""
        before = len(free)
        while free and (piece := next(pieces, None)):
            if len(piece.ids) == limits.tokens and piece.loss <= limits.loss_tokens:
                whole.append(piece)
                if len(whole) >= limits.pool:
                    break
            else:
                put(free.pop(), piece)
        return len(free) < before

    while True:
        refill()
        while whole:
            yield [whole.pop()]
            if not whole and free:
                refill()
        if len(free) == limits.pool:
            return
        room, chosen = full.copy(), []
        while True:
            fits = np.flatnonzero((needs <= room).all(axis=1))
            if not fits.size:
                if room.all() and refill():
                    continue
                break
            best = fits[np.argmax((needs[fits] / full) @ (room / full))]
            chosen.append(pool[best])
            room -= needs[best]
            put(best, None)
            free.append(best)
        if room.all() and len(free) < limits.pool:
            sizes = np.minimum(np.minimum(needs[:, 0], room[0]), prompts + room[2])
            sizes[free] = 0
            best = np.argmax(sizes)
            placed, left = pool[best].cut(int(sizes[best]))
            chosen.append(placed)
            put(best, left)
        yield chosen


def pack(docs: DataFrame, vocabulary: str, limits: Limits = Limits(), prompt_col: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and lay them out in sequences; one row per piece of a document.

    A document is the tokens of ``text`` and an end mark, id 0; a null text has
    the end mark alone.  With ``prompt_col``, its tokens come before those of
    the text and bear no loss.  Returns ``doc_id``, ``start`` (the document's
    tokens before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` (the place in the
    sequence) and ``loss_tokens``.  Repeated rows are packed as often as they
    occur.  ``vocabulary`` is a folder with ``byte_bpe_50k.tiktoken``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoder(ranks.value)
        documents: dict[int, list] = {}  # doc_id, tokens, tokens not placed yet

        def encode(text: str | None) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text or "", allowed_special="all")
            except ValueError:  # its splitter gives up on very long runs of white space
                codec = byte_bpe.Codec(byte_bpe.serialised(ranks.value))
                end = np.array([encoding.encode_single_token(END_OF_TEXT)], np.int32)
                return np.concatenate([x for part in codec.encode(text.split(END_OF_TEXT)) for x in (end, part)][1:])

        def pieces() -> Iterator[Piece]:
            row = 0
            for batch in batches:
                for doc_id, text, prompt in zip(batch["doc_id"], batch["text"], batch["prompt"]):
                    before = encode(prompt)
                    ids = np.concatenate([before, encode(text), END]).astype("<u4", copy=False)
                    documents[row] = [None if pd.isna(doc_id) else int(doc_id), len(ids), len(ids)]
                    for start in range(0, len(ids), limits.tokens):
                        yield Piece(row, start, ids[start:start + limits.tokens], len(before))
                    row += 1

        first = TaskContext.get().partitionId() * PER_TASK
        out = []
        for number, sequence in enumerate(sequences(pieces(), limits)):
            offset = 0
            for piece in sequence:
                document = documents[piece.row]
                document[2] -= len(piece.ids)
                if not document[2]:
                    del documents[piece.row]
                out.append((document[0], piece.start, len(piece.ids), piece.ids.tobytes(), document[1],
                            first + number, offset, piece.loss))
                offset += len(piece.ids)
            if len(out) >= 2000:
                yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})
                out = []
        yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long, loss_tokens long")
    columns = [c.split()[0] for c in schema.split(", ")]
    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    return docs.select("doc_id", "text", prompt.alias("prompt")).mapInPandas(run, schema)
