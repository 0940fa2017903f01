"""Quality rules: documents that compress too well or hardly at all are rejected.

Repetitive text shrinks to a small part of its size and random text does not
shrink.  Ordinary prose lies between, in a band that depends on its length,
because a compressor has more to refer back to in a long text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Bands:
    """Limits of the compression ratio, which is the size before over the size after.

    Random base64 text carries six bits in a byte.  Cut into short words its
    ratio grows from 1.18 at 256 bytes to 1.43 in long texts.  Prose starts at
    1.23 and exceeds 1.5 from 512 bytes on, so the least ratio lies between.

    ``documents`` holds (bytes from which on the limits apply, least ratio,
    largest ratio).  A chunk of ``chunk_bytes`` is out of bounds outside
    ``chunk``; a document with more than ``bad_share`` of such chunks goes.
    """

    documents: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 3.0),
        (192, 1.19, 3.0),
        (256, 1.21, 3.5),
        (320, 1.27, 3.5),
        (384, 1.31, 3.5),
        (512, 1.4, 3.5),
        (768, 1.45, 3.5),
        (1024, 1.45, 4.5),
        (4096, 1.45, 5.5),
        (16384, 1.45, 7.0),
    )
    chunk_bytes: int = 4096
    chunk: tuple[float, float] = (1.45, 5.5)
    bad_share: float = 0.25
    level: int = 3


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text holds more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = last = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, last)
            last = i + 3
    return covered


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def compression(text: bytes, bands: Bands, compressor: zstandard.ZstdCompressor) -> tuple[float, int, int, bool]:
    """Ratio of the whole text, its chunks, those out of bounds, and whether the text passes."""
    ratio = len(text) / len(compressor.compress(text))
    size = bands.chunk_bytes
    starts = list(range(0, len(text) - size + 1, size))
    if starts and len(text) % size:  # the last chunk ends with the text and overlaps the one before
        starts.append(len(text) - size)
    ratios = [size / len(compressor.compress(text[i:i + size])) for i in starts]
    bad = sum(not bands.chunk[0] <= r <= bands.chunk[1] for r in ratios)
    low, high = next(b[1:] for b in reversed(bands.documents) if len(text) >= b[0])
    return ratio, len(ratios), bad, low <= ratio <= high and bad <= bands.bad_share * len(ratios)


def measures(bands: Bands = Bands(), min_words: int = 50, max_repeated: float = 0.5):
    """A function of a text column that returns the counts, ratios and verdict as a struct."""
    schema = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, zstd_ratio double, n_chunks long, n_bad_chunks long")

    @F.pandas_udf(schema)
    def measure(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=bands.level)
        rows = []
        for text in texts:
            text = text or ""
            raw = text.encode()
            words = raw.split()
            repeated = repeated_words(words)
            failed = len(words) < min_words or repeated > max_repeated * len(words)
            ratio, chunks, bad, passes = compression(raw, bands, compressor)
            rows.append((
                len(words), len(text) - sum(map(raw.count, WHITE_SPACE)), sum(map(raw.count, SYMBOLS)),
                repeated_lines(raw), repeated, failed, passes and not failed, ratio, chunks, bad))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return measure


def score(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """One row per document: its counts, compression ratios and whether it is kept.

    Every row of ``docs`` gives a row, repeated ones too.  A null or empty text
    has no words and is not kept.  Other columns of ``docs`` are ignored.
    """
    return docs.select("doc_id", measures(bands)("text").alias("m")).select("doc_id", "m.*")


def keep(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    return docs.where(measures(bands)("text")["kept"])
