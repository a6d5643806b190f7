"""Quality rules: text statistics and compression bands.

Text that repeats itself compresses far better than prose, and text without
language, such as encoded data, compresses hardly at all. A document is kept
if its zstandard ratio (compressed size over size) lies in the band for its
length, and so do enough of its chunks of fixed size, which find long documents
that are bad in part. Short texts compress badly whatever they say, so they
have wider bands, and the shortest have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ratefold.llm.arrays import SPACE, lines, mix, owners, segment_hashes, text_slices, totals, words
from ratefold.llm.tables import read

#: From this many bytes on: the least and greatest ratio of a document.
BANDS = ((0, 0.0, 9.0), (256, 0.30, 0.95), (512, 0.27, 0.85), (1024, 0.24, 0.75), (4096, 0.18, 0.72), (16384, 0.14, 0.70))

CHUNK_BYTES = 2048
CHUNK_BAND = (0.20, 0.75)
#: Largest share of a document's chunks that may lie outside their band.
CHUNKS_OUTSIDE = 0.25

MIN_WORDS = 10
#: Largest share of words, in percent, in windows of ``WINDOW`` words that occur again.
MAX_REPEATED = 20
WINDOW = 5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def repeated(keys: np.ndarray, owner: np.ndarray, first_too: bool) -> np.ndarray:
    """Which items equal another item of the same text, or an earlier one only."""
    own = mix(keys ^ mix(owner.astype(np.uint64)))
    return pd.Index(own).duplicated(keep=False if first_too else "first")


def statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated windows, by text."""
    starts, ends, bounds = words(data, offsets)
    character = (data & 0xC0) != 0x80
    line_starts, line_ends, line_bounds = lines(data, offsets)
    with_words = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    owner = owners(line_bounds)
    again = np.zeros(len(owner), dtype=bool)
    again[with_words] = repeated(segment_hashes(data, line_starts, line_ends)[with_words], owner[with_words], first_too=False)

    word = segment_hashes(data, starts, ends)
    owner, covered = owners(bounds), np.zeros(len(word) + 1, dtype=np.int64)
    if len(word) >= WINDOW:
        window, n = np.zeros(len(word) - WINDOW + 1, dtype=np.uint64), len(word) - WINDOW + 1
        for k in range(WINDOW):
            window = mix(window) + word[k : k + n]
        whole = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :])
        found = whole[repeated(window[whole], owner[whole], first_too=True)]
        covered += np.bincount(found, minlength=len(covered)) - np.bincount(found + WINDOW, minlength=len(covered) + WINDOW)[: len(covered)]
    return {
        "n_words": np.diff(bounds),
        "word_chars": totals(character & ~SPACE[data], offsets),
        "n_symbols": totals(_SYMBOL[data], offsets),
        "n_dup_lines": totals(again, line_bounds),
        "n_repeat_words": totals(np.cumsum(covered[:-1]) > 0, bounds),
    }


def compression(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ratio of each text (1 if empty) and the share of its full chunks outside the chunk band."""
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    raw, ratio, outside = memoryview(np.ascontiguousarray(data)), np.ones(len(offsets) - 1), np.zeros(len(offsets) - 1)
    low, high = (CHUNK_BYTES * limit for limit in CHUNK_BAND)
    for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if end > start:
            ratio[k] = len(compressor.compress(raw[start:end])) / (end - start)
        chunks = range(start, end - CHUNK_BYTES + 1, CHUNK_BYTES)
        if len(chunks) > 1:
            outside[k] = sum(not low <= len(compressor.compress(raw[c : c + CHUNK_BYTES])) <= high for c in chunks) / len(chunks)
    return ratio, outside


def judged(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Statistics, ratios and the two verdicts of each text."""
    out = statistics(data, offsets)
    out["ratio"], out["chunks_outside"] = compression(data, offsets)
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED * out["n_words"])
    least, low, high = np.array(BANDS).T
    band = np.searchsorted(least, np.diff(offsets), side="right") - 1
    fits = (out["ratio"] >= low[band]) & (out["ratio"] <= high[band]) & (out["chunks_outside"] <= CHUNKS_OUTSIDE)
    out["kept"] = fits & ~out["base_failed"]
    return out


def judge(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``kept`` is false if the base rules fail (fewer than 10 words, or over a
    fifth of them in repeated 5-word windows) or compression leaves its band. A
    NULL or empty text has no words and fails. Repeated rows are judged alike;
    other columns are ignored.
    """
    columns = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint", "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean", "ratio": "double", "chunks_outside": "double"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                found = judged(data, offsets)
                yield pa.record_batch([rows.column("doc_id"), *(pa.array(found[c]) for c in columns)], names=["doc_id", *columns])

    schema = "doc_id bigint, " + ", ".join(f"{c} {kind}" for c, kind in columns.items())
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(run, schema)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                yield rows.filter(pa.array(judged(data, offsets)["kept"]))

    return documents.mapInArrow(run, documents.schema)


def documents_by_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict of every text of ``documents``."""
    return judge(read(spark, folder, "documents"))
