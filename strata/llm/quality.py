"""Quality rules for documents: word and line statistics, and compression bands.

Repetitive text compresses far better than prose of the same length, and encoded
or random text far worse. Short texts compress less, so limits depend on length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from strata.llm.arrays import RollingHash, chunks, mix, shingles, words

# Up to so many bytes, the ratio of original to compressed size must lie between the two limits.
WHOLE_BANDS = ((256, 0.7, 3.0), (1024, 1.0, 4.0), (4096, 1.2, 5.0), (16384, 1.3, 6.0), (1 << 62, 1.4, 8.0))

# Bytes of one chunk, its limits, and the share of a text's chunks that may lie outside them.
CHUNK = 4096
CHUNK_BAND = (1.2, 6.0)
BAD_CHUNKS = 0.25

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` within each text."""
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[bounds])


def _seen_before(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names occurred earlier in the same text, and which occur at least twice in it."""
    own = mix(names + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    earlier, twice = np.zeros(len(own), bool), np.zeros(len(own), bool)
    earlier[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return earlier, twice


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    hashed = RollingHash(data)
    found = words(data, bounds, hashed)
    counts = np.diff(found.bounds)
    lead = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    sizes = lead[found.ends] - lead[found.starts]

    # Lines end at a newline or at the end of their text.
    breaks = np.unique(np.concatenate([np.flatnonzero(data == 10), bounds[1:] - 1])) if len(data) else bounds[:0]
    breaks = breaks[breaks >= 0]
    starts = np.append(0, breaks[:-1] + 1)[:len(breaks)]
    ends = np.where(data[breaks] == 10, breaks, breaks + 1) if len(breaks) else breaks
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    earlier, _ = _seen_before(hashed.ranges(starts, ends), owner)

    triples = shingles(found.hashes, 3)
    owner_of_word = np.repeat(np.arange(len(counts)), counts)
    inside = owner_of_word[2:] == owner_of_word[:len(triples)] if len(triples) else np.zeros(0, bool)
    _, twice = _seen_before(triples[inside], owner_of_word[:len(triples)][inside])
    repeated = np.zeros(len(found.hashes), bool)
    for step in range(3):
        repeated[np.flatnonzero(inside)[twice] + step] = True
    return {"n_words": counts, "word_chars": np.diff(np.append(0, np.cumsum(sizes))[found.bounds]),
            "n_symbols": _per_text(SYMBOLS[data], bounds),
            "n_dup_lines": np.bincount(owner[earlier], minlength=len(counts)),
            "n_repeat_words": np.diff(np.append(0, np.cumsum(repeated))[found.bounds])}


def within_bands(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Compression ratio of the whole text, share of chunks outside their band, and the verdict.

    An empty text has ratio 0 and fails. A last chunk of less than half the size joins the one before.
    """
    if not text:
        return 0.0, 0.0, False
    ratio = len(text) / len(compressor.compress(text))
    low, high = next(band[1:] for band in WHOLE_BANDS if len(text) <= band[0])
    count = (len(text) + CHUNK // 2) // CHUNK
    outside = 0.0
    if count > 1:
        edges = [CHUNK * k for k in range(count)] + [len(text)]
        ratios = [(b - a) / len(compressor.compress(text[a:b])) for a, b in zip(edges, edges[1:])]
        outside = sum(not CHUNK_BAND[0] <= r <= CHUNK_BAND[1] for r in ratios) / count
    return ratio, outside, low <= ratio <= high and outside <= BAD_CHUNKS


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for rows, data, bounds in chunks(batches):
        found = text_statistics(data, bounds)
        raw = data.tobytes()
        verdicts = [within_bands(raw[a:b], compressor) for a, b in zip(bounds[:-1], bounds[1:])]
        failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), *(pa.array(c, pa.int64()) for c in found.values()), pa.array(failed),
             pa.array(~failed & np.array([v[2] for v in verdicts], bool)),
             pa.array([v[0] for v in verdicts], pa.float64()), pa.array([v[1] for v in verdicts], pa.float64())],
            ["doc_id", *found, "base_failed", "kept", "ratio", "bad_chunks"])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every whole text.

    A text fails the base rule with fewer than 50 words, or when more than half of
    its words lie in three-word windows that it holds twice or more. The others are
    kept if their compression ratios lie within the bands. Null texts count as empty.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, kept boolean, ratio double, bad_chunks double")
