"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import LOWER, chunks, mix

# N-gram lengths in characters, and the buckets that they are hashed into.
GRAMS = (2, 3)
BUCKETS = 1 << 15

# Texts per language that a model is fitted on, about; a language with fewer gives all it has.
TRAINING_TEXTS = 5_000

# Returned when a text has nothing to judge by.
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Language names and, per language, its log prior and the log probability of each bucket."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, A-Z in lower case, and the offsets of each text."""
    data = LOWER[data]
    lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    wide = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    points = wide[at]
    for length, first, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        own = np.flatnonzero((wide[at] >= first) & (wide[at] < (0x100 if length == 4 else {2: 0xE0, 3: 0xF0}[length])))
        value = wide[at[own]] & mask
        for k in range(1, length):
            value = value << 6 | wide[at[own] + k] & 0x3F
        points[own] = value
    # Capitals of the Latin-1 block lie 32 below their small letters.
    points[(points >= 0xC0) & (points <= 0xDE) & (points != 0xD7)] += 32
    return points, np.searchsorted(at, bounds)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def buckets(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length, the bucket of the n-gram that starts at each character.

    Characters that are no letters count as one blank, so digits, marks and markup carry no language.
    """
    plain = np.where(letters()[points], points, 32).astype(np.uint64)
    code = np.zeros(len(plain), np.uint64)
    for length in range(1, max(GRAMS) + 1):
        code = code[:len(plain) - length + 1] * np.uint64(0x110000) + plain[length - 1:]
        if length in GRAMS:
            yield length, (mix(code * np.uint64(4) + np.uint64(length)) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts and the number of texts per language, summed over the task."""
    totals: dict[str, np.ndarray] = {}
    for rows, data, bounds in chunks(batches):
        points, offsets = characters(data, bounds)
        names, which = np.unique(np.array(rows.column("lang").to_pylist(), dtype=object), return_inverse=True)
        owner = np.repeat(which, np.diff(offsets))
        counts = np.zeros((len(names), BUCKETS + 1), np.int64)
        for _, spots in buckets(points):
            counts[:, :BUCKETS] += np.bincount(owner[:len(spots)] * BUCKETS + spots,
                                               minlength=len(names) * BUCKETS).reshape(len(names), BUCKETS)
        counts[:, BUCKETS] = np.bincount(which, minlength=len(names))
        for name, own in zip(names, counts):
            totals[name] = totals[name] + own if name in totals else own
    for name, own in totals.items():
        filled = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(filled), pa.string()), pa.array(filled, pa.int32()),
                                          pa.array(own[filled], pa.int64())], ["lang", "bucket", "count"])


def train_language_model(labelled: DataFrame, texts: int = TRAINING_TEXTS, smoothing: float = 0.5) -> LanguageModel:
    """Count n-grams over labelled rows (doc_id, text, lang); rows that miss text or language teach nothing.

    About ``texts`` rows are used per language, chosen by a hash of doc_id. What
    reaches the driver is one count per language and bucket.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    shares = {row["lang"]: min(1.0, texts / row["count"]) for row in labelled.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS), np.float32))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    rows = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")
            .mapInArrow(_counts, "lang string, bucket int, count long")
            .groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[np.searchsorted(languages, rows["lang"]), rows["bucket"]] = rows["count"]
    grams, texts = counts[:, :BUCKETS] + smoothing, counts[:, BUCKETS]
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)),
                         np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def classify(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its posterior probability."""
    points, offsets = characters(data, bounds)
    judged = np.append(0, np.cumsum(letters()[points]))[offsets]
    judged = np.diff(judged) > 0
    if not model.languages:
        return [UNKNOWN] * len(judged), np.zeros(len(judged))
    scores = np.tile(model.priors, (len(judged), 1)).T.copy()
    for length, spots in buckets(points):
        # Only n-grams that lie within a text count for it; what lies between two such runs is summed apart.
        filled = np.flatnonzero(judged & (np.diff(offsets) >= length))
        if not len(filled):
            continue
        edges = np.stack([offsets[filled], offsets[filled + 1] - length + 1], axis=1).ravel()
        spots = np.append(spots, 0)
        for own, weights in zip(scores, model.weights):
            own[filled] += np.add.reduceat(weights[spots], edges, dtype=np.float64)[::2]
    best = scores.argmax(axis=0)
    chances = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    return ([model.languages[k] if known else UNKNOWN for k, known in zip(best, judged)],
            np.where(judged, chances, 0.0))


def _label(model: Callable[[], LanguageModel], lowest: float | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in chunks(batches):
            names, chances = classify(model(), data, bounds)
            if lowest is None:
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(chances)],
                                                 ["doc_id", "lang_pred", "score"])
            else:
                yield rows.filter(pa.array((chances >= lowest) & (np.array(names) != UNKNOWN)))
    return run


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language and score of every whole text, as doc_id, lang_pred and score.

    A null text or one without letters is ``und`` with score 0, as is every text
    if the model knows no language. Equal scores go to the first name in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        _label(lambda: shared.value, None), "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, lowest: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose language is known with at least the given score.

    A model that knows no language, as after training without labels, rejects nothing.
    """
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_label(lambda: shared.value, lowest), docs.schema)
