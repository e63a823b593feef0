"""Log-likelihood of documents under word counts and under a recurrent model.

Word counts come from the whole training part of the corpus. The most frequent
words travel to every task as a table of bounded size; rarer ones are looked up
by a join. The recurrent model predicts the frequent words and when a rarer one
comes; which one it is follows from the counts. Texts are turned into numbered words
once; every pass of the model reads these.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import LOWER, chunks, words
from strata.llm.neural import RecurrentModel, class_places
from strata.llm.stages import store

# Words that the recurrent model tells apart, and words whose counts every task holds.
MODEL_WORDS = 16384
SHARED_WORDS = 1 << 19

# Passes of the recurrent model over the training documents, words that it works on at once, and parts of its weights.
PASSES = 2
RUN_WORDS = 1 << 20
WEIGHT_PARTS = 32

# How the ids of the model's words are kept; there are fewer than 65,536 places.
ID = np.dtype("<u2")

# Stands for the end of a document among the word hashes.
END = np.uint64(0x656E64)


class Counts(NamedTuple):
    """Shared words by hash with their counts and model ids; totals over all words.

    The id ``model_places`` stands for any word that the model does not tell apart.
    """

    hashes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    tokens: int
    types: int
    model_tokens: int
    model_types: int
    model_places: int


def document_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, A-Z in lower case, each text closed by ``END``; and their offsets."""
    found = words(LOWER[data], bounds)
    return np.insert(found.hashes, found.bounds[1:], END), found.bounds + np.arange(len(found.bounds))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, bounds in chunks(batches):
        hashes, counts = np.unique(document_tokens(data, bounds)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts, pa.int64())], ["word", "count"])


def shared_counts(counts: DataFrame) -> Counts:
    """Totals, and the words frequent enough to fit ``SHARED_WORDS`` rows."""
    sizes = counts.groupBy("count").agg(F.count("*").alias("words")).toPandas().sort_values("count", ascending=False)
    fits = sizes["words"].cumsum() <= SHARED_WORDS
    least = int(sizes["count"][fits].min()) if fits.any() else 1 << 62
    rows = counts.where(F.col("count") >= least).toPandas()
    hashes, found = rows["word"].to_numpy(np.int64).view(np.uint64), rows["count"].to_numpy(np.int64)
    order = np.lexsort((hashes, -found))
    modelled = found[order[:MODEL_WORDS]]
    tokens, types = int((sizes["count"] * sizes["words"]).sum()), int(sizes["words"].sum())
    places = class_places(modelled, tokens - modelled.sum())
    rest = int(places.max(initial=-1)) + 1
    ids = np.full(len(order), rest)
    ids[order[:MODEL_WORDS]] = places
    by_hash = np.argsort(hashes)
    return Counts(hashes[by_hash], found[by_hash], ids[by_hash], tokens, types,
                  int(modelled.sum()), len(modelled), rest)


def look_up(counts: Counts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count (-1 if the word is not shared) and model id of each word."""
    if not len(counts.hashes):
        return np.full(len(hashes), -1), np.full(len(hashes), counts.model_places)
    at = np.minimum(np.searchsorted(counts.hashes, hashes), len(counts.hashes) - 1)
    known = counts.hashes[at] == hashes
    return np.where(known, counts.counts[at], -1), np.where(known, counts.ids[at], counts.model_places)


def new_model(counts: Counts) -> RecurrentModel:
    frequencies, own = np.zeros(counts.model_places), counts.ids < counts.model_places
    frequencies[counts.ids[own]] = counts.counts[own]
    return RecurrentModel(frequencies, counts.tokens - counts.model_tokens)


def _encode(shared):
    """Number the words of every text, and sum up what the counts alone say about it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = lambda values, offsets: np.diff(np.append(0, np.cumsum(values))[offsets])
        for docs, data, bounds in chunks(batches):
            hashes, offsets = document_tokens(data, bounds)
            different, places = np.unique(hashes, return_inverse=True)  # a chunk repeats most of its words
            found, ids = look_up(shared.value, different)
            logs = np.log10(np.maximum(found, 0) + 1.0)[places]
            found, ids = found[places], ids[places]
            rest = ids == shared.value.model_places
            missing = np.flatnonzero(found < 0)
            edges = np.searchsorted(missing, offsets)
            numbers = pa.Array.from_buffers(pa.large_binary(), len(docs), [
                None, pa.py_buffer(offsets * ID.itemsize), pa.py_buffer(ids.astype(ID))])
            yield pa.RecordBatch.from_arrays(
                [docs.column("doc_id"), docs.column("learned"), numbers.cast(pa.binary()), pa.array(np.diff(offsets), pa.int64()),
                 pa.array(sums(found > 0, offsets), pa.int64()), pa.array(sums(logs, offsets)),
                 pa.array(sums(np.where(rest, logs, 0.0), offsets)), pa.array(sums(rest, offsets), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(hashes[missing].view(np.int64)))],
                ["doc_id", "learned", "ids", "n_tokens", "n_known", "logs", "rest_logs", "n_rest", "missing"])
    return run


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Whole documents of about ``RUN_WORDS`` words at a time: their rows, word ids, and offsets.

    Long runs let many texts pass through the recurrent model side by side.
    """
    rows, found, sizes, held = [], [], [], 0
    for part, data, bounds in chunks(batches, "ids", RUN_WORDS * ID.itemsize // 4):
        rows.append(part.drop_columns(["ids"]))
        found.append(data.view(ID).astype(np.int64))
        sizes.append(np.diff(bounds) // ID.itemsize)
        held += len(found[-1])
        if held >= RUN_WORDS:
            yield pa.Table.from_batches(rows), np.concatenate(found), np.append(0, np.cumsum(np.concatenate(sizes)))
            rows, found, sizes, held = [], [], [], 0
    if held:
        yield pa.Table.from_batches(rows), np.concatenate(found), np.append(0, np.cumsum(np.concatenate(sizes)))


def _learn(shared, weights):
    """Train a copy of the model on the task's documents and return its weights in parts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, squares, seen = new_model(shared.value), {}, 0
        if weights is not None:
            model.unpack(weights.value)
        for _, ids, offsets in _runs(batches):
            model.train(ids, offsets, squares)
            seen += len(ids)
        if seen:
            parts = np.array_split(model.pack(), WEIGHT_PARTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(WEIGHT_PARTS), pa.int32()), pa.array([seen] * WEIGHT_PARTS, pa.int64()),
                 pa.array([part.tobytes() for part in parts], pa.binary())], ["part", "seen", "values"])
    return run


def _average(group: pd.DataFrame) -> pd.DataFrame:
    mean = np.average([np.frombuffer(v, np.float32) for v in group["values"]], axis=0, weights=group["seen"])
    return pd.DataFrame({"part": group["part"][:1], "values": [mean.astype(np.float32).tobytes()]})


def train_model(docs: DataFrame, shared) -> np.ndarray | None:
    """Weights learned from the word ids of all of ``docs``.

    Every task trains its own copy; the copies are averaged after each pass. None if there are no documents.
    """
    spark, weights = docs.sparkSession, None
    for _ in range(PASSES):
        parts = (docs.mapInArrow(_learn(shared, weights), "part int, seen long, values binary")
                 .groupBy("part").applyInPandas(_average, "part int, values binary").collect())
        if not parts:
            return None
        weights = spark.sparkContext.broadcast(np.concatenate(
            [np.frombuffer(row["values"], np.float32) for row in sorted(parts, key=lambda row: row["part"])]))
    return weights.value


def _score(shared, weights):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = new_model(shared.value)
        if weights.value is not None:
            model.unpack(weights.value)
        for rows, ids, offsets in _runs(batches):
            yield from rows.append_column("model", pa.array(model.score(ids, offsets) / np.log(10))).combine_chunks().to_batches()
    return run


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``training`` holds.

    A text is its words, A-Z in lower case, and an end token; a null or blank text
    is the end alone. ``base_score`` uses the add-one word frequencies, ``score`` the
    recurrent model. Returns doc_id, n_tokens, n_known, train_tokens, base_score, score.
    """
    spark = docs.sparkSession
    counts = store(docs.where(training).select("text").mapInArrow(_count, "word long, count long")
                   .groupBy("word").agg(F.sum("count").alias("count")), "likelihood_counts")
    totals = shared_counts(counts)
    shared = spark.sparkContext.broadcast(totals)
    encoded = store(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learned")).mapInArrow(
        _encode(shared), "doc_id long, learned boolean, ids binary, n_tokens long, n_known long, logs double, "
                         "rest_logs double, n_rest long, missing array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "likelihood_words")  # copies of a row stay apart
    weights = spark.sparkContext.broadcast(train_model(encoded.where("learned").select("ids"), shared))
    facts = "row long, doc_id long, n_tokens long, n_known long, logs double, rest_logs double, n_rest long"
    scored = store(encoded.select(*(fact.split()[0] for fact in facts.split(", ")), "ids")
                   .mapInArrow(_score(shared, weights), f"{facts}, model double"), "likelihood_scores")
    rare = (encoded.select("row", F.explode("missing").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs")))
    size = F.log10(F.lit(float(totals.tokens + totals.types + 1)))
    rest = F.log10(F.lit(float(totals.tokens - totals.model_tokens + totals.types - totals.model_types + 1)))
    more_logs = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs - F.col("n_tokens") * size).alias("base_score"),
        (F.col("model") + F.col("rest_logs") + more_logs - F.col("n_rest") * rest).alias("score"))
