"""Search for benchmark items inside training documents.

Items are partitioned by size. The index of a partition holds the smallest
shingle hashes (a bottom-k MinHash sketch) of its items, with k so large that a
document containing the required share of an item must contain at least one of
them, however long the document is. Candidates are verified by exact containment
of all the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import LOWER, SPACE, chunks, shingles, texts, words

# Shingles of the items that are searched for in one pass over the documents.
BLOCK_SHINGLES = 1 << 21

# Slots of the table that rules out most document shingles at once.
SLOTS = 1 << 22

# Lower-case letters and digits stay; ASCII marks and controls separate words.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32
assert SPACE[32]


class ItemIndex(NamedTuple):
    """Sketch hashes in order, the item of each, and every item's sorted shingles."""

    hashes: np.ndarray
    owners: np.ndarray
    items: list[np.ndarray]
    ids: list[int]


def sketch_size(shingle_count: int, percent: int) -> int:
    """Hashes kept for items of this size; the count follows from the partition's upper size."""
    upper = 1 << (shingle_count - 1).bit_length()
    return (100 - percent) * upper // 100 + 1


def text_shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    found = words(PLAIN[data], bounds)
    for first, last in zip(found.bounds[:-1], found.bounds[1:]):
        yield shingles(found.hashes[first:last], width)


def build_index(ids: list[int], items: list[str | None], width: int, percent: int) -> ItemIndex:
    """Index the items; those with fewer than ``width`` words are too short to be evidence and never match."""
    sets = [np.unique(s) for s in text_shingles(*texts(pa.array(items, pa.string())), width)]
    chosen = [s[:sketch_size(len(s), percent)] if len(s) else s for s in sets]
    hashes = np.concatenate(chosen) if chosen else np.zeros(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(c) for c in chosen])
    order = np.argsort(hashes, kind="stable")
    return ItemIndex(hashes[order], owners[order], sets, ids)


def find_items(index: ItemIndex, slots: np.ndarray, found: np.ndarray, percent: int) -> list[tuple[int, float]]:
    """Items of which at least ``percent`` of the shingles are among ``found``, with that share."""
    found = found[slots[(found & np.uint64(SLOTS - 1)).astype(np.int64)]]
    if not len(found):
        return []
    found = np.unique(found)
    first, last = (np.searchsorted(index.hashes, found, side=side) for side in ("left", "right"))
    hits = [index.owners[a:b] for a, b in zip(first, last) if b > a]
    result = []
    for item in np.unique(np.concatenate(hits)) if hits else []:
        own = index.items[item]
        shared = len(np.intersect1d(own, found, assume_unique=True))
        if 100 * shared >= percent * len(own):
            result.append((index.ids[item], shared / len(own)))
    return result


def _search(shared, width: int, percent: int, drop: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        slots = np.zeros(SLOTS, bool)  # every shingle of an item passes, for the verification
        for own in index.items:
            slots[(own & np.uint64(SLOTS - 1)).astype(np.int64)] = True
        for rows, data, bounds in chunks(batches):
            found = [find_items(index, slots, s, percent) for s in text_shingles(data, bounds, width)]
            if drop:
                yield rows.filter(pa.array([not f for f in found], pa.bool_()))
                continue
            docs = rows.column("doc_id").to_pylist()
            out = [(doc, item, share) for doc, own in zip(docs, found) for item, share in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                ["doc_id", "item_id", "containment"])
    return run


def _indexes(benchmark: DataFrame, width: int, percent: int) -> Iterator[ItemIndex]:
    """Indexes over blocks of items, each small enough to be sent to every executor."""
    ids, items, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(row["item_id"])
        items.append(row["text"])
        size += len((row["text"] or "").split())
        if size >= BLOCK_SHINGLES:
            yield build_index(ids, items, width, percent)
            ids, items, size = [], [], 0
    yield build_index(ids, items, width, percent)


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    A document contains an item if it holds at least ``percent`` of the item's
    distinct ``width``-word shingles; case and ASCII marks are ignored. Returns
    doc_id, item_id and containment, once per pair. Null texts contain nothing.
    Each block of items costs one pass over the documents.
    """
    spark, result = docs.sparkSession, None
    for index in _indexes(benchmark, width, percent):
        found = docs.select("doc_id", "text").mapInArrow(
            _search(spark.sparkContext.broadcast(index), width, percent, False),
            "doc_id long, item_id long, containment double")
        result = found if result is None else result.unionByName(found)
    return result.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    for index in _indexes(benchmark, width, percent):
        docs = docs.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(index), width, percent, True),
                               docs.schema)
    return docs
