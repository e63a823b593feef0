"""Ranked search: the documents that fit each of a set of queries best.

One pass over the texts notes which terms of the queries each document holds. Each
task then keeps, per term, its documents in order of impact and searches them by
their best positions: a document met in one list is looked up in all others at once,
its places there are marked, and the search of a query ends when the impacts at the
ends of the unbroken marked runs add up to less than the lowest score it returns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import LOWER, chunks, texts, words
from strata.llm.stages import store

# ASCII bytes that are neither letter nor digit lie between terms.
BETWEEN = np.zeros(256, dtype=bool)
BETWEEN[[b for b in range(128) if not chr(b).isalnum()]] = True

# Terms of the queries that are searched for in one pass over the documents.
BLOCK_TERMS = 1 << 20

# How much the length of a document counts, in percent.
LENGTH_PERCENT = 90


class Queries(NamedTuple):
    """A block of queries: their ids, the sorted hashes of all their terms, and each one's term numbers."""

    ids: list[int]
    terms: np.ndarray
    wanted: list[np.ndarray]


def _block(found: dict[int, list[np.ndarray]]) -> Queries:
    own = {item: np.unique(np.concatenate(parts)) for item, parts in found.items()}
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *own.values()]))
    return Queries(list(own), terms, [np.searchsorted(terms, hashes) for hashes in own.values()])


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks small enough to be sent to every task; rows of one item_id form one query."""
    found: dict[int, list[np.ndarray]] = {}
    size = 0
    rows = queries.select(F.col("item_id").cast("long"), "text").where("item_id is not null").orderBy("item_id")
    for row in rows.toLocalIterator():
        if size >= BLOCK_TERMS and row["item_id"] not in found:
            yield _block(found)
            found, size = {}, 0
        data, bounds = texts(pa.array([row["text"]], pa.string()))
        hashes = np.unique(words(LOWER[data], bounds, between=BETWEEN).hashes)
        found.setdefault(row["item_id"], []).append(hashes)
        size += len(hashes)
    yield _block(found)


def _postings(shared):
    """Per document: its number of terms, and which query terms it holds how often."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        for rows, data, bounds in chunks(batches):
            found = words(LOWER[data], bounds, between=BETWEEN)
            lengths = np.diff(found.bounds)
            spots = np.minimum(np.searchsorted(terms, found.hashes), max(len(terms) - 1, 0))
            known = terms[spots] == found.hashes if len(terms) else np.zeros(len(spots), bool)
            owners = np.repeat(np.arange(len(lengths)), lengths)[known]
            held, times = np.unique(owners * len(terms) + spots[known], return_counts=True)
            starts = pa.array(np.searchsorted(held, np.arange(len(lengths) + 1) * len(terms)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(lengths),
                 pa.ListArray.from_arrays(starts, pa.array((held % max(len(terms), 1)).astype(np.int32))),
                 pa.ListArray.from_arrays(starts, pa.array(times))], ["doc_id", "n_terms", "terms", "times"])
    return run


class ImpactLists:
    """The documents of each term by falling impact, with direct access by document."""

    def __init__(self, term_count: int, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.bounds = np.searchsorted(terms[order], np.arange(term_count + 1))
        places = np.arange(len(order)) - self.bounds[terms[order]]
        by_doc = np.lexsort((self.docs, terms[order]))
        self.sorted_docs, self.places = self.docs[by_doc], places[by_doc]
        self.size = int(docs.max()) + 1 if len(docs) else 0

    def look_up(self, term: int, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` hold the term, and at which places of its list."""
        first, last = self.bounds[term], self.bounds[term + 1]
        spots = first + np.searchsorted(self.sorted_docs[first:last], docs)
        held = np.flatnonzero(self.sorted_docs[np.minimum(spots, last - 1)] == docs)
        return held, self.places[spots[held]]

    def best(self, terms: np.ndarray, limit: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
        """All documents that may be among the ``limit`` best for ``terms``, their scores, and the depth read.

        Documents below ``lowest`` are of no interest. Ends only when every document
        not met scores strictly less than the last one wanted, so that ties are complete.
        """
        terms = terms[self.bounds[terms] < self.bounds[terms + 1]]
        starts, sizes = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        met = np.zeros(self.size, bool)
        marked = [np.zeros(size, bool) for size in sizes]
        runs = np.zeros(len(terms), np.int64)  # unbroken marked places from the top of each list
        docs, scores, read, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, limit
        while read < sizes.max(initial=0):
            new = np.concatenate([self.docs[start + read:start + min(read + step, size)]
                                  for start, size in zip(starts, sizes) if size > read])
            new = np.unique(new[~met[new]])
            met[new] = True
            own = np.zeros(len(new), np.int64)
            for k, term in enumerate(terms):
                held, places = self.look_up(term, new)
                own[held] += self.impacts[starts[k] + places]
                marked[k][places] = True
                ahead = marked[k][runs[k]:]
                runs[k] += len(ahead) if ahead.all() else ahead.argmin()
            docs, scores = np.append(docs, new), np.append(scores, own)
            read, step = read + step, step * 2
            if len(scores) >= limit:
                lowest = max(lowest, int(np.partition(scores, -limit)[-limit]))
            if self.impacts[(starts + runs - 1)[runs < sizes]].sum() < lowest:
                break
        good = scores >= max(lowest, 1)
        return docs[good], scores[good], read


def impacts(times: np.ndarray, lengths: np.ndarray, weights: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to the score of a document, in whole numbers."""
    norms = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // max(total, 1)
    return weights * (1_000_000_000 * times // (1000 * times + 8 * norms))


def _search(shared, limit: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, documents, total = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
        for batch in batches:
            held = batch.column("terms")
            terms, times = (np.asarray(batch.column(name).flatten(), np.int64) for name in ("terms", "times"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(ids)), np.diff(held.offsets.to_numpy()))
            lengths = batch.column("n_terms").to_numpy()[rows]
            lists = ImpactLists(len(weights), rows, terms, impacts(times, lengths, weights[terms], documents, total))
            for k, wanted in enumerate(queries.wanted):
                names, scores = best[k]
                docs, found, _ = lists.best(wanted, limit, int(scores[-1]) if len(scores) == limit else 0)
                if len(docs):
                    names, scores = np.append(names, ids[docs]), np.append(scores, found)
                    order = np.lexsort((names, -scores))[:limit]
                    best[k] = names[order], scores[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(queries.ids, np.int64), [len(names) for names, _ in best])),
             *[pa.array(np.concatenate([np.zeros(0, np.int64), *[found[part] for found in best]])) for part in (0, 1)]],
            ["item_id", "doc_id", "score"])
    return run


def search_documents(docs: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` best documents for each query, as item_id, rank, doc_id and score.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Terms are runs of letters
    and digits, A-Z in lower case; rare terms, repeated ones and short documents score
    higher. Equal scores are ranked by doc_id. Null texts have no terms, and only scores
    above 0 count, so a query may get fewer rows or none. Repeated rows of ``docs`` are
    ranked one by one. Each block of queries costs one pass over the texts.
    """
    context, result = docs.sparkSession.sparkContext, None
    for block in query_blocks(queries):
        held = docs.select("doc_id", "text").mapInArrow(
            _postings(context.broadcast(block)), "doc_id long, n_terms long, terms array<int>, times array<long>")
        held = store(held, "search_postings")
        documents, total = held.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.zeros(len(block.terms), np.int64)
        for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
        found = held.where("size(terms) > 0").mapInArrow(
            _search(context.broadcast((block, weights, documents, total)), limit), "item_id long, doc_id long, score long")
        result = found if result is None else result.unionByName(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("item_id", "rank", "doc_id", "score"))
