"""Removal of long byte strings that already occur earlier in the corpus.

Prefix doubling ranks text positions by ever longer strings: the ranks of two
neighbouring strings, taken as a pair, rank the string of both. Ranking every
byte of a corpus through shuffles would move many times the corpus, so two facts
keep the work small and the result exact:

* Among the short strings inside a window of ``length`` bytes, the one with the
  smallest hash depends on the window's content alone. Spark sorts only these
  anchors; windows whose anchor occurs once are unique and drop out.
* Neighbouring windows with one anchor form a run. Runs with equal bytes are
  settled together; only the first of each kind goes on to the doubling steps,
  which rank its positions against those of the other runs with that anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import RollingHash, chunks
from strata.llm.stages import flag_members, store

# Bytes of an anchor string.
ANCHOR = 32

# Bytes of run contents ranked at once in a task.
RANK_BYTES = 4 << 20

# Runs per anchor above which single windows are dealt out instead of whole runs.
CROWD = 20_000


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach, low = 1, hashes
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:])
    return low


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows of ``length`` bytes that share one anchor.

    Returns the document index, first and last window start, anchor hash and
    content hash of each run; windows never cross documents.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    rolling = RollingHash(data)
    anchors = rolling.windows(ANCHOR)
    low = _smallest(anchors, length - ANCHOR + 1)
    count = len(low)
    inside = np.ones(count + 1, bool)
    for edge in bounds[1:]:
        inside[max(edge - length + 1, 0):edge] = False
    inside = inside[:count]
    # A new run starts where the anchor changes, a document begins, or the window has left its anchor behind.
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | (low[1:] != low[:-1]) | (anchors[:count - 1] == low[:-1])
    starts = np.flatnonzero(starts)
    stops = np.flatnonzero(inside & ~np.append(inside[1:], False))
    ends = np.append(starts[1:] - 1, count - 1)
    ends = np.minimum(ends, stops[np.searchsorted(stops, starts)]) if len(starts) else ends[:0]
    return (np.searchsorted(bounds, starts, side="right") - 1, starts, ends, low[starts],
            rolling.ranges(starts, ends + length))


def _anchor_runs(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in chunks(batches):
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
            doc, start, end, anchor, content = window_runs(data, bounds, length)
            # Of equal runs in this chunk only the first has to be compared with other chunks.
            order = np.lexsort((start, ids[doc], content, anchor))
            settled = np.zeros(len(order), bool)
            settled[order[1:]] = ((anchor[order[1:]] == anchor[order[:-1]])
                                  & (content[order[1:]] == content[order[:-1]]))
            # Neighbouring settled runs become one row; the hash under it only spreads the rows.
            joined = np.zeros(len(order), bool)
            joined[1:] = settled[1:] & settled[:-1] & (start[1:] == end[:-1] + 1) & (doc[1:] == doc[:-1])
            first = np.flatnonzero(~joined)
            last = np.append(first[1:], len(order))[:len(first)] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[doc[first]], pa.int64()), pa.array((start - bounds[doc])[first], pa.int64()),
                 pa.array(end[last] - start[first], pa.int64()),
                 pa.array(np.where(settled, content + start.astype(np.uint64), anchor)[first].view(np.int64)),
                 pa.array(np.where(settled, 0, content)[first].view(np.int64)), pa.array(settled[first])],
                ["doc_id", "start", "extent", "anchor", "content", "settled"])
    return run


def _contents(length: int):
    """Cut the bytes of each open run out of its document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in chunks(batches):
            runs = rows.column("runs")
            owner = np.repeat(np.arange(rows.num_rows), np.diff(runs.offsets.to_numpy()))
            flat = runs.flatten()
            start, extent = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "extent"))
            left = bounds[owner] + start
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [flat.field("anchor"), flat.field("crowded"), rows.column("doc_id").take(pa.array(owner)),
                 flat.field("start"), pa.array([raw[a:b] for a, b in zip(left, left + extent + length)], pa.binary())],
                ["anchor", "crowded", "doc_id", "start", "bytes"])
    return run


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Positions whose ``length`` bytes also start at an earlier position.

    ``data`` holds several strings, each ending before the next of ``ends``;
    compared bytes never run past an end. Positions are ranked by one byte, then by
    pairs of ranks at doubled distance; unique ones drop out on the way.
    """
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
    starts = np.flatnonzero(room >= length)
    ranks = data.astype(np.int64)
    reach = 1
    while reach < length and len(starts):
        step = min(reach, length - reach)
        # The right half must be ranked too, so every position with room for the new reach takes part.
        places = np.flatnonzero((room >= reach + step) & (ranks >= 0))
        places = places[ranks[places + step] >= 0]
        pairs = ranks[places] * (len(data) + 256) + ranks[places + step]
        order = np.argsort(pairs, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = pairs[order[1:]] != pairs[order[:-1]]
        unique = new & np.append(new[1:], True)
        ranks = np.full(len(data), -1, np.int64)
        ranks[places[order]] = np.where(unique, -1, np.cumsum(new) - 1)
        reach += step
        starts = starts[ranks[starts] >= 0]
    order = np.argsort(ranks[starts], kind="stable")
    again = np.flatnonzero(ranks[starts[order[1:]]] == ranks[starts[order[:-1]]]) + 1
    return np.sort(starts[order[again]])


def _rank_runs(length: int):
    """Compare the runs of each anchor; rows arrive sorted by anchor and position."""
    def settle(table: pa.Table) -> pa.RecordBatch:
        contents = table.column("bytes").combine_chunks()
        sizes = np.diff(np.frombuffer(contents.buffers()[1], np.int32)[contents.offset:][:len(contents) + 1])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(contents.to_pylist()), np.uint8)
        found = repeated_starts(data, ends, length)
        owner = np.searchsorted(ends, found, side="right")
        place = table.column("start").to_numpy()[owner] + found - (ends - sizes)[owner]
        first = np.ones(len(found), bool)
        first[1:] = (found[1:] != found[:-1] + 1) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(first)
        last = np.append(first[1:], len(found))[:len(first)] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(table.column("doc_id").to_numpy()[owner[first]], pa.int64()), pa.array(place[first], pa.int64()),
             pa.array(place[last] - place[first], pa.int64())], ["doc_id", "start", "extent"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            size += batch.column("bytes").nbytes
            held.append(batch)
            if size < RANK_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if whole:
                yield settle(table.slice(0, whole))
            held = table.slice(whole).to_batches()
            size = sum(b.column("bytes").slice(0).nbytes for b in held)
        if held:
            yield settle(pa.Table.from_batches(held))
    return run


def _named_windows(length: int):
    """Name every window of a run by the hashes of its two halves."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = length // 2
        for rows, data, bounds in chunks(batches, "bytes"):
            names = RollingHash(data)
            counts = np.diff(bounds) - length + 1
            owner = np.repeat(np.arange(rows.num_rows), counts)
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at = bounds[owner] + inner
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.ranges(at, at + half).view(np.int64)),
                 pa.array(names.ranges(at + half, at + length).view(np.int64)),
                 rows.column("doc_id").take(pa.array(owner)),
                 pa.array(rows.column("start").to_numpy()[owner] + inner, pa.int64())],
                ["left", "right", "doc_id", "start"])
    return run


def _remove(length: int):
    """Drop the listed windows' bytes from each text and digest what is left."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in chunks(batches):
            removed, spans, digests = [], [], []
            raw = data.tobytes()
            for left, right, runs in zip(bounds[:-1], bounds[1:], rows.column("runs").to_pylist()):
                kept, at, n, count = hashlib.sha256(), 0, 0, 0
                for run in sorted(runs or [], key=lambda r: r["start"]):
                    start, stop = run["start"], run["start"] + run["extent"] + length
                    if start > at or not count:
                        kept.update(raw[left + at:left + start])
                        count, n = count + 1, n + stop - start
                    else:
                        n += max(stop - at, 0)
                    at = max(at, stop)
                kept.update(raw[left + at:right])
                removed.append(n)
                spans.append(count)
                digests.append(kept.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return run


def _with_runs(docs: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """Documents that have runs, with the list of them; a document's list is no longer than its text."""
    lists = runs.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    return flag_members(docs, runs, "doc_id", "listed").where("listed").drop("listed").join(lists, "doc_id", "left")


def _one_per_id(docs: DataFrame) -> DataFrame:
    """One row per doc_id; of several, the smallest text stays."""
    repeated = store(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeat_ids")
    if repeated.isEmpty():
        return docs
    flagged = flag_members(docs, repeated, "doc_id", "again")
    return (flagged.where("not again").drop("again")
            .unionByName(flagged.where("again").groupBy("doc_id").agg(F.min("text").alias("text"))))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts earlier.

    Earlier means a smaller doc_id, or the same document and an earlier start.
    Strings are judged on the input, so overlapping repeats all count. Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 of
    the remaining bytes. Null texts are empty; other columns are ignored. Rows of one
    doc_id count as one document, the one with the smallest text.
    """
    docs = _one_per_id(docs.select("doc_id", "text"))
    anchor = Window.partitionBy("anchor")
    ordered = anchor.orderBy("content", "doc_id", "start")
    runs = (docs.mapInArrow(_anchor_runs(length), "doc_id long, start long, extent long, anchor long, "
                                                  "content long, settled boolean")
            .withColumn("settled", F.col("settled") | F.coalesce(F.lag("content").over(ordered) == F.col("content"),
                                                                 F.lit(False)))
            .withColumn("crowded", F.count("*").over(anchor) > CROWD)
            .withColumn("varied", F.min("content").over(anchor) != F.max("content").over(anchor))
            .where("settled or varied").drop("content", "varied"))
    runs = store(runs, "repeat_runs")
    varied = runs.where("not settled")
    contents = (_with_runs(docs, varied, "start", "extent", "anchor", "crowded").where("runs is not null")
                .mapInArrow(_contents(length), "anchor long, crowded boolean, doc_id long, start long, bytes binary"))
    contents = store(contents, "repeat_contents")
    ranked = (contents.where("not crowded").drop("crowded").repartition("anchor")
              .sortWithinPartitions("anchor", "doc_id", "start")
              .mapInArrow(_rank_runs(length), "doc_id long, start long, extent long"))
    windows = (contents.where("crowded")
               .mapInArrow(_named_windows(length), "left long, right long, doc_id long, start long"))
    firsts = windows.groupBy("left", "right").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    crowded = (windows.join(firsts, ["left", "right"]).where(F.struct("doc_id", "start") != F.col("first"))
               .select("doc_id", "start", F.lit(0).cast("long").alias("extent")))
    found = store(runs.where("settled").select("doc_id", "start", "extent").unionByName(ranked).unionByName(crowded),
                  "repeat_found")
    flagged = flag_members(docs, found, "doc_id", "listed")
    lists = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "extent")).alias("runs"))
    listed = flagged.where("listed").select("doc_id", "text").join(lists, "doc_id", "left")
    clean = flagged.where("not listed").select("doc_id", "text", F.lit(None).cast(listed.schema["runs"].dataType)
                                               .alias("runs"))
    return listed.unionByName(clean).mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
