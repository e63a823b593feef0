"""Join of documents whose word-shingle sets have a high Jaccard similarity.

Two sets that differ in at most ``t`` shingles agree in at least one of ``t + 1``
parts when shingles are dealt to parts by hash. Each part is a bit sketch in
which every shingle flips one bit, so differing bits never outnumber differing
shingles; the digest of a part's odd bits is the join key. ``t`` follows from the
set sizes, so documents are joined within bands of similar size. Documents that
share a key are then verified exactly.

A part of one or two shingles agrees by chance whenever two texts share a common
phrase, and the more documents there are, the more of them such parts tie together.
Large sets agree in many parts, so theirs are fewer and fuller, and small ones give no key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import LOWER, chunks, mix, pieces, shingles, words
from strata.llm.stages import components, flag_members, join_popular, store

# Shingles that one verification task holds per side.
BLOCK_SHINGLES = 1 << 21

# Bits of one sketch part.
PART_BITS = 1 << 20

# A set with more than this share of all documents is joined without a shuffle.
POPULAR = 4096

# With fewer parts than this, shingles are dealt again when a part stays empty.
FEW_PARTS = 16

# Shingles that a part of a large set needs for a key, and the chance of no common key that two similar sets may have.
FULL_PART = 3
MISS = 1e-12


def band_starts(percent: int) -> np.ndarray:
    """Smallest set size of each band; similar sets lie in one band or in neighbours."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def part_count(band: int, starts: np.ndarray, percent: int) -> int:
    """One more than the shingles in which similar sets may differ, if the smaller lies in ``band``."""
    small = int(starts[band + 1]) - 1
    large = small * 100 // percent
    return (100 - percent) * (small + large) // (100 + percent) + 1


@cache
def dealing(band: int, percent: int) -> tuple[int, int]:
    """Parts for sets of ``band`` and larger ones similar to them, and the fewest shingles that give a part a key.

    One part more than the differing shingles always leaves one that agrees. Fewer parts
    do where the chance that none of those with enough shingles agrees is below ``MISS``.
    """
    starts = band_starts(percent)
    most = part_count(band, starts, percent)
    shared, parts = -(-int(starts[band]) * percent // 100), np.arange(FEW_PARTS, most + 1)
    equal = (1 - 1 / parts) ** (most - 1)
    for least in range(FULL_PART, 0, -1):
        fewer = sum(comb(shared, k) * (1 - 1 / parts) ** (shared - k) / parts ** float(k) for k in range(least))
        enough = np.flatnonzero(parts * np.log1p(-equal * (1 - fewer)) <= np.log(MISS))
        if len(enough):
            return int(parts[enough[0]]), least
    return most, 1


def part_keys(hashes: np.ndarray, band: int, parts: int, least: int = 1) -> np.ndarray:
    """Digests of the sketch parts of one shingle set that hold at least ``least`` shingles.

    A part that no shingle falls into says nothing. With few parts that could be
    the only agreement, so the shingles are dealt again with another seed, which
    two sets that agree in an empty part both do.
    """
    keys = []
    for attempt in range(4):
        spots = mix(hashes + np.uint64((band << 8 | attempt) * 0x9E3779B1 + 1))
        part = ((spots >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        marks = mix((part << np.uint64(20)) + (spots & np.uint64(PART_BITS - 1)))
        order = np.argsort(part)
        filled, first = np.unique(part[order], return_index=True)
        odd = np.bitwise_xor.reduceat(marks[order], first)
        full = np.diff(first, append=len(part)) >= least
        keys.append(mix(odd + mix(filled + np.uint64(band << 40 | attempt << 32)))[full])
        if len(filled) == parts or parts >= FEW_PARTS:
            break
    return np.concatenate(keys)


def document_sets(batch_texts: tuple[np.ndarray, np.ndarray], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A-Z in lower case."""
    data, bounds = batch_texts
    found = words(LOWER[data], bounds)
    for first, last in zip(found.bounds[:-1], found.bounds[1:]):
        if last - first >= width:
            yield np.unique(shingles(found.hashes[first:last], width))
        elif last > first:
            yield shingles(found.hashes[first:last], int(last - first))
        else:
            yield np.zeros(0, np.uint64)


def set_digest(hashes: np.ndarray) -> int:
    """A 64-bit name of a shingle set; documents with equal sets share it."""
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))])).view(np.int64)[0])


def _sketch(width: int, percent: int):
    starts = band_starts(percent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task need their keys only once
        for rows, *text in chunks(batches):
            sizes, nodes, keys = [], [], []
            for hashes in document_sets(text, width):
                sizes.append(len(hashes))
                nodes.append(set_digest(hashes) if len(hashes) else None)
                if not len(hashes) or nodes[-1] in seen:
                    keys.append(None)
                    continue
                seen.add(nodes[-1])
                band = int(np.searchsorted(starts, len(hashes), side="right")) - 1
                keys.append(np.concatenate([part_keys(hashes, level, *dealing(level, percent))
                                            for level in (band - 1, band) if level >= 0]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "keys"])
    return run


def verified_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect everything the similar pairs among ``sets`` connect.

    With both sides 0 and 1 present, only pairs across sides are looked at. Bit
    sketches discard most pairs at once: their distance never exceeds the number
    of differing shingles. The rest is compared in full, unless already connected.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, sides = sizes[order], sides[order]
    width = 64 << int(np.clip(np.log2(max(sizes[-1], 64) / 64), 0, 8))
    sketches = np.zeros((len(sets), width // 64), np.uint64)
    for row, k in enumerate(order):
        spots = (mix(sets[k]) & np.uint64(width - 1)).astype(np.int64)
        odd = (np.bincount(spots, minlength=width) & 1).astype(np.uint8)
        sketches[row] = np.packbits(odd).view(np.uint64)
    across = sides.min() != sides.max()
    label, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        rest = np.flatnonzero(label[i + 1:last] != label[i]) + i + 1
        if across:
            rest = rest[sides[rest] != sides[i]]
        if not len(rest):
            continue
        apart = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        rest = rest[apart * (100 + percent) <= (100 - percent) * (sizes[rest] + sizes[i])]
        for j in rest:
            if label[j] == label[i]:
                continue
            shared = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((int(order[i]), int(order[j])))
                label[label == label[j]] = label[i]
    return links


def _verify(width: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        names = group["first"].to_numpy()
        rows = pa.RecordBatch.from_arrays([pa.array(group["text"], pa.large_string())], ["text"])
        sets = [own for _, *text in pieces(rows) for own in document_sets(text, width)]
        links = verified_links(sets, group["side"].to_numpy(), percent)
        return pd.DataFrame({"a": [names[i] for i, _ in links], "b": [names[j] for _, j in links]}, dtype="int64")
    return run


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """Deal each candidate group to verification tasks of bounded size.

    A group that fits one task goes there whole. A larger one is cut into blocks
    by size band and hash; every pair of blocks whose sizes can match is a task.
    """
    starts = band_starts(percent)
    band = F.size(F.filter(F.lit([int(s) for s in starts]), lambda start: start <= F.col("n_shingles")))
    members = members.withColumn("band", band)
    loads = members.groupBy("candidate", "band").agg(F.sum("n_shingles").alias("load"))
    group = Window.partitionBy("candidate").orderBy("band")
    loads = loads.select(
        "candidate", "band", (F.sum("load").over(Window.partitionBy("candidate")) <= BLOCK_SHINGLES).alias("whole"),
        F.ceil(F.col("load") / BLOCK_SHINGLES).cast("int").alias("here"),
        *[F.when(step("band", 1).over(group) == F.col("band") + sign,
                 step(F.ceil(F.col("load") / BLOCK_SHINGLES).cast("int"), 1).over(group)).alias(name)
          for step, sign, name in ((F.lag, -1, "below"), (F.lead, 1, "above"))])
    block = F.pmod(F.xxhash64("node", F.lit(7)), F.col("here")).cast("int")
    numbers = lambda count: F.when(F.coalesce(count, F.lit(0)) > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>"))
    task = lambda low, i, high, j, side: F.struct(
        low.cast("int").alias("low"), i.cast("int").alias("i"), high.cast("int").alias("high"), j.cast("int").alias("j"),
        side.cast("int").alias("side"))
    own, col = F.col("band"), F.col("block")
    tasks = F.when(F.col("whole"), F.array(task(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0)))).otherwise(F.concat(
        F.transform(numbers(F.col("here")), lambda j: task(own, F.least(col, j), own, F.greatest(col, j),
                                                           (col > j).cast("int"))),
        F.transform(numbers(F.col("above")), lambda j: task(own, col, own + 1, j, F.lit(0))),
        F.transform(numbers(F.col("below")), lambda j: task(own - 1, j, own, col, F.lit(1)))))
    return (members.join(loads, ["candidate", "band"]).withColumn("block", block)
            .select("doc_id", "first", "candidate", F.explode(tasks).alias("task"))
            .select("doc_id", "first", "candidate", "task.*"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of ``width``-word shingles.

    Two documents are linked when 100 * |A and B| >= ``percent`` * |A or B|.
    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links. A text with fewer than ``width`` words is one shingle; a null or blank
    text has none and is linked with nothing. Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketched = docs.mapInArrow(_sketch(width, percent), "doc_id long, n_shingles long, node long, keys array<long>")
    sketched = store(sketched, "similar_sketches")
    named = sketched.select("doc_id", "n_shingles", "node")
    # Each task gave keys to one document per set; ids are shorter to shuffle than set digests.
    keyed = sketched.where("keys is not null")
    same_key = Window.partitionBy("key").orderBy("doc_id")
    pairs = (keyed.select("doc_id", F.explode("keys").alias("key"))
             .select(F.first("doc_id").over(same_key).alias("a"), F.col("doc_id").alias("b")).where("a != b"))
    candidates = components(pairs).select(F.col("node").alias("doc_id"), F.col("component").alias("candidate"))

    # Equal sets share all keys and so their candidate group; a group of one set has nothing to verify.
    # Each set is named by its smallest document, so that the smallest name of a group is its answer.
    sets = store(named.where("node is not null").groupBy("node")
                 .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "similar_sets")
    chosen = (keyed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
              .join(candidates, "doc_id"))
    several = chosen.groupBy("candidate").count().where("count > 1").select("candidate")
    chosen = store(chosen.join(several, "candidate", "left_semi").join(sets.drop("copies"), "node"), "similar_candidates")
    wanted = flag_members(docs, chosen, "doc_id", "wanted").where("wanted").drop("wanted")
    links = (_blocks(chosen, percent).join(wanted, "doc_id").groupBy("candidate", "low", "i", "high", "j")
             .applyInPandas(_verify(width, percent), "a long, b long"))
    linked = components(links).select(F.col("node").alias("first"), F.col("component").alias("component_id"))
    classes = sets.join(linked, "first", "left").select("node", "copies", F.coalesce("component_id", "first").alias("component_id"))
    return (join_popular(named, classes, ["node"], F.col("copies") * POPULAR > named.count())
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
