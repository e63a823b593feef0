"""Phrases whose words occur together more often than apart, mined per language.

Phrases are counted length by length: a phrase is only looked at if both parts that
are one word shorter are frequent. Most of these are still rare, so their hashes are
counted first, at four bytes for each, and the text of a rare phrase never leaves a task.
Within a task a trie over word numbers counts the others, with hash containers as leaves.
A full trie hands out whole subtrees as sorted runs, and the runs of a subtree meet in
one partition, where they are merged.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import LOWER, chunks, mix, shingles, words
from strata.llm.stages import join_popular, store

# Marks and line ends that no phrase crosses.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True
BETWEEN = BREAKS.copy()
BETWEEN[[9, 32]] = True

# Bits of the table that tells frequent phrases from others; a few rare ones pass too.
FILTER_BITS = 1 << 27

# Phrase hashes that a task collects before it sends them, and that a group of them holds on average.
HASHES = 1 << 22
GROUP = 1 << 21

# A word number has this many bits, so that three fit the key of a container.
NUMBER_BITS = 21
NUMBER = (1 << NUMBER_BITS) - 1

# Phrases in a container before it bursts, and in a trie before it hands out subtrees.
CONTAINER = 1 << 14
TRIE = 3 << 18

# Numbered words after which a trie starts afresh.
WORDS = 1 << 19

# A word or phrase with more than this share of all words is common. There are at most as many per length.
COMMON = 4096
SUBTREES = 1 << 15

# Rows that are ranked in one group.
RANKED_ROWS = 200_000


class Found(NamedTuple):
    """The words of a chunk: byte ranges, hashes that differ by language, and the piece each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray


def find_words(data: np.ndarray, bounds: np.ndarray, langs: list[str]) -> Found:
    """Words of the texts of a chunk, which is in lower case."""
    found = words(data, bounds, between=BETWEEN)
    codes = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    counts = np.diff(found.bounds)
    salts = np.repeat(np.array([codes[lang] for lang in langs], np.uint64), counts)
    pieces = np.append(0, np.cumsum(BREAKS[data]))[found.starts] + np.repeat(np.arange(len(langs)), counts)
    return Found(found.starts, found.ends, mix(found.hashes + salts), pieces)


def phrase_spots(found: Found, length: int, frequent: np.ndarray | None, part: int) -> np.ndarray:
    """Numbers of the words at which a phrase of ``length`` words begins whose parts of ``part`` words may be frequent."""
    count = max(len(found.hashes) - length + 1, 0)
    good = found.pieces[:count] == found.pieces[length - 1:]
    if frequent is not None and count:
        spots = (shingles(found.hashes, part) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        known = (frequent[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1 == 1
        for first in range(length - part + 1):
            good &= known[first:first + count]
    return np.flatnonzero(good)


class PhraseTrie:
    """Phrases of one length and their counts, as a trie over word numbers.

    A path of one word leads to a hash container that maps the words after it to
    a count; single words are counted by number. A container that grows too large bursts into one per second word.
    """

    def __init__(self, length: int, common: np.ndarray):
        self.length, self.common = length, common
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[int, int] = {}
        self.words: list[bytes] = []
        self.langs: list[str] = []
        self.singles = np.zeros(0, np.int64)
        self.containers: defaultdict[int, dict[int, int]] = defaultdict(dict)
        self.burst: set[int] = set()
        self.size = 0

    def number(self, found: Found, data: np.ndarray, owners: np.ndarray, langs: list[str]) -> np.ndarray:
        """The number of each word; new words get the next ones."""
        distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        numbers = np.fromiter(map(self.numbers.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        numbers[new] = len(self.numbers) + np.arange(len(new))
        self.numbers.update(zip(distinct[new].tolist(), numbers[new].tolist()))
        spots, text = first[new], data.tobytes()
        self.words += [text[start:end] for start, end in zip(found.starts[spots].tolist(), found.ends[spots].tolist())]
        self.langs += [langs[owner] for owner in owners[spots].tolist()]
        return numbers[which]

    def add(self, phrases: list[np.ndarray]) -> None:
        """Count phrases, given as one array of word numbers per place."""
        first = phrases[0]
        if self.length == 1:
            counts = np.bincount(first, minlength=len(self.numbers))
            counts[:len(self.singles)] += self.singles
            self.singles, self.size = counts, len(counts)
            return
        rest = np.zeros(len(first), np.int64)
        for place in phrases[1:]:
            rest = rest << NUMBER_BITS | place
        below = NUMBER_BITS * (self.length - 2)
        if self.burst:
            deep = np.isin(first, np.fromiter(self.burst, np.int64))
            first = np.where(deep, (first + 1) << NUMBER_BITS | rest >> below, first)
            rest = np.where(deep, rest & ((1 << below) - 1), rest)
        order = np.lexsort((rest, first))
        first, rest = first[order], rest[order]
        new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])))
        containers = self.containers
        for path, key, count in zip(first[new].tolist(), rest[new].tolist(), np.diff(np.append(new, len(first))).tolist()):
            own = containers[path]
            own[key] = own.get(key, 0) + count
        if self.length > 2:
            for path in [path for path, own in containers.items() if len(own) > CONTAINER and path <= NUMBER]:
                self._split(path)
        self.size = sum(map(len, containers.values()))

    def _split(self, path: int) -> None:
        below = NUMBER_BITS * (self.length - 2)
        self.burst.add(path)
        for key, count in self.containers.pop(path).items():
            self.containers[(path + 1) << NUMBER_BITS | key >> below][key & ((1 << below) - 1)] = count

    def take(self, keep: int) -> pa.RecordBatch:
        """Remove the largest subtrees until at most ``keep`` phrases are left, as one run sorted by phrase."""
        below = NUMBER_BITS * (self.length - 2)
        paths, runs = [], []
        for path in sorted(self.containers, key=lambda path: -len(self.containers[path])):
            if self.size <= keep:
                break
            paths.append(path)
            runs.append(self.containers.pop(path))
            self.size -= len(runs[-1])
        sizes = [len(run) for run in runs]
        counts = np.append(self.singles, np.fromiter(chain.from_iterable(run.values() for run in runs), np.int64, sum(sizes)))
        self.singles = np.zeros(0, np.int64)
        if not len(counts):
            return pa.RecordBatch.from_pylist([], RUN)
        if self.length == 1:
            places = [np.arange(len(counts))]
        else:
            path = np.repeat(np.array(paths), sizes)
            rest = np.fromiter(chain.from_iterable(runs), np.int64, len(path))
            deep = path > NUMBER
            rest |= np.where(deep, (path & NUMBER) << below, 0)
            places = [np.where(deep, (path >> NUMBER_BITS) - 1, path),
                      *[rest >> NUMBER_BITS * k & NUMBER for k in range(self.length - 2, -1, -1)]]
        first = places[0]
        known = pa.array(self.words, pa.binary()).cast(pa.string())
        hashes = np.fromiter(self.numbers, np.uint64, len(self.numbers))
        whole = np.sum([hashes[place] * np.uint64(2 * k + 1) for k, place in enumerate(places)], axis=0, dtype=np.uint64)
        subtree = mix(np.where(np.isin(hashes[first], self.common), whole, hashes[first])) & np.uint64(SUBTREES - 1)
        ranks = np.empty(len(known), np.int64)
        ranks[pc.array_sort_indices(known).to_numpy()] = np.arange(len(known))
        order = np.lexsort([*[ranks[place] for place in places[::-1]], subtree])
        phrase = pc.binary_join_element_wise(*[known.take(pa.array(place[order])) for place in places], " ")
        langs = pa.array(self.langs, pa.string()).take(pa.array(first[order]))
        return pa.RecordBatch.from_arrays([pa.array(subtree[order].astype(np.int16)), langs, phrase, pa.array(counts[order])],
                                          schema=RUN)


RUN = pa.schema([("subtree", pa.int16()), ("lang", pa.string()), ("phrase", pa.string()), ("times", pa.int64())])


def _count(length: int, shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, common = shared.value
        trie = PhraseTrie(length, common)
        for rows, data, bounds in chunks(batches):
            data, langs = LOWER[data], rows.column("lang").to_pylist()
            found = find_words(data, bounds, langs)
            owners = np.searchsorted(bounds, found.starts, side="right") - 1
            spots = phrase_spots(found, length, frequent, length)
            step = NUMBER - WORDS - length  # a very long text may hold more words than there are numbers
            for begin in range(0, len(found.starts), step):
                here = spots[np.searchsorted(spots, begin):np.searchsorted(spots, begin + step)] - begin
                if not len(here):
                    continue
                if len(trie.numbers) > WORDS:
                    yield trie.take(0)
                    trie.clear()
                numbers = np.zeros(min(step + length, len(found.starts) - begin), np.int64)
                for k in range(length):
                    numbers[here + k] = 1
                used = np.flatnonzero(numbers)
                numbers[used] = trie.number(Found(*[column[begin + used] for column in found]), data, owners[begin + used], langs)
                trie.add([numbers[here + k] for k in range(length)])
                if length > 1 and trie.size > TRIE:
                    yield trie.take(TRIE // 2)
        yield trie.take(0)
    return run


def _filter_bits(hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The filter bits of phrase hashes, 64 to a place."""
    spots = hashes.astype(np.uint64) & np.uint64(FILTER_BITS - 1)
    return {"place": (spots >> np.uint64(6)).astype(np.int32), "bits": (np.uint64(1) << (spots & np.uint64(63))).view(np.int64)}


def _filter_table(bits: DataFrame) -> np.ndarray:
    """A bit table in which all ``bits`` are set. Its size is fixed, so it can be sent to all tasks."""
    rows = bits.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def word_filter(known: DataFrame) -> np.ndarray:
    """A bit table in which every one of the words ``known`` is marked."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in chunks(batches, "phrase"):
            found = find_words(data, bounds, rows.column("lang").to_pylist())
            yield pa.RecordBatch.from_pydict(_filter_bits(shingles(found.hashes, 1)))
    return _filter_table(known.select("lang", "phrase").mapInArrow(run, "place int, bits long"))


def _group_hashes(hashes: np.ndarray, least: int, groups: int) -> pa.RecordBatch:
    """Phrase hashes as one sorted run of 32-bit values per group. Of equal ones ``least`` are enough."""
    keys = np.sort((hashes >> np.uint64(32)) % np.uint64(groups) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF))
    keys = np.append(keys[:least], keys[least:][keys[least:] != keys[:-least]])
    used, first = np.unique(keys >> np.uint64(32), return_index=True)
    runs = [run.tobytes() for run in np.split(keys.astype(np.uint32), first[1:])] if len(used) else []
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(runs, pa.binary())], ["part", "hashes"])


def phrase_filter(docs: DataFrame, length: int, least: int, frequent: np.ndarray, groups: int) -> np.ndarray:
    """A bit table in which every phrase of ``length`` words that occurs ``least`` times is marked.

    ``frequent`` is the table for phrases one word shorter. Phrases are told apart by their
    hashes, which are spread over ``groups``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for rows, data, bounds in chunks(batches):
            found = find_words(LOWER[data], bounds, rows.column("lang").to_pylist())
            waiting.append(shingles(found.hashes, length)[phrase_spots(found, length, shared.value, length - 1)])
            size += len(waiting[-1])
            if size > HASHES:
                yield _group_hashes(np.concatenate(waiting), least, groups)
                waiting, size = [], 0
        if size:
            yield _group_hashes(np.concatenate(waiting), least, groups)

    def repeated(runs: pd.DataFrame) -> pd.DataFrame:
        hashes = np.sort(np.frombuffer(b"".join(runs["hashes"]), np.uint32))
        last = hashes[least - 1:]
        return pd.DataFrame(_filter_bits(np.unique(last[last == hashes[:len(last)]])))

    return _filter_table(docs.mapInArrow(collect, "part int, hashes binary").groupBy("part")
                         .applyInPandas(repeated, "place int, bits long"))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Phrases of each length up to ``longest`` that occur ``least`` times, as stored tables (lang, phrase, a).

    Also returns the number of words per language (lang, n) and in all.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent, common = None, np.zeros(0, np.uint64)
    tables, totals, total = [], None, 0
    for length in range(1, longest + 1):
        if length > 1:
            frequent = phrase_filter(docs, length, max(least, 1), frequent, total // GROUP + 1)
        runs = docs.mapInArrow(_count(length, context.broadcast((frequent, common))),
                               "subtree short, lang string, phrase string, times long")
        merged = (runs.repartition("subtree").groupBy("subtree", "lang", "phrase").agg(F.sum("times").alias("a"))
                  .select("lang", "phrase", "a"))
        if length == 1:
            merged = store(merged, "phrase_words")
            totals = merged.groupBy("lang").agg(F.sum("a").alias("n"))
            total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
            known = merged.where(F.col("a") * COMMON > total).select("lang", "phrase").toPandas()
            if len(known):
                texts = pa.RecordBatch.from_pandas(known, preserve_index=False)
                common = np.concatenate([find_words(data, bounds, rows.column("lang").to_pylist()).hashes
                                         for rows, data, bounds in chunks([texts], "phrase")])
        merged = merged.where(F.col("a") >= least)
        tables.append(merged if length == 1 else store(merged, "phrase_counts"))
        if length == 1 < longest:
            frequent = word_filter(tables[0])
    return tables, totals, total


def _part(start: Column, count: Column) -> Column:
    return F.array_join(F.slice("words", start, count), " ")


def score_phrases(tables: list[DataFrame], total: int) -> DataFrame:
    """Score the phrases of two or more words by the cut that separates them best.

    Returns lang, phrase, a, l, r and score = 2000000 * a / (l + r), rounded down, where
    l and r count the two parts. Parts that very many phrases share are few and are
    sent to all tasks; the others are joined.
    """
    counts = tables[0]
    for table in tables[1:]:
        counts = counts.unionByName(table)
    counts = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    phrases = tables[1]
    for table in tables[2:]:
        phrases = phrases.unionByName(table)
    size = F.size("words")
    cuts = range(1, len(tables))
    parts = phrases.withColumn("words", F.split("phrase", " ")).select("lang", "phrase", "a", F.explode(F.filter(F.array(
        *[F.struct(F.lit(f"{side}{k}").alias("place"), F.when(size > k, part).alias("part"))
          for k in cuts for side, part in (("l", _part(F.lit(1), F.lit(k))), ("r", _part(F.lit(k + 1), size)))]),
        lambda part: part.part.isNotNull())).alias("cut")).select("lang", "phrase", "a", "cut.*")
    counted = (join_popular(parts, counts, ["lang", "part"], F.col("times") * COMMON > total).groupBy("lang", "phrase")
               .agg(F.first("a").alias("a"), *[F.max(F.when(F.col("place") == f"{side}{k}", F.col("times"))).alias(f"{side}{k}")
                                               for k in cuts for side in "lr"]))
    scored = [F.when(F.col(f"l{k}").isNotNull(), F.struct(
        F.expr(f"(cast(a as decimal(20, 0)) * 2000000) div (l{k} + r{k})").alias("score"), F.lit(k).alias("k"),
        F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in cuts]
    return (counted.withColumn("cut", F.array_min(F.array(*scored)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def drop_contained(phrases: DataFrame, longest: int, percent: int) -> DataFrame:
    """Remove phrases that mostly occur inside one longer phrase: in at least ``percent`` of the cases."""
    size = F.size("words")
    inner = [F.when((size > length) & (size >= start + length), _part(F.lit(start + 1), F.lit(length)))
             for length in range(2, longest) for start in range(longest - length + 1)]
    longer = (phrases.withColumn("words", F.split("phrase", " "))
              .select("lang", F.explode(F.array_compact(F.array(*inner))).alias("phrase"), F.col("a").alias("around"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    inside = F.expr(f"cast(around as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {int(percent)}")
    return (phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False)))
            .drop("around"))


def first_per_language(phrases: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` best phrases of each language with their rank.

    A language may hold most phrases. They are ranked in groups of bounded size
    first, of which only the best go on.
    """
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    groups = phrases.count() // RANKED_ROWS + 1
    while groups > 1:
        part = F.pmod(F.xxhash64("phrase", F.lit(groups)), F.lit(groups))
        phrases = (phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
                   .where(F.col("rank") <= limit).drop("rank"))
        groups = min(groups - 1, groups * limit // RANKED_ROWS + 1)
    return (phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
            .where(F.col("rank") <= limit))


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, percent: int = 80, limit: int = 2000) -> DataFrame:
    """The best phrases of two to ``longest`` words per language.

    Words are split at spaces and tabs, phrases also at marks and line ends; letters
    A-Z count as lower case. Phrases occur at least ``least`` times. One that lies in
    a longer one in ``percent`` of the cases is left out. Returns lang, rank, phrase, a,
    l, r, n and score, see ``score_phrases``; n is the number of words of the language.
    A null text has no words, a null language is ``und``; repeated rows count each
    time; an empty table gives no rows. Other columns are ignored.
    """
    tables, totals, total = frequent_phrases(docs, longest, least)
    scored = store(drop_contained(score_phrases(tables, total), longest, percent), "phrase_scores")
    return (first_per_language(scored, limit).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
