"""Packing of tokenised documents into fixed-length training sequences.

Best-fit is planned over the histogram of piece lengths, which has at most
``capacity`` entries however many documents there are. The plan reserves slots
for ranks within each length; every piece then takes its slot by a join.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.arrays import LOWER, RollingHash, chunks, words
from strata.llm.stages import store

# Distinct words whose ids a worker keeps between texts.
CACHED_WORDS = 200_000

# Parts into which ranks within one length are split, so that no length is ranked by one task.
RANK_PARTS = 256

# Byte-level models spell bytes as characters: printable Latin-1 as itself, the others from code point 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SPELLING = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(256 + n) for n, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordEncoder:
    """Token ids of texts for tokenizers that treat white-space separated words alone.

    Words repeat far more often than they are new, so each distinct word is
    encoded once and texts are put together from the ids of their words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        if self.text("in on.") != self.text("in") + self.text("on."):
            raise ValueError(f"{path}: white space changes the ids of the words beside it")
        self.known: dict[int, bytes] = {}
        self.ends: dict[str, list[int]] = {}

    def text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, word: str) -> list[int]:
        """Ids of one word; words of letters alone skip the tokenizer's text analysis."""
        core = word.rstrip(".,")
        plain = core.isascii()
        letters = core.lower() if plain else "".join(map(str.lower, unicodedata.normalize("NFC", core)))
        if not letters.isalpha():
            return self.text(word)
        tail = word[len(core):]
        if tail not in self.ends:
            self.ends[tail] = self.text(tail)
        spelled = letters if plain else "".join(map(SPELLING.__getitem__, letters.encode()))
        return [token.id for token in self.model.tokenize(spelled)] + self.ends[tail]

    def batch(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of each text's ids."""
        low = LOWER[data]
        hashed = RollingHash(low)
        found = words(low, bounds, hashed)
        # A full stop or comma after a letter is a token of its own, and so a word of its own here.
        marks = found.ends[found.ends - found.starts > 1] - 1
        marks = marks[((low[marks] == 44) | (low[marks] == 46)) & (low[marks - 1] >= 97) & (low[marks - 1] <= 122)]
        starts, ends = np.sort(np.append(found.starts, marks)), np.sort(np.append(found.ends, marks))
        names, first, which = np.unique(hashed.ranges(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        raw, known = data.tobytes(), self.known
        pieces = [known.get(name) for name in names.tolist()]
        new = np.array([k for k, ids in enumerate(pieces) if ids is None], np.int64)
        for k, name, start, end in zip(*(a.tolist() for a in (new, names[new], starts[first[new]], ends[first[new]]))):
            pieces[k] = known[name] = array("I", self.encode(raw[start:end].decode())).tobytes()
        sizes = np.array([len(ids) for ids in pieces], np.int64) // 4
        flat = np.frombuffer(b"".join(pieces), np.uint32)
        begins = np.cumsum(sizes) - sizes
        counts = sizes[which]
        stops = np.cumsum(counts)
        total = int(stops[-1]) if len(stops) else 0
        where = np.arange(total) + np.repeat(begins[which] - stops + counts, counts)
        return flat[where], np.append(0, stops)[np.searchsorted(starts, bounds)]


def _pieces(tokenizer: str, capacity: int, closing: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)  # not kept for later tasks, which may need the memory
        for rows, data, bounds in chunks(batches):
            ids, offsets = encoder.batch(data, bounds)
            out: list[tuple[int, int, int, int, int]] = []
            for doc, left, right in zip(rows.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                own = np.append(ids[left:right], np.uint32(closing)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    out.append((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*out))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a length histogram.

    Sequences with the same free space are filled together. Returns slots
    (length, first_rank, count, first_sequence, offset): the pieces of that length
    with ranks from ``first_rank`` go to consecutive sequences at ``offset``.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space -> (first sequence, count)
    spaces: list[int] = []
    slots, opened = [], 0

    def leave(space: int, first: int, count: int) -> None:
        if not free[space]:
            insort(spaces, space)
        free[space].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = free[space].pop()
                if not free[space]:
                    spaces.pop(at)
                used = min(count, left)
                if used < count:
                    leave(space, first + used, count - used)
                slots.append((length, rank, used, first, capacity - space))
                if space > length:
                    leave(space - length, first, used)
            else:
                # New sequences take as many pieces of this length as fit.
                each = capacity // length
                used = max(left // each, 1)
                deep = min(each, left)
                for layer in range(deep):
                    slots.append((length, rank + layer * used, used, opened, layer * length))
                if capacity > deep * length:
                    leave(capacity - deep * length, opened, used)
                opened, used = opened + used, used * deep
            rank, left = rank + used, left - used
    return slots


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, closing: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best-fit finds.

    A document is its token ids and then ``closing``; a null or empty text is the
    closing id alone. Only documents longer than ``capacity`` are cut, into full
    pieces and a rest. Returns per piece doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. ``tokenizer`` is a tokenizer file that every executor
    can read. Other columns are ignored.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int")
    pieces = store(docs.select("doc_id", "text")
                   .mapInArrow(_pieces(tokenizer, capacity, closing),
                               "doc_id long, piece int, start long, length long, ids_crc32 long")
                   .withColumn("part", part), "packing_pieces")
    # At most capacity * RANK_PARTS rows, whatever the input.
    loads = pieces.groupBy("length", "part").agg(F.count("*").alias("load"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = loads.select("length", "part", F.coalesce(F.sum("load").over(before), F.lit(0)).alias("base"))
    counts = {row["length"]: row["n"] for row in loads.groupBy("length").agg(F.sum("load").alias("n")).collect()}
    plan: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for length, first_rank, _, first_sequence, offset in plan_best_fit(counts, capacity):
        plan[length].append((first_rank, first_sequence, offset))
    slots = docs.sparkSession.createDataFrame(
        [(length, sorted(own)) for length, own in plan.items()],
        "length long, slots array<struct<first_rank: long, first_sequence: long, offset: long>>")
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1 + F.col("base")
    slot = F.element_at(F.filter("slots", lambda s: s["first_rank"] <= F.col("rank")), -1)
    return (pieces.join(F.broadcast(bases), ["length", "part"]).withColumn("rank", rank)
            .join(F.broadcast(slots), "length").withColumn("slot", slot)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("slot.first_sequence") + F.col("rank") - F.col("slot.first_rank")).alias("sequence_id"),
                    F.col("slot.offset").alias("offset")))
