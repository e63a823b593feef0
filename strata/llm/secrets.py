"""Detection of credentials in text: fixed patterns, and a small character network.

The patterns find credentials of known form. A convolutional network then judges
every other long token with the text around it. It learns from what the patterns
found in the corpus, with the telltale context hidden half of the time, so that it
recognises a credential without its usual label.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.stages import store

# Name, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)

# A text without any of these, in small letters, has no match of the pattern.
MARKERS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",)}

# Tokens that the network judges: long, and with at least one digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")

# Characters of context before the token, of the token itself, and after it.
BEFORE, TOKEN, AFTER = 20, 40, 12
WIDTH = BEFORE + TOKEN + AFTER

# Examples that one task learns from, about; rounds after which the tasks' networks are averaged, and passes in each.
TASK_EXAMPLES = 1 << 15
ROUNDS, EPOCHS = 4, 3

# Share of known findings that the threshold must let through.
RECALL = 0.98

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and not overlapping within a kind, by start and kind."""
    low = text.lower()
    spans = [(rank, kind, match) for rank, (kind, pattern, group, least) in enumerate(PATTERNS)
             if kind not in MARKERS or any(marker in low for marker in MARKERS[kind])
             for match in pattern.finditer(text) if len(match[group]) >= least]
    return [(kind, match.start(), match.end()) for _, kind, match in sorted(spans, key=lambda s: (s[2].start(), s[0]))]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def encode(text: str, start: int, end: int) -> list[bytes]:
    """A token with its surroundings as character codes; 0 pads, 1 stands for all but printable ASCII.

    A token longer than ``TOKEN`` gives several, which overlap by half and cover all of it.
    """
    before, after = text[max(start - BEFORE, 0):start].rjust(BEFORE, "\0"), text[end:end + AFTER].ljust(AFTER, "\0")
    last = max(end - TOKEN, start)
    return [bytes(0 if c == "\0" else ord(c) - 30 if 32 <= ord(c) < 127 else 1
                  for c in before + text[at:min(at + TOKEN, end)].ljust(TOKEN, "\0") + after)
            for at in (*range(start, last, TOKEN // 2), last)]


class CharacterNetwork:
    """One convolution over character embeddings, pooled separately before, in and after the token."""

    regions = ((0, BEFORE), (BEFORE, BEFORE + TOKEN), (BEFORE + TOKEN, WIDTH))

    def __init__(self, filters: int = 24, reach: int = 5, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.reach, self.filters = reach, filters
        self.kernel = draw.normal(0, 0.1, (reach, 97, filters)).astype(np.float32)
        self.bias = np.zeros(filters, np.float32)
        self.weights = draw.normal(0, 0.1, 3 * filters).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.threshold = np.inf
        self.precision = np.nan
        self.examples = 0  # tokens that it learned from or that calibrated it

    def _pool(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        padded = np.pad(codes, ((0, 0), (0, self.reach - 1)))
        maps = self.bias + sum(self.kernel[k][padded[:, k:k + WIDTH]] for k in range(self.reach))
        peaks = np.stack([maps[:, a:b].argmax(axis=1) + a for a, b in self.regions], axis=1)
        pooled = np.take_along_axis(maps, peaks.reshape(len(codes), -1, self.filters), axis=1)
        return np.maximum(pooled.reshape(len(codes), -1), 0), peaks

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Log odds that each token is a credential."""
        return np.concatenate([self._pool(part)[0] @ self.weights + self.offset
                               for part in np.array_split(codes, len(codes) // 512 + 1)])

    def values(self) -> list[np.ndarray]:
        return [self.kernel, self.bias, self.weights, self.offset]

    def pack(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.values()])

    def unpack(self, flat: np.ndarray) -> None:
        for value, part in zip(self.values(), np.split(flat, np.cumsum([v.size for v in self.values()])[:-1])):
            value[:] = part.reshape(value.shape)

    def fit(self, codes: np.ndarray, truth: np.ndarray, share: float, epochs: int, rate: float = 0.01) -> None:
        """Minimise log loss with Adam; both classes weigh the same if ``share`` of all examples are credentials."""
        draw, step = np.random.default_rng(5), 0
        values = self.values()
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        balance = np.where(truth, 0.5 / share, 0.5 / (1 - share))
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(codes)), len(codes) // 128 + 1):
                batch = codes[rows]
                pooled, peaks = self._pool(batch)
                chance = 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30)))
                error = ((chance - truth[rows]) * balance[rows] / len(rows)).astype(np.float32)
                back = (error[:, None] * self.weights * (pooled > 0)).reshape(len(rows), 3, self.filters)
                kernel = np.zeros_like(self.kernel)
                padded = np.pad(batch, ((0, 0), (0, self.reach - 1)))
                columns = np.broadcast_to(np.arange(self.filters), peaks.shape)
                for k in range(self.reach):
                    seen = np.take_along_axis(padded, (peaks + k).reshape(len(rows), -1), axis=1).reshape(peaks.shape)
                    np.add.at(kernel[k], (seen, columns), back)
                step += 1
                gradients = [kernel, back.sum(axis=(0, 1)), error @ pooled, error.sum(keepdims=True)]
                for value, gradient, (mean, square) in zip(values, gradients, moments):
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient * gradient - square)
                    value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, truth: np.ndarray, recall: float, counts: np.ndarray | None = None) -> None:
        """Put the threshold where the wanted share of known findings still passes.

        If other tokens stay clear of that score, the border lies midway between the
        two. ``precision`` is then the share of credentials among the tokens that pass,
        with both classes weighing the same. Each row stands for ``counts`` tokens, or for one.
        """
        counts = np.ones(len(codes), np.int64) if counts is None else counts
        scores = self.scores(codes)
        order = np.argsort(scores, kind="stable")
        found, other = ((scores[rows], np.cumsum(counts[rows])) for rows in (order[truth[order]], order[~truth[order]]))
        at = lambda side, place: float(side[0][np.searchsorted(side[1], place, side="right")])
        least, clear = at(found, int((1 - recall) * found[1][-1])), at(other, int(0.999 * (other[1][-1] - 1)))
        self.threshold = (least + clear) / 2 if clear < least else least
        right, wrong = (counts[(scores >= self.threshold) & own].sum() / counts[own].sum() for own in (truth, ~truth))
        self.precision = float(right / (right + wrong))


class Example(NamedTuple):
    codes: bytes
    secret: bool


def labelled_tokens(text: str) -> Iterator[Example]:
    """Findings of the patterns, and the long tokens that they leave alone."""
    covered = base_spans(text)
    for kind, start, end in covered:
        if kind == "assign":  # the value is what a token would be
            start = next(m for m in PATTERNS[0][1].finditer(text, start) if m.start() == start).start(2)
        yield from (Example(codes, True) for codes in encode(text, start, end))
    for match in CANDIDATE.finditer(text):
        if not any(start < match.end() and match.start() < end for _, start, end in covered):
            yield from (Example(codes, False) for codes in encode(text, *match.span()))
    if covered:  # the long ordinary words around a finding are no credentials either
        for match in re.finditer(r"(?<!\w)[^\W\d_]{12,}(?!\w)", text):
            if not any(start < match.end() and match.start() < end for _, start, end in covered):
                yield from (Example(codes, False) for codes in encode(text, *match.span()))


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {e for text in batch.column("text").to_pylist() for e in labelled_tokens(text or "")}
        yield pa.RecordBatch.from_arrays([pa.array([e.codes for e in found], pa.binary()),
                                          pa.array([e.secret for e in found], pa.bool_())], ["codes", "secret"])


def _task_examples(batches: Iterable[pa.RecordBatch], held_out: bool) -> tuple[np.ndarray, np.ndarray]:
    """The task's examples that are held out, or the others: codes, and which are credentials.

    Half of the tokens get the surroundings of other tokens, so that these alone decide nothing.
    """
    table = pa.Table.from_batches(batches, pa.schema([("codes", pa.binary()), ("secret", pa.bool_()), ("held_out", pa.bool_())]))
    codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(-1, WIDTH).copy()
    truth, wanted = (np.array(table[name].to_pylist(), bool) for name in ("secret", "held_out"))
    draw = np.random.default_rng(3)
    hidden = np.flatnonzero(draw.random(len(codes)) < 0.5)
    if not truth.all():
        donors = codes[draw.choice(np.flatnonzero(~truth), len(hidden))]
        codes[hidden, :BEFORE], codes[hidden, BEFORE + TOKEN:] = donors[:, :BEFORE], donors[:, BEFORE + TOKEN:]
    return codes[wanted == held_out], truth[wanted == held_out]


def _learn(shared, share: float):
    """Train a copy of the network on the task's examples and return its weights."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, truth = _task_examples(batches, False)
        if len(codes):
            network = CharacterNetwork()
            network.unpack(shared.value)
            network.fit(codes, truth, share, EPOCHS)
            yield pa.RecordBatch.from_arrays([pa.array([len(codes)], pa.int64()), pa.array([network.pack()], pa.list_(pa.float32()))],
                                             ["seen", "weights"])
    return run


def _rate(shared):
    """Score the task's held-out examples."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, truth = _task_examples(batches, True)
        if len(codes):
            network = CharacterNetwork()
            network.unpack(shared.value)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(truth),
                                              pa.array(network.scores(codes).astype(float))], ["codes", "secret", "score"])
    return run


def train_network(docs: DataFrame) -> CharacterNetwork | None:
    """Fit a network on all distinct tokens of the corpus but three of ten, which calibrate it.

    Every task trains its own copy; the copies are averaged after each round. Without at
    least 20 examples of each class there is nothing to learn from, and the result is None.
    """
    found = store(docs.select("text").mapInArrow(_examples, "codes binary, secret boolean").distinct(), "secret_examples")
    sizes = {row["secret"]: row["count"] for row in found.groupBy("secret").count().collect()}
    if min(sizes.get(True, 0), sizes.get(False, 0)) < 20:
        return None
    total, place = sum(sizes.values()), F.xxhash64("codes")
    dealt = (found.withColumn("held_out", F.pmod(F.xxhash64("codes", F.lit(3)), F.lit(10)) < 3)
             .repartition(-(-total // TASK_EXAMPLES), "codes").sortWithinPartitions(place, "codes", "secret"))
    context, network = docs.sparkSession.sparkContext, CharacterNetwork()
    for _ in range(ROUNDS):
        copies = dealt.mapInArrow(_learn(context.broadcast(network.pack()), sizes[True] / total), "seen long, weights array<float>")
        mean = (copies.select("seen", F.posexplode("weights").alias("place", "weight")).groupBy("place")
                .agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight"), F.sum("seen").alias("seen"))
                .orderBy("place").collect())
        if not mean:
            return None
        network.unpack(np.array([row["weight"] for row in mean], np.float32))
    # One token stands for all whose scores differ by less than a hundredth.
    rated = (dealt.mapInArrow(_rate(context.broadcast(network.pack())), "codes binary, secret boolean, score double")
             .groupBy("secret", F.floor(F.greatest(F.least("score", F.lit(100.0)), F.lit(-100.0)) * 100).alias("level"))
             .agg(F.min(F.struct("score", "codes"))["codes"].alias("codes"), F.count("*").alias("count")).collect())
    truth = np.array([row["secret"] for row in rated], bool)
    if not truth.any() or truth.all():
        return None
    counts = np.array([row["count"] for row in rated])
    network.calibrate(np.array([np.frombuffer(row["codes"], np.uint8) for row in rated]), truth, RECALL, counts)
    network.examples = mean[0]["seen"] + int(counts.sum())
    return network


def all_spans(texts: list[str], network: CharacterNetwork | None) -> list[tuple[list[Span], list[Span]]]:
    """Base spans of each text, and the same with those that the network adds."""
    base = [base_spans(text) for text in texts]
    if network is None:
        return [(own, own) for own in base]
    tokens = [(k, *match.span()) for k, text in enumerate(texts) for match in CANDIDATE.finditer(text)
              if not any(start < match.end() and match.start() < end for _, start, end in base[k])]
    full = [list(own) for own in base]
    if tokens:
        parts = [encode(texts[k], start, end) for k, start, end in tokens]
        codes = np.frombuffer(b"".join(code for own in parts for code in own), np.uint8).reshape(-1, WIDTH)
        first = np.cumsum([0, *map(len, parts[:-1])])
        for (k, start, end), score in zip(tokens, np.maximum.reduceat(network.scores(codes), first)):
            if score >= network.threshold:
                full[k].append(("model", start, end))
    return [(own, sorted(more, key=lambda s: s[1])) for own, more in zip(base, full)]


def _scan(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = all_spans([text or "" for text in batch.column("text").to_pylist()], shared.value)
            kinds = [[sum(kind == wanted for kind, _, _ in base) for base, _ in spans] for wanted, *_ in PATTERNS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(own, pa.int64()) for own in kinds),
                 pa.array([hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in spans], pa.string()),
                 pa.array([joined(full) for _, full in spans], pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return run


def scan_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """Credential spans of every whole text, as ``kind:start:end`` in code points.

    Returns doc_id, the number of spans of each pattern, a digest of the pattern
    spans, and all spans including the network's. Null texts are empty.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan(docs.sparkSession.sparkContext.broadcast(network)),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str, spans: list[Span], mask: str = "[REDACTED]") -> str:
    """Replace every span; overlapping spans are replaced once."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _redact(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = all_spans([text or "" for text in texts], shared.value)
            clean = [redact(text, full) if full else text for text, (_, full) in zip(texts, spans)]
            new = {"text": clean, "n_chars": [None if text is None else len(text) for text in clean]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[field.name], field.type) if field.name in new else batch.column(field.name)
                 for field in batch.schema], schema=batch.schema)
    return run


def redact_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """All documents with their columns; credentials in the text are masked and ``n_chars`` follows."""
    return docs.mapInArrow(_redact(docs.sparkSession.sparkContext.broadcast(network)), docs.schema)
