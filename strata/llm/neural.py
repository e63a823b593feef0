"""A small gated recurrent language model in numpy.

Words are ordered by frequency and cut into classes, small ones for frequent words, and
the rarer ones of many classes into groups; the output is the probability of the group times that of the class
within its group and that of the word within its class. All rarer words share one last class.
Texts run side by side in lanes, window after window,
and each lane carries its state from window to window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

UNITS = 24

# Places for words in every class.
CLASS_WORDS = 256

# Words of one window when scoring, its steps when training, and lanes of text at most.
SCORE_WORDS, TRAIN_STEPS = 1 << 15, 16
SCORE_LANES, TRAIN_LANES = 256, 1024

# Windows that training cuts a run of texts into at least, if it has enough lanes; the weights change after each.
WINDOWS = 64

# From this number on classes stand in groups; one table of fewer classes is worked out as fast. The most
# frequent classes stay alone.
FEW_CLASSES, LONE_CLASSES, GROUP_CLASSES = 32, 8, 12

# Probabilities that are worked out at once, few enough for a processor's cache.
RUN_CELLS = 1 << 15

# Weights of the output and their biases: of words in classes, classes in groups, and groups.
OUTPUTS = {"members": "member_bias", "classes": "class_bias", "groups": "group_bias"}

# What the sums of squared gradients begin with: so little that seldom words learn too.
FIRST_SQUARES = 1e-8


class Lanes(NamedTuple):
    """Word ids in lanes (-1 pads), which of them begin a text, and where each text lies."""

    ids: np.ndarray
    begins: np.ndarray
    lane: np.ndarray
    start: np.ndarray


def arrange(ids: np.ndarray, bounds: np.ndarray, most: int) -> Lanes:
    """Spread texts over lanes of about equal length; every text stays whole."""
    sizes = np.diff(bounds)
    count = int(np.clip(sizes.sum() // max(sizes.max(initial=1), 1), 1, most))
    filled = np.zeros(count, np.int64)
    lane, start = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for text in np.argsort(-sizes, kind="stable"):
        own = lane[text] = filled.argmin()
        start[text] = filled[own]
        filled[own] += sizes[text]
    table = np.full((filled.max(initial=0), count), -1, np.int64)
    place = np.arange(len(ids)) - np.repeat(bounds[:-1] - start, sizes)
    table[place, np.repeat(lane, sizes)] = ids
    begins = np.zeros(table.shape, bool)
    begins[start[sizes > 0], lane[sizes > 0]] = True
    return Lanes(table, begins, lane, start)


def stream(ids: np.ndarray, bounds: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts, laid end to end, into lanes of equal length: their ids (-1 pads) and which of them begin a text.

    A text that is cut goes on in the next lane without what came before, which only training can bear.
    """
    count = int(np.clip(len(ids) // (TRAIN_STEPS * WINDOWS), 1, most))
    length = -(-len(ids) // count)
    table, begins = np.full(count * length, -1, np.int64), np.zeros(count * length, bool)
    table[:len(ids)] = ids
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    return (np.ascontiguousarray(part.reshape(count, length).T) for part in (table, begins))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _with_one(states: np.ndarray) -> np.ndarray:
    """States with a last column of ones, which meets the biases."""
    out = np.ones((len(states), UNITS + 1), np.float32)
    out[:, :UNITS] = states
    return out


def _logits(given: np.ndarray, table: np.ndarray, small: bool) -> np.ndarray:
    """Unscaled log probabilities for each row of ``given``; unless they are ``small``, the largest of a row becomes 0."""
    out = given @ table
    if not small:
        out -= out.max(axis=1, keepdims=True)
    return out


def class_places(frequencies: np.ndarray, others: float) -> np.ndarray:
    """Where each word, most frequent first, stands in a table with ``CLASS_WORDS`` places for every class.

    A word costs as many steps as there are classes and words in its own class. Both together
    are fewest on average if classes grow with the inverse square root of the frequency.
    """
    sizes = np.sqrt((frequencies.sum() + others) / np.maximum(frequencies, 1))
    sizes = np.minimum(-(-sizes // 16) * 16, CLASS_WORDS).astype(int)
    places, first, kind = np.empty(len(frequencies), np.int64), 0, 0
    while first < len(places):
        own = places[first:first + sizes[first]]
        own[:] = kind * CLASS_WORDS + np.arange(len(own))
        first, kind = first + len(own), kind + 1
    return places


def class_groups(classes: int) -> np.ndarray:
    """Where each group of classes begins; the class after the last one, of all rarer words, stands alone.

    So do the most frequent classes: in groups, they were predicted less well.
    """
    if classes < FEW_CLASSES:
        return np.zeros(1, np.int64)
    return np.array([*range(LONE_CLASSES), *range(LONE_CLASSES, classes, GROUP_CLASSES), classes])


def _descend(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray | slice, gradient: np.ndarray, rate: float) -> None:
    """One step of Adagrad on some rows or all, of which a few at a time fit a processor's cache."""
    most = max((1 << 14) * len(gradient) // max(gradient.size, 1), 1)
    for first in range(0, len(gradient), most):
        part = slice(first, first + most)
        own, given = part if isinstance(rows, slice) else rows[part], gradient[part]
        step = given * given
        step += squares[own]
        squares[own] = step
        np.sqrt(step, out=step)
        np.divide(given, step, out=step)
        step *= rate
        weights[own] -= step


class RecurrentModel:
    """Weights of the model; ``frequencies`` are the counts of its words by place, 0 where none stands, and of all others."""

    def __init__(self, frequencies: np.ndarray, others: float, seed: int = 17):
        draw = np.random.default_rng(seed)
        self.words = len(frequencies)
        self.classes = -(-self.words // CLASS_WORDS)
        padded = np.zeros(self.classes * CLASS_WORDS)
        padded[:self.words] = frequencies
        table = padded.reshape(self.classes, CLASS_WORDS)
        self.sizes = [int(last) for last in ((table > 0) * np.arange(1, CLASS_WORDS + 1)).max(axis=1, initial=0)]
        mass = np.append(table.sum(axis=1), max(others, 1.0))
        self.groups = class_groups(self.classes)
        self.group_of = np.repeat(np.arange(len(self.groups)), np.diff(np.append(self.groups, len(mass))))
        group_mass = np.add.reduceat(mass, self.groups)
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        # The untrained model starts from the plain word frequencies.
        self.weights = {
            "inputs": small(self.words + 2, 3 * UNITS), "state": small(UNITS, 3 * UNITS),
            "groups": np.zeros((UNITS, len(self.groups)), np.float32),
            "group_bias": np.log(group_mass / mass.sum()).astype(np.float32),
            "classes": np.zeros((UNITS, self.classes + 1), np.float32),
            "class_bias": np.log(np.maximum(mass, 1) / np.maximum(group_mass[self.group_of], 1)).astype(np.float32),
            "members": np.zeros((self.classes, UNITS, CLASS_WORDS), np.float32),
            "member_bias": np.where(table > 0, np.log(np.maximum(table, 1) / np.maximum(mass[:-1, None], 1)), -30.0)
            .astype(np.float32)}

    def pack(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpack(self, flat: np.ndarray) -> None:
        at = 0
        for name, own in self.weights.items():
            self.weights[name] = flat[at:at + own.size].reshape(own.shape).astype(np.float32)
            at += own.size

    def _run(self, before: np.ndarray, begins: np.ndarray, state: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each step of a window; ``keep`` gathers what training needs, with a row for each unit."""
        recurrent, n = np.ascontiguousarray(self.weights["state"].T), UNITS
        states = np.empty((*before.shape, n), np.float32)
        state = np.ascontiguousarray(state.T)
        for t in range(len(before)):
            if begins[t].any():
                state = state.copy()
                state[:, begins[t]] = 0
            given = np.ascontiguousarray(self.weights["inputs"].take(before[t], axis=0).T)
            inner = recurrent @ state
            given[:2 * n] += inner[:2 * n]
            gates = _sigmoid(given[:2 * n])
            update, reset = gates[:n], gates[n:]
            fresh = reset * inner[2 * n:]
            fresh += given[2 * n:]
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((state, update, reset, fresh, inner[2 * n:]))
            state = state - fresh
            state *= update
            state += fresh
            states[t] = state.T
        return states

    def _inputs(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The word before each word; texts begin with a word of their own, and padding counts as rare."""
        before = np.full(ids.shape, self.words + 1, np.int64)
        before[1:] = np.where(ids[:-1] < 0, self.words, ids[:-1])
        before[begins] = self.words + 1
        return before

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log probability of each text's ids; the id ``words`` stands for any rarer word."""
        if not len(ids):
            return np.zeros(len(bounds) - 1)
        lanes = arrange(ids, bounds, SCORE_LANES)
        before = self._inputs(lanes.ids, lanes.begins)
        state = np.zeros((lanes.ids.shape[1], UNITS), np.float32)
        logs = np.zeros((len(before) + 1, before.shape[1]))
        steps = max(SCORE_WORDS // before.shape[1], 1)
        for first in range(0, len(before), steps):
            window = slice(first, first + steps)
            states = self._run(before[window], lanes.begins[window], state, None)
            state = states[-1]
            real = lanes.ids[window] >= 0
            logs[1:][window][real] = self._word_logs(states[real], lanes.ids[window][real])
        total = np.cumsum(logs, axis=0)
        return total[lanes.start + np.diff(bounds), lanes.lane] - total[lanes.start, lanes.lane]

    def _split(self, members: np.ndarray, classes: np.ndarray, groups: np.ndarray) -> list[np.ndarray]:
        """Views of one table for the words of each class, then the classes of each group, then the groups."""
        return [*(own[:, :size] for own, size in zip(members, self.sizes)), *np.split(classes, self.groups[1:], axis=1), groups]

    def _tables(self) -> tuple[list[np.ndarray], bool]:
        """The weights of every table with the biases as last row, and whether single precision can raise e to all results."""
        w = self.weights
        full = [np.concatenate([w[name], np.expand_dims(w[bias], -2)], axis=-2) for name, bias in OUTPUTS.items()]
        return self._split(*full), all(np.abs(own).sum(axis=-2).max(initial=0) < 60 for own in full)  # states lie within -1 and 1

    def _by_class(self, states: np.ndarray, ids: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list]:
        """An order that brings words of one class together, their states in it, and runs of words that share a table.

        A run is the number of its table, its place in the order, and where its words lie in the flat results.
        """
        kinds = np.where(ids == self.words, self.classes, ids // CLASS_WORDS).astype(np.int16)
        order = np.argsort(kinds, kind="stable")
        edges = np.searchsorted(kinds[order], np.arange(self.classes + 2, dtype=np.int16))
        kinds = np.repeat(np.arange(self.classes + 1), np.diff(edges))
        groups, by_group, rows = self.group_of[kinds], np.append(edges[self.groups], len(ids)), np.arange(len(ids))
        widths = np.array([table.shape[1] for table in tables])
        spots = [ids[order] % CLASS_WORDS + rows * widths[kinds],
                 kinds - self.groups[groups] + rows * widths[self.classes + groups], groups + rows * widths[-1]]
        levels = [(edges[:-2], edges[1:-1]), (by_group[:-1], by_group[1:]), (edges[:1], by_group[-1:])]
        runs, number = [], 0
        for own, (firsts, lasts) in zip(spots, levels):
            for first, last in zip(firsts.tolist(), lasts.tolist()):
                width = int(widths[number])
                most = RUN_CELLS // max(width, 8)
                for start in range(first, last if width > 1 else first, most):  # what stands alone is certain
                    run = slice(start, min(start + most, last))
                    runs.append((number, run, own[run] - start * width))
                number += 1
        return order, _with_one(states.take(order, axis=0)), runs

    def _word_logs(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        (tables, small), total, sums, logs = self._tables(), np.zeros(len(ids)), np.ones(len(ids)), np.empty(len(ids))
        order, given, runs = self._by_class(states, ids, tables)
        for table, run, spots in runs:
            out = _logits(given[run], tables[table], small)
            total[run] += out.reshape(-1)[spots]
            sums[run] *= np.exp(out, out=out) @ np.ones(out.shape[1], np.float32)
        logs[order] = total - np.log(sums)
        return logs

    def train(self, ids: np.ndarray, bounds: np.ndarray, squares: dict[str, np.ndarray], rate: float = 0.2) -> None:
        """One pass of truncated backpropagation with Adagrad; ``squares`` holds its sums between calls."""
        if not len(ids):
            return
        table, begins = stream(ids, bounds, TRAIN_LANES)
        before = self._inputs(table, begins)
        state = np.zeros((table.shape[1], UNITS), np.float32)
        for first in range(0, len(before), TRAIN_STEPS):
            window, steps = slice(first, first + TRAIN_STEPS), []
            states = self._run(before[window], begins[window], state, steps)
            state = states[-1]
            gradients = self._gradients(before[window], begins[window], table[window], states, steps)
            for name, (rows, gradient) in gradients.items():
                if name not in squares:
                    squares[name] = np.full_like(self.weights[name], FIRST_SQUARES)
                _descend(self.weights[name], squares[name], rows, gradient, rate)

    def _gradients(self, before, begins, ids, states, steps) -> dict[str, tuple]:
        w, n = self.weights, UNITS
        real, (tables, small) = np.flatnonzero(ids >= 0), self._tables()
        order, given, runs = self._by_class(states.reshape(-1, n)[real], ids.ravel()[real], tables)
        back, scale = np.zeros((len(real), n), np.float32), np.float32(1 / max(len(real), 1))
        summed = [np.zeros((*w[name].shape[:-2], n + 1, w[name].shape[-1]), np.float32) for name in OUTPUTS]
        found = self._split(*summed)
        for table, run, spots in runs:
            error = _logits(given[run], tables[table], small)
            np.exp(error, out=error)
            error *= (scale / (error @ np.ones(error.shape[1], np.float32)))[:, None]
            error.reshape(-1)[spots] -= scale
            found[table] += given[run].T @ error
            back[run] += error @ tables[table][:n].T
        out = {}
        for (name, bias), own in zip(OUTPUTS.items(), summed):
            out |= {name: (slice(None), own[..., :n, :]), bias: (slice(None), own[..., n, :])}

        upstream = np.zeros((before.size, n), np.float32)
        upstream[real[order]] = back
        upstream = upstream.reshape(states.shape)
        inputs = np.empty((3 * n, *before.shape), np.float32)
        recurrent, carried = np.zeros_like(w["state"]), np.zeros_like(steps[0][0])
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, fresh, inner = steps[t]
            total = upstream[t].T + carried
            through = np.empty((3 * n, before.shape[1]), np.float32)
            gate, again, new = through[:n], through[n:2 * n], through[2 * n:]
            kept = total * update
            np.multiply(total - kept, 1 - fresh * fresh, out=new)
            np.multiply(kept * (1 - update), state - fresh, out=gate)
            inputs[2 * n:, t] = new
            new *= reset
            np.multiply(new * inner, 1 - reset, out=again)
            inputs[:2 * n, t] = through[:2 * n]
            recurrent += state @ through.T
            kept += w["state"] @ through
            kept[:, begins[t]] = 0
            carried = kept
        rows, places = np.unique(before, return_inverse=True)
        places, by_word = places.ravel(), np.zeros((3 * n, len(rows)), inputs.dtype)
        for own, values in zip(by_word, inputs.reshape(3 * n, -1)):
            np.add.at(own, places, values)
        return out | {"state": (slice(None), recurrent), "inputs": (rows, np.ascontiguousarray(by_word.T))}
