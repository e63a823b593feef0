"""The recurrent language model against plain loops and numeric gradients."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.neural import CLASS_WORDS, UNITS, RecurrentModel, class_places


@pytest.fixture
def model():
    """A model of 300 words in two classes with random weights in double precision."""
    model, draw = RecurrentModel(np.arange(300, 0, -1).astype(float), 50.0), np.random.default_rng(1)
    for name, own in model.weights.items():
        model.weights[name] = own + draw.normal(0, 0.3, own.shape)
    return model


def plain_score(model, text):
    """Log probability of one text, word by word."""
    w, n, state, before, total = model.weights, UNITS, np.zeros(UNITS), model.words + 1, 0.0
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    log_softmax = lambda x: x - np.log(np.exp(x).sum())
    for word in text:
        given, inner = w["inputs"][before], state @ w["state"]
        update, reset = sigmoid(given[:n] + inner[:n]), sigmoid(given[n:2 * n] + inner[n:2 * n])
        state = update * state + (1 - update) * np.tanh(given[2 * n:] + reset * inner[2 * n:])
        kind = model.classes if word == model.words else word // CLASS_WORDS
        total += log_softmax(state @ w["classes"] + w["class_bias"])[kind]
        if word < model.words:
            total += log_softmax(state @ w["members"][kind] + w["member_bias"][kind])[word % CLASS_WORDS]
        before = word
    return total


def texts():
    draw = np.random.default_rng(2)
    found = [draw.integers(0, 301, size) for size in (1, 0, 7, 200, 3, 70, 64, 65, 0)]
    return found, np.append(0, np.cumsum([len(text) for text in found]))


def test_score_equals_a_plain_loop(model):
    found, bounds = texts()
    assert model.score(np.concatenate(found), bounds) == pytest.approx([plain_score(model, text) for text in found], rel=1e-4)


def test_gradients_equal_differences(model):
    draw = np.random.default_rng(3)
    ids = draw.integers(-1, 301, (6, 4))
    begins = draw.random((6, 4)) < 0.3
    begins[0] = True
    before, start = model._inputs(ids, begins), np.zeros((4, UNITS))

    def loss():
        states, real = model._run(before, begins, start, None), ids >= 0
        return -model._word_logs(states[real], ids[real]).mean()

    steps = []
    states = model._run(before, begins, start, steps)
    for name, (rows, gradient) in model._gradients(before, begins, ids, states, steps).items():
        full = np.zeros(model.weights[name].shape)
        full[rows] = gradient
        for spot in np.argsort(-np.abs(full), axis=None)[:4]:
            place, step = np.unravel_index(spot, full.shape), 1e-2
            kept = model.weights[name][place]
            model.weights[name][place] = kept + step
            above = loss()
            model.weights[name][place] = kept - step
            slope = (above - loss()) / (2 * step)
            model.weights[name][place] = kept
            assert full[place] == pytest.approx(slope, rel=0.02, abs=2e-4), name


def test_training_improves_the_score():
    """Words that always follow each other become likely."""
    model, text = RecurrentModel(np.full(300, 10.0), 1.0), np.tile(np.arange(10) * 30, 400)
    before = model.score(text, np.array([0, len(text)]))
    squares = {}
    for _ in range(5):
        model.train(text, np.array([0, 7, len(text)]), squares)
    assert model.score(text, np.array([0, len(text)])) > 0.2 * before


def test_frequent_words_stand_in_small_classes():
    """Each word costs one step per class and per word of its class; equal classes need at least 210."""
    counts = 1e7 / np.arange(1, 16385)
    places = class_places(counts, 0.3 * counts.sum())
    kinds, members = np.unique(places // CLASS_WORDS, return_inverse=True)
    steps = len(kinds) + (np.bincount(members)[members] * counts).sum() / (1.3 * counts.sum())
    assert len(np.unique(places)) == 16384 and steps < 160


def test_score_with_classes_of_different_size():
    counts, draw = 1e6 / np.arange(1, 1201), np.random.default_rng(4)
    places = class_places(counts, 1e5)
    table = np.zeros(places.max() + 1)
    table[places] = counts
    model = RecurrentModel(table, 1e5)
    assert len(set(model.sizes)) > 2
    for name in ("classes", "members", "inputs"):
        model.weights[name] = draw.normal(0, 0.3, model.weights[name].shape).astype(np.float32)
    text = draw.choice(np.append(places, model.words), 700)
    assert model.score(text, np.array([0, 700])) == pytest.approx([plain_score(model, text)], rel=1e-4)


def test_large_weights_keep_exact_probabilities(model):
    """A difference of 200 is more than single precision can raise e to."""
    model.weights["class_bias"] = np.array([200.0, 0.0, 199.0])
    model.weights["classes"] *= 0
    logs = model._word_logs(np.zeros((2, UNITS)), np.array([model.words, model.words]))
    assert logs == pytest.approx([-1 - np.log1p(np.exp(-1))] * 2, rel=1e-4)


@pytest.fixture
def grouped():
    """A model whose classes stand in groups, with random weights, and the places of its 4000 words."""
    counts, draw = 1e6 / np.arange(1, 4001), np.random.default_rng(5)
    places = class_places(counts, 1e5)
    table = np.zeros(places.max() + 1)
    table[places] = counts
    model = RecurrentModel(table, 1e5)
    for name, own in model.weights.items():
        model.weights[name] = own + draw.normal(0, 0.3, own.shape)
    return model, places


def test_groups_share_out_all_probability(grouped):
    """Over all words and the rarer ones, probabilities add up to one and follow group, class and word."""
    model, places = grouped
    words, state = np.append(places, model.words), np.random.default_rng(6).normal(0, 0.3, UNITS)
    logs = model._word_logs(np.tile(state, (len(words), 1)), words)
    assert len(model.groups) > 2 and np.exp(logs).sum() == pytest.approx(1, rel=1e-4)
    w, log_softmax = model.weights, lambda x: x - np.log(np.exp(x).sum())
    groups, classes = log_softmax(state @ w["groups"] + w["group_bias"]), state @ w["classes"] + w["class_bias"]
    for word, found in list(zip(words, logs))[::97] + [(words[-1], logs[-1])]:
        kind = model.classes if word == model.words else word // CLASS_WORDS
        group = np.searchsorted(model.groups, kind, side="right") - 1
        first, last = np.append(model.groups, model.classes + 1)[group:group + 2]
        total = groups[group] + log_softmax(classes[first:last])[kind - first]
        if word < model.words:
            size = model.sizes[kind]
            total += log_softmax((state @ w["members"][kind] + w["member_bias"][kind])[:size])[word % CLASS_WORDS]
        assert found == pytest.approx(total, rel=1e-4)


def test_gradients_of_groups_equal_differences(grouped):
    model, places = grouped
    ids = np.random.default_rng(7).choice(np.append(places, model.words), (5, 40))
    begins, start, steps = np.zeros(ids.shape, bool), np.zeros((40, UNITS)), []
    before = model._inputs(ids, begins)
    gradients = model._gradients(before, begins, ids, model._run(before, begins, start, steps), steps)
    for name in ("groups", "group_bias", "classes", "class_bias", "members", "state"):
        gradient, own = gradients[name][1], model.weights[name]
        place = np.unravel_index(np.abs(gradient).argmax(), own.shape)
        losses = []
        for step in (1e-2, -2e-2):
            own[place] += step
            losses.append(-model._word_logs(model._run(before, begins, start, None).reshape(-1, UNITS), ids.ravel()).mean())
        own[place] += 1e-2
        assert gradient[place] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.02, abs=2e-4), name


def test_a_word_needs_few_probabilities():
    """Groups of classes save most of the probabilities of classes; without them a word needs over 140."""
    counts = 1e7 / np.arange(1, 16385)
    places = class_places(counts, 0.3 * counts.sum())
    table = np.zeros(places.max() + 1)
    table[places] = counts
    model = RecurrentModel(table, 0.3 * counts.sum())
    ids = np.random.default_rng(8).choice(np.append(places, model.words), 20000, p=np.append(counts, 0.3 * counts.sum()) / (1.3 * counts.sum()))
    tables, _ = model._tables()
    runs = model._by_class(np.zeros((len(ids), UNITS), np.float32), ids, tables)[2]
    assert sum(len(spots) * tables[number].shape[1] for number, _, spots in runs) < 100 * len(ids)
