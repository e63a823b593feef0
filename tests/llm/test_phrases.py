"""Phrase mining against a plain count of all phrases, on texts made up for these tests."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from strata.llm import phrases
from strata.llm.phrases import PhraseTrie, mine_phrases


def plain_phrases(rows, longest, least, percent, limit):
    """What ``mine_phrases`` returns, by counting every phrase of every text."""
    times, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for size in range(1, longest + 1):
                times.update((lang, tuple(found[i:i + size])) for i in range(len(found) - size + 1))
    chosen = {key: a for key, a in times.items() if len(key[1]) > 1 and a >= least}
    around = collections.Counter()
    for (lang, words), a in chosen.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, words[i:i + size])
                around[part] = max(around[part], a)
    result = []
    for lang in totals:
        own = []
        for (other, words), a in chosen.items():
            if other != lang or 100 * around[lang, words] >= percent * a:
                continue
            score, _, left, right = min((2000000 * a // (times[lang, words[:k]] + times[lang, words[k:]]), k,
                                         times[lang, words[:k]], times[lang, words[k:]]) for k in range(1, len(words)))
            own.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, words, left, right) in enumerate(sorted(own)[:limit], 1):
            result.append((lang, rank, words.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    vocabulary = ["the", "The", "of", "New", "york", "città", "x\x01", "日本", "and", "so", "on", "a\x00b"]
    texts = []
    for _ in range(400):
        found = draw.choices(vocabulary, weights=range(12, 0, -1), k=draw.randint(0, 60))
        texts.append("".join(word + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\v"]) for word in found))
    texts += ["once upon a time"] * 40 + [None, "", " \t", "...", "word " * 5000, "z" * 30_000]
    return [(draw.choice(["en", "fr", None]), text) for text in texts]


@pytest.mark.parametrize("options", [(4, 30, 80, 2000), (3, 5, 60, 7), (2, 1, 80, 50)])
def test_equals_a_plain_count(spark, rows, options):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, a int").repartition(3)
    found = sorted(tuple(row) for row in mine_phrases(docs, *options).collect())
    assert found == plain_phrases(rows, *options) and found


def test_small_tries_and_groups_change_nothing(spark, rows, monkeypatch):
    """Bursting containers, early runs, shared numbers and ranking in groups, within this process."""
    monkeypatch.setattr(phrases, "RANKED_ROWS", 20)
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = sorted(tuple(row) for row in mine_phrases(docs, 4, 2, 80, 9).collect())
    assert found == plain_phrases(rows, 4, 2, 80, 9)


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_runs_of_a_trie_add_up(monkeypatch, length):
    monkeypatch.setattr(phrases, "CONTAINER", 5)
    draw, trie, expected, runs = np.random.default_rng(length), PhraseTrie(length, np.zeros(0, np.uint64)), collections.Counter(), []
    for _ in range(20):
        text = " ".join(f"w{k}" for k in draw.integers(0, 9, 200)).encode()
        data = np.frombuffer(text, np.uint8)
        found = phrases.find_words(data, np.array([0, len(data)]), ["en"])
        numbers = trie.number(found, data, np.zeros(200, int), ["en"])
        trie.add([numbers[k:200 - length + 1 + k] for k in range(length)])
        words = text.decode().split()
        expected.update(" ".join(words[i:i + length]) for i in range(200 - length + 1))
        runs.append(trie.take(30))
    runs.append(trie.take(0))
    counted = collections.Counter()
    for run in runs:
        places = list(zip(run["subtree"].to_pylist(), [phrase.split() for phrase in run["phrase"].to_pylist()]))
        assert places == sorted(places)
        for phrase, times in zip(run["phrase"].to_pylist(), run["times"].to_pylist()):
            counted[phrase] += times
    assert counted == expected


def test_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert mine_phrases(empty).collect() == []


def test_rare_phrases_of_frequent_words_are_not_sent(spark, monkeypatch):
    """Only phrases that occur often enough leave the tasks as text, so the data moved does not grow with the rare ones."""
    draw = random.Random(3)
    rows = [("en", " ".join(f"w{draw.randrange(300)}" for _ in range(100)) + ". once upon a time") for _ in range(200)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    sent, repartition = [], type(docs).repartition

    def count_and_repartition(frame, *columns):
        sent.append(frame.count())
        return repartition(frame, *columns)

    monkeypatch.setattr(type(docs), "repartition", count_and_repartition)
    found = sorted(tuple(row) for row in mine_phrases(docs, 4, 30, 80, 2000).collect())
    assert found == plain_phrases(rows, 4, 30, 80, 2000) and found
    assert len(sent) == 4 and max(sent[1:]) <= 3 * 3
