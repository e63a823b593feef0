"""Mixing sources, on documents made up for these tests."""

from __future__ import annotations

import collections

import pytest

from strata.llm import mixing
from strata.llm.mixing import mix_sources, source_targets


def plain_targets(sizes, share, most, weights):
    """Targets by handing out what exceeds a ceiling again and again."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    turn = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    target, open_names, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while left > 1e-6 and open_names:
        level = left / sum(turn[name] for name in open_names)
        for name in open_names:
            target[name] += level * turn[name]
        left = sum(max(target[name] - most * sizes[name], 0) for name in names)
        target = {name: min(target[name], most * sizes[name]) for name in names}
        open_names = {name for name in open_names if target[name] < most * sizes[name]}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 5, "B": 1000, "é": 70, None: 400, "": 3, "zz": 0}, {"only": 10}, {"a": 0},
    {f"s{k:03}": (k * 37) % 101 for k in range(200)}])
def test_targets(spark, sizes):
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long").repartition(3)
    found = {row["source"]: row["target"] for row in source_targets(sources, 1.5, 2, (5, 2, 1)).collect()}
    assert found == pytest.approx(plain_targets(sizes, 1.5, 2, (5, 2, 1)), abs=1e-3)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, None if k % 50 == 0 else "w " * (k % 23), ["big", "big", "big", "small", None][k % 5 if k < 3000 else 0], 1, "x")
            for k in range(6000)]
    return spark.createDataFrame(rows + rows[:9], "doc_id long, text string, source string, key int, range string").repartition(4)


def test_mix_meets_targets(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 100)
    quality = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "9.0 as weight")
    found = mix_sources(docs, quality)
    rows = found.collect()
    assert collections.Counter(rows) == collections.Counter(mix_sources(docs.repartition(7), quality).collect())
    assert len(rows) == 6009
    taken, targets = collections.Counter(), {}
    for row in rows:
        passes = int(row["target"] // row["source_size"])
        assert row["taken"] in (row["size"] * passes, row["size"] * (passes + 1)) and row["taken"] <= 2 * row["size"]
        taken[row["source_size"]] += row["taken"]
        targets[row["source_size"]] = row["target"]
    assert all(abs(taken[size] - target) <= 12 for size, target in targets.items()) and len(targets) == 3
    drawn = collections.Counter()
    for row in rows:
        passes = int(row["target"] // row["source_size"])
        drawn[row["doc_id"] % 2] += row["taken"] > row["size"] * passes
    assert drawn[0] > 1.5 * drawn[1]  # better documents are drawn more often


def test_odd_tables(spark, docs):
    assert mix_sources(docs.where("doc_id < 0")).collect() == []
    blank = mix_sources(docs.where("text is null")).collect()
    assert blank and all(row["taken"] == 0 and row["target"] == 0 for row in blank)
