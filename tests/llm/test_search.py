"""Ranked search against scores computed for every document, on texts made up for these tests."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from strata.llm import search
from strata.llm.search import ImpactLists, search_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, queries, limit):
    """Every document's score for every query."""
    held = [(doc, collections.Counter(terms(text))) for doc, text in docs]
    documents, total = sum(bool(own) for _, own in held), sum(sum(own.values()) for _, own in held)
    known = collections.Counter(term for _, own in held for term in own)
    wanted = collections.defaultdict(set)
    for item, text in queries:
        wanted[item] |= set(terms(text))
    result = []
    for item, own_terms in wanted.items():
        scored = []
        for doc, own in held:
            norm = 10 + 90 * sum(own.values()) * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * known[term] + 1)))
                        * (10 ** 9 * own[term] // (1000 * own[term] + 8 * norm)) for term in own_terms if own[term])
            if score > 0:
                scored.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(3)
    vocabulary = [f"t{k}" for k in range(60)] + ["École", "ÉCOLE", "it's", "x_y", "日本", "A1", "a1"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    docs = [(doc, " ".join(draw.choices(vocabulary, weights, k=draw.randint(0, 80)))) for doc in range(500)]
    docs += [(500 + k, docs[k][1]) for k in range(60)] + [(900, None), (901, ""), (902, "t1 " * 20_000), (902, "t1"), (903, "--")]
    queries = [(item, " ".join(draw.choices(vocabulary, k=draw.randint(1, 30)))) for item in range(40)]
    return docs, queries + [(50, None), (51, "unheard"), (1, "t5 t6"), (3, queries[3][1])]


@pytest.mark.parametrize("limit, block", [(10, None), (1, 40), (700, None)])
def test_equals_scoring_every_document(spark, tables, monkeypatch, limit, block):
    if block:
        monkeypatch.setattr(search, "BLOCK_TERMS", block)
    docs, queries = tables
    found = search_documents(spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, score int, terms string").repartition(4),
                             spark.createDataFrame(queries, "item_id int, text string"), limit)
    assert sorted(tuple(row) for row in found.collect()) == plain_search(docs, queries, limit)


def test_search_stops_early():
    """The lists of two terms agree on the best documents, so most of them is never read."""
    docs = np.arange(20_000)
    lists = ImpactLists(2, np.tile(docs, 2), np.repeat([0, 1], 20_000), np.tile(20_000 - docs, 2))
    found, scores, read = lists.best(np.array([0, 1]), 10)
    assert sorted(found[np.argsort(-scores)][:10]) == list(range(10)) and read < 100


def test_no_documents_and_no_queries(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    queries = spark.createDataFrame(tables[1], "item_id long, text string")
    assert search_documents(docs.where("doc_id < 0"), queries).collect() == []
    assert search_documents(docs, queries.where("item_id < 0")).collect() == []
