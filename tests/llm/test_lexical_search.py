"""Ranked search against a plain score of every document.  All texts are made up."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from farebox.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD_TEXTS = [
    None, "", "  ", "...", "Ähre ÄHRE ähre", "a-b_c'd", "x" * 3000, "the " * 9000, "The cat, the CAT", "The cat, the CAT", "7 cats\x00dogs",
]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), word) for word in WORD.findall(text or "")]


def plain_ranking(documents, queries, k):
    """Every score of every document, as the formula says."""
    held = [(doc_id, terms(text)) for doc_id, text in documents]
    held = [(doc_id, found) for doc_id, found in held if found]
    number, length = len(held), sum(len(found) for _, found in held)
    asked = {}
    for item_id, text in queries:
        asked.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, query in asked.items():
        weight = {
            t: math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in found for _, found in held) + 1))) for t in query
        }
        scores = []
        for doc_id, found in held:
            size = 10 + 90 * len(found) * number // length
            score = sum(weight[t] * (10**9 * found.count(t) // (1000 * found.count(t) + 8 * size)) for t in query)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_reads_end_only_when_all_is_settled(monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    draw = np.random.default_rng(4)
    for _ in range(60):
        documents, size = int(draw.integers(1, 300)), int(draw.integers(1, 9))
        held = np.argwhere(draw.random((documents, size)) < draw.random(size))
        # Few different shares, so that many documents tie.
        share, weights = draw.integers(1, 6, len(held)), draw.integers(0, 4, size)
        doc_ids = draw.permutation(documents)
        scores = np.bincount(held[:, 0], share * weights[held[:, 1]], documents).astype(int)
        lists = lexical_search.ImpactLists(doc_ids, held[:, 0], held[:, 1], share, weights)
        best, found = lists.best(np.arange(size), 5)
        ranked = sorted((-score, doc_id) for score, doc_id in zip(scores.tolist(), doc_ids.tolist()) if score)[:5]
        assert list(zip((-found).tolist(), doc_ids[best].tolist())) == ranked


def test_ranking_equals_a_score_of_every_document(spark):
    draw = random.Random(3)
    text = lambda most: " ".join(draw.choices("abcdefghijklmnop", [2.0**-i for i in range(16)], k=draw.randrange(most)))
    documents = [(i, text(60)) for i in range(400)] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "p o n")]
    queries = [(i, text(12)) for i in range(20)] + [(50, "The ähre cat"), (51, None), (52, "unheard"), (53, "p"), (53, "o p"), (54, "")]
    table = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for k in (1, 10):
        found = lexical_search.search(table, asked, k).collect()
        assert sorted(map(tuple, found)) == plain_ranking(documents, queries, k)


def test_ties_rank_by_id_and_queries_take_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 2)
    documents = [(i, "same words") for i in range(30, 0, -1)] + [(99, "other things"), (98, "more")]
    queries = [(i, text) for i, text in enumerate(["same", "words same", "other", "more same", "none"])]
    table, asked = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search.search(table, asked, 4).collect()
    assert sorted(map(tuple, found)) == plain_ranking(documents, queries, 4)
    assert lexical_search.search(table.limit(0), asked, 4).count() == 0
    assert lexical_search.search(table, asked.limit(0), 4).count() == 0
