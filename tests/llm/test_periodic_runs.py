"""Runs of words against a search for every period at every place.  All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from farebox.llm import periodic_runs


def plain_runs(words):
    """Every stretch that keeps a period, is long enough and has no shorter period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                if length >= max(6, 4 * period):
                    part = words[start : start + length]
                    if not any(part[p:] == part[:-p] for p in range(1, period)):
                        found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic(draw, letters, most):
    """Words with some stretches that repeat, one inside the other at times."""
    words = []
    while len(words) < most:
        part = draw.choices(letters, k=draw.randrange(1, 12))
        if draw.random() < 0.3:
            part = part[:3] * draw.randrange(3, 8) + part
        words += part * draw.choice([1, 1, 2, 4, 5, 9])
        words += part[: draw.randrange(len(part) + 1)]
    return words


@pytest.mark.parametrize("letters", ["ab", "abcd", "abcdefghijklmnopqrstuvwxyz"])
def test_runs_equal_those_of_a_plain_search(letters):
    draw = random.Random(letters)
    for _ in range(60):
        texts = [periodic(draw, letters, draw.randrange(160)) for _ in range(3)] + [list("ab" * 40), []]
        expected, laid, begin = [], [], 0
        for number, words in enumerate(texts):
            expected += [(begin + start, length, period) for start, length, period in plain_runs(words)]
            laid += [number << 32 | ord(word) for word in words]
            begin += len(words)
        found = np.stack(periodic_runs.find_runs(np.array(laid, np.int64))).T
        assert list(map(tuple, found.tolist())) == expected


def test_next_number_of_a_range():
    draw = np.random.default_rng(2)
    for count in (1, 2, 63, 64, 65, 300):
        numbers = draw.permutation(count)
        tree = periodic_runs.WaveletTree(numbers)
        start, stop, least = draw.integers(0, count + 1, (3, 200))
        start, stop = np.minimum(start, stop), np.maximum(start, stop)
        expected = [min([n for n in numbers[a:b] if n >= c], default=-1) for a, b, c in zip(start, stop, least)]
        assert tree.next_above(start, stop, least).tolist() == expected


def test_documents_and_their_digests(spark):
    draw = random.Random(8)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", " x\x0ba\x0c a a a a a b\r\n", "é b é b é b é b c", "long " * 20_000]
    texts += [" ".join(periodic(draw, "abc", 90)) for _ in range(20)] * 2
    rows = [(i if i else None, text, "kept") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {row.doc_id: row for row in periodic_runs.run_digests(table).collect()}
    assert len(found) == len(texts)
    for doc_id, text, _ in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        row = found[doc_id]
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == digest("".join(f"{s},{l},{p}\n" for s, l, p in runs))
        assert row.collapsed_sha256 == digest(" ".join(w for i, w in enumerate(words) if i not in dropped))
        # Lengths are below a million here, so a quotient tells them apart.
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None, None, None))
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic_runs.collapse(table.limit(0)).count() == 0
