"""Co-training of the quality views.  All documents are made up."""

from __future__ import annotations

import numpy as np

from farebox.llm import quality


def made_up(n: int, draw: np.random.Generator):
    """Feature vectors whose both views say much, but not all, about the quality."""
    good = draw.random(n) < 0.7
    text = np.column_stack([np.ones(n), draw.normal(good[:, None] * 1.5, 1.0, (n, quality.TEXT_FEATURES - 1))])
    sources = np.where(draw.random(n) < 0.85, good, ~good)
    metadata = [quality.metadata_features(f"s{int(s)}", "en", c) for s, c in zip(sources, draw.integers(50, 5000, n))]
    return text, np.array(metadata), good.astype(float)


def test_every_round_teaches_new_documents_and_no_view_counts_against_itself(spark):
    draw = np.random.default_rng(3)
    text, metadata, good = made_up(3000, draw)
    others = spark.createDataFrame(
        [(t, m) for t, m in zip(text[300:].tolist(), metadata[300:].tolist())], "text array<double>, metadata array<double>"
    )
    model, lessons = quality.co_train(text[:300], metadata[:300], good[:300], others)
    inputs = model.inputs(text[300:], metadata[300:])
    counts = [[np.isfinite(labels).sum() for labels in quality.taught(inputs, lessons[:n])] for n in range(len(lessons) + 1)]
    assert len(lessons) == quality.ROUNDS and (np.diff(counts, axis=0) > 0).all()
    assert (model.combined[1:] >= 0).all() and (model.calibration[:, 1] >= 0).all()
    score = model.score(model.views(text[300:], metadata[300:]))
    assert ((score >= 0.5) == good[300:]).mean() > 0.95


def test_sums_over_the_table_equal_those_of_its_rows(spark):
    text, metadata, good = made_up(200, np.random.default_rng(4))
    model, _ = quality.co_train(text, metadata, good)
    lessons = [quality.Lesson(model.weights, [(-1.0, 1.0), (-0.5, 0.5)])]
    table = spark.createDataFrame(list(zip(text.tolist(), metadata.tolist())), "text array<double>, metadata array<double>")
    inputs = model.inputs(text, metadata)
    got = quality.Pool(table.repartition(3), model).slopes(model.weights, lessons)
    for rows, labels, weights, (count, slope, curve) in zip(inputs, quality.taught(inputs, lessons), model.weights, got):
        known = np.isfinite(labels)
        want = quality.slopes(rows[known], labels[known], weights)
        assert count == known.sum() and np.allclose(slope, want[0]) and np.allclose(curve, rows[known].T @ rows[known] / 4)


def test_views_that_mislead_are_left_out():
    draw = np.random.default_rng(5)
    truth = (draw.random(400) < 0.5).astype(float)
    rows = np.column_stack([truth + draw.normal(0, 1, 400), -truth + draw.normal(0, 1, 400)])
    weights = quality.fit_rising(rows, truth)
    assert weights[1] > 0 and weights[2] == 0
