"""Document quality by co-training two classifiers with different views.

One classifier sees only the text, the other only what is known about the
document: where it comes from, its stated language and its length.  In each
round each view labels those of all other documents that it is surest of, and
that the other view has no label for yet, for the other one to learn from.  At
the end both are calibrated on labelled documents kept aside and combined into
one score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from farebox.llm.common import bounded_sample, fold, in_small_batches, materialised
from farebox.sources.tables import read_table

#: Labelled rows to learn from, per label.  Of the others, all are used.
LABELLED_ROWS = 4_000

#: Rounds of exchange, the share of the documents still without its label that a
#: view labels in each, and the steps of Newton's method that follow.
ROUNDS, SHARE_PER_ROUND, STEPS_PER_ROUND = 5, 0.05, 2

#: The most that all labels from the other view weigh, as a share of the labelled rows.
#: A view that errs weighs less, and one no better than a fixed answer nothing.
TAUGHT_WEIGHT = 0.25

#: Documents scoring less are rejected.
KEEP_FROM = 0.25

#: Columns over which hashed categories of the metadata are spread.
CATEGORY_COLUMNS = 64

WORD = re.compile(r"[^\W\d_]+")
TEXT_FEATURES = 10


def text_features(text: str) -> list[float]:
    """What a text looks like, whatever its language; all zero if it has no word."""
    tokens = text.split()
    if not tokens:
        return [0.0] * TEXT_FEATURES
    n, letters = len(text), "".join(WORD.findall(text))
    distinct = len(set(tokens))
    repeats = sum(map(str.__eq__, tokens, tokens[1:]))
    lines = [line for line in text.split("\n") if line]
    return [
        1.0,
        len(letters) / n,
        sum(map(str.isupper, tokens)) / len(tokens),
        sum(map(str.isalpha, tokens)) / len(tokens),
        repeats / len(tokens),
        distinct / len(tokens) ** 0.8,
        min(len(letters) / len(tokens), 20.0) / 10,
        (text.count("|") + text.count("!") + text.count("#") + text.count("$") + text.count("*")) / len(tokens),
        len(set(lines)) / max(1, len(lines)),
        sum(map(str.isdigit, text)) / n,
    ]


def metadata_features(source: str | None, language: str | None, characters: float | None) -> list[float]:
    """Origin, language and size of a document; what is null has a category of its own."""
    row = [0.0] * (CATEGORY_COLUMNS + 3)
    for name in (f"source={source}", f"language={language}"):
        row[zlib.crc32(name.encode()) % CATEGORY_COLUMNS] += 1.0
    size = np.log1p(max(0.0, characters)) if characters is not None and np.isfinite(characters) else 0.0
    row[-3:] = [1.0, size / 10, (size / 10) ** 2]
    return row


def slopes(rows: np.ndarray, truth: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of a logistic regression's likelihood."""
    chance = expit(rows @ weights)
    return rows.T @ (truth - chance), (rows * (chance * (1 - chance))[:, None]).T @ rows


def fit_logistic(rows: np.ndarray, truth: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        slope, curve = slopes(rows, truth, weights)
        weights = weights + np.linalg.solve(curve + penalty * np.eye(len(weights)), slope - penalty * weights)
    return weights


def fit_rising(rows: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """A constant and weights that are not negative, so that no higher input lowers the result."""
    used = list(range(rows.shape[1]))
    while True:
        found = fit_logistic(np.column_stack([np.ones(len(rows)), rows[:, used]]), truth, penalty=0.01)
        if (found[1:] >= 0).all():
            weights = np.zeros(rows.shape[1] + 1)
            weights[[0, *(i + 1 for i in used)]] = found
            return weights
        used.pop(int(found[1:].argmin()))


def expit(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of both views, their calibration and their combination."""

    center: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]  # text view, metadata view
    calibration: np.ndarray  # constant and factor of each view
    combined: np.ndarray  # constant, text view, metadata view

    def inputs(self, text_rows: np.ndarray, metadata_rows: np.ndarray) -> list[np.ndarray]:
        return [(text_rows - self.center) / self.spread, metadata_rows]

    def views(self, text_rows: np.ndarray, metadata_rows: np.ndarray) -> np.ndarray:
        """Calibrated log-odds of both views."""
        raw = [np.clip(x @ w, -30, 30) for x, w in zip(self.inputs(text_rows, metadata_rows), self.weights)]
        return self.calibration[:, 0] + np.stack(raw, axis=1) * self.calibration[:, 1]

    def score(self, views: np.ndarray) -> np.ndarray:
        return expit(self.combined[0] + views @ self.combined[1:])


@dataclass
class Lesson:
    """One round: the weights of both views, and the scores up to and from which each is sure."""

    weights: list[np.ndarray]
    sure: list[tuple[float, float]]


def taught(inputs: list[np.ndarray], lessons: list[Lesson]) -> list[np.ndarray]:
    """The labels that each view was given by the other one, NaN where there is none yet."""
    labels = [np.full(len(inputs[0]), np.nan) for _ in inputs]
    for lesson in lessons:
        for teacher, student in ((0, 1), (1, 0)):
            score, (low, high) = inputs[teacher] @ lesson.weights[teacher], lesson.sure[teacher]
            new = np.isnan(labels[student])
            labels[student][new & (score <= low)] = 0.0
            labels[student][new & (score >= high)] = 1.0
    return labels


class Pool:
    """The feature vectors of all documents without a label, as a table in Spark."""

    def __init__(self, vectors: DataFrame, model: QualityModel):
        self.vectors, self.model = vectors, model

    def _each_task(self, work, schema: str) -> DataFrame:
        """``work(inputs)`` for the feature vectors of each batch."""
        model = self.model

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield work(model.inputs(np.stack(batch.text), np.stack(batch.metadata)))

        return self.vectors.mapInPandas(run, schema)

    def surest(self, weights: list[np.ndarray], lessons: list[Lesson], good: float) -> list[tuple[float, float]] | None:
        """For each view, the scores beyond which it labels documents; None if all have labels."""

        def scores(inputs: list[np.ndarray]) -> pd.DataFrame:
            labels = taught(inputs, lessons)
            open_ones = [np.isnan(labels[1 - view]) for view in (0, 1)]
            return pd.concat(
                pd.DataFrame({"view": view, "score": (inputs[view] @ weights[view])[open_ones[view]]}) for view in (0, 1)
            )

        # The surest of each kind, in the proportion of the labelled rows.
        shares = F.array(F.lit(SHARE_PER_ROUND * (1 - good)), F.lit(1 - SHARE_PER_ROUND * good))
        bounds = self._each_task(scores, "view int, score double").groupBy("view").agg(
            F.percentile_approx("score", shares, 10_000).alias("sure")
        )
        found = {row.view: tuple(row.sure) for row in bounds.collect()}
        return [found.get(view, (-np.inf, np.inf)) for view in (0, 1)] if found else None

    def slopes(self, weights: list[np.ndarray], lessons: list[Lesson]) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each view, how many documents it was taught, and their part in both derivatives."""

        def sums(inputs: list[np.ndarray]) -> pd.DataFrame:
            cells = []
            for rows, labels, own in zip(inputs, taught(inputs, lessons), weights):
                known = ~np.isnan(labels)
                # The most that the curve can be; with it, a step never goes too far for labels that surprise the view.
                slope, curve = slopes(rows[known], labels[known], own)[0], rows[known].T @ rows[known] / 4
                cells += [[known.sum()], slope, curve.ravel()]
            value = np.concatenate(cells)
            return pd.DataFrame({"cell": np.arange(len(value)), "value": value})

        added = self._each_task(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        values = np.array([row.value for row in added.orderBy("cell").collect()])
        result = []
        for size in map(len, weights):
            count, slope, curve, values = np.split(values, np.cumsum([1, size, size * size]))
            result.append((int(count[0]), slope, curve.reshape(size, size)))
        return result


def co_train(
    text_rows: np.ndarray, metadata_rows: np.ndarray, quality: np.ndarray, others: DataFrame | None = None
) -> tuple[QualityModel, list[Lesson]]:
    """Learn from labelled rows, whose quality is 0 or 1, and from the feature vectors of all ``others``.

    Every third labelled row is kept aside to calibrate the views.  With fewer
    than two labels among the others, every document gets the share of good ones.
    What a view was taught weighs at most ``TAUGHT_WEIGHT`` of the labelled rows,
    and less if its teacher errs on the rows kept aside.
    """
    aside = np.arange(len(quality)) % 3 == 0
    sizes = [text_rows.shape[1], metadata_rows.shape[1]]
    model = QualityModel(
        np.zeros(sizes[0]), np.ones(sizes[0]), [np.zeros(n) for n in sizes], np.array([[0.0, 1.0]] * 2), np.zeros(3)
    )
    if len(np.unique(quality[~aside])) < 2 or len(np.unique(quality[aside])) < 2:
        share = (quality.sum() + 0.5) / (len(quality) + 1)
        model.combined[0] = np.log(share / (1 - share))
        return model, []
    model.center[1:], model.spread[1:] = text_rows.mean(0)[1:], text_rows.std(0)[1:] + 1e-6
    views, truth = model.inputs(text_rows[~aside], metadata_rows[~aside]), quality[~aside]
    model.weights = [fit_logistic(rows, truth) for rows in views]
    wrong = [((rows @ own >= 0) != quality[aside]).mean() for rows, own in zip(
        model.inputs(text_rows[aside], metadata_rows[aside]), model.weights
    )]
    fixed = min(quality[aside].mean(), 1 - quality[aside].mean())
    trust = [TAUGHT_WEIGHT * max(0.0, 1 - share / fixed) for share in wrong]
    lessons: list[Lesson] = []
    pool = Pool(others, model) if others is not None else None
    for _ in range(ROUNDS if pool else 0):
        if not (sure := pool.surest(model.weights, lessons, truth.mean())):
            break
        lessons.append(Lesson(model.weights, sure))
        for _ in range(STEPS_PER_ROUND):
            stepped = []
            sums = pool.slopes(model.weights, lessons)
            for rows, own, teacher, (count, slope, curve) in zip(views, model.weights, reversed(trust), sums):
                part = min(teacher / TAUGHT_WEIGHT, teacher * len(truth) / max(1, count))
                known_slope, known_curve = slopes(rows, truth, own)
                whole = known_curve + part * curve + np.eye(len(own))
                stepped.append(own + np.linalg.solve(whole, known_slope + part * slope - own))
            model.weights = stepped
    raw = model.views(text_rows[aside], metadata_rows[aside])
    model.calibration = np.stack([fit_rising(raw[:, [view]], quality[aside]) for view in (0, 1)])
    model.combined = fit_rising(model.views(text_rows[aside], metadata_rows[aside]), quality[aside])
    return model, lessons


def features(text: Column, source: Column, language: Column, characters: Column) -> Column:
    """``struct<text, metadata>`` of feature vectors."""

    @pandas_udf("text array<double>, metadata array<double>")
    def vectors(text: pd.Series, source: pd.Series, language: pd.Series, characters: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "text": [text_features(t) for t in text],
            "metadata": [metadata_features(*row) for row in zip(source, language, characters)],
        })

    return vectors(F.coalesce(text, F.lit("")), source, language, characters.cast("double"))


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from a bounded sample of the labelled documents and from all others.

    Of the labelled ones the feature vectors reach the driver, of the others
    only sums.  Labels that are null or belong to no document are left out.
    """
    rated = bounded_sample(labels.where(F.col("doc_id").isNotNull()), "quality", "doc_id", LABELLED_ROWS)
    rated = rated.select("doc_id", F.col("quality").cast("double").alias("_quality"))
    vectors = features(*(F.col(c) for c in ("text", "source", "lang", "n_chars")))
    rows = in_small_batches(documents).join(F.broadcast(rated), "doc_id", "left")
    rows = materialised(rows.select("doc_id", "_quality", vectors.alias("f")).select("doc_id", "_quality", "f.*"))
    found = rows.where(F.col("_quality").isNotNull()).dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return co_train(
        np.array([r.text for r in found], float).reshape(-1, TEXT_FEATURES),
        np.array([r.metadata for r in found], float).reshape(-1, CATEGORY_COLUMNS + 3),
        np.array([r._quality for r in found], float),
        rows.where(F.col("_quality").isNull()).select("text", "metadata"),
    )[0]


def score_quality(
    model: QualityModel, text: Column, source: Column, language: Column, characters: Column
) -> Column:
    """``struct<text_score, metadata_score, score>``, each from 0 to 1, of whole documents.

    A document without a word, or without text, scores 0.
    """

    @pandas_udf("text_score double, metadata_score double, score double")
    def quality(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, sources, languages, sizes in batches:
            text_rows = np.array([text_features(t) for t in texts], float).reshape(-1, TEXT_FEATURES)
            metadata_rows = [metadata_features(*row) for row in zip(sources, languages, sizes)]
            views = model.views(text_rows, np.array(metadata_rows, float).reshape(-1, CATEGORY_COLUMNS + 3))
            score = np.where(text_rows[:, 0] > 0, model.score(views), 0.0)
            yield pd.DataFrame(
                {"text_score": expit(views[:, 0]), "metadata_score": expit(views[:, 1]), "score": score}
            )

    return quality(F.coalesce(text, F.lit("")), source, language, characters.cast("double"))


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by both views and combined, and whether it is kept.

    Labels of documents in fold 0 of 5 are not learned from, so that they can test the result.
    """
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0))
    score = score_quality(model, *(F.col(c) for c in ("text", "source", "lang", "n_chars")))
    return documents.select("doc_id", score.alias("q")).select(
        "doc_id", "q.text_score", "q.metadata_score", "q.score", (F.col("q.score") >= KEEP_FROM).alias("kept")
    )


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``KEEP_FROM``, as they were."""
    model = train(documents, labels)
    score = score_quality(model, *(F.col(c) for c in ("text", "source", "lang", "n_chars")))
    return documents.withColumn("_quality", score).where(F.col("_quality.score") >= KEEP_FROM).drop("_quality")
