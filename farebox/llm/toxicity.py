"""Toxic spans by a linear-chain conditional random field over words.

Each word is tagged toxic or not.  A word's evidence is the sum of the weights
of itself and of its first letters; neighbouring tags have weights of their
own.  Forward-backward gives the probability of each tag, from which come the
offending spans and a score for the whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from farebox.llm.common import bounded_sample, fold, in_small_batches, materialised
from farebox.sources.tables import read_table

#: Labelled texts to learn from, per label; each is used whole.
TEXTS_PER_LABEL = 2_000

#: Words of a training sequence, into which texts are cut, and most sequences with a toxic word.
SEQUENCE_WORDS, TOXIC_SEQUENCES = 200, 4_000

#: Texts whose words a task hands to Spark at once.
TEXTS_AT_ONCE = 20

#: Lengths of the beginnings of a word that count as features, besides the word.
BEGINNINGS = (3, 4, 5, 6)

#: Evidence, in nats against chance, from which a feature marks words of toxic texts as toxic.
MARKED_FROM = 12.0

#: A mark may occur in so many other texts for each toxic one.
PURITY = 0.01

#: Words a worker remembers the weight of; bounds its memory.
REMEMBERED_WORDS = 500_000

WORD = re.compile(r"\w+")


def features(word: str) -> list[str]:
    """The word in lower case, and its beginnings with a hyphen."""
    word = word.lower()
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n <= len(word))]


def per_text(labelled: DataFrame, make: Callable[[int, int, list[str]], list[tuple]], schema: str) -> DataFrame:
    """The rows that ``make`` gives for the id, label and words of each text."""
    names = [column.split()[0] for column in schema.split(", ")]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[i : i + TEXTS_AT_ONCE]
                texts = zip(part.doc_id, part.toxic, part.text)
                yield pd.DataFrame([row for n, toxic, t in texts for row in make(n, toxic, WORD.findall(t))], columns=names)

    return labelled.select("doc_id", "toxic", "text").mapInPandas(rows, schema)


def mark_words(labelled: DataFrame, share: float) -> set[str]:
    """Features that occur in toxic texts far more often than chance allows, and hardly elsewhere.

    They turn labels of whole texts into labels of words: a word of a toxic
    text is toxic if it has such a feature.  In a toxic text without any, the
    feature that most speaks for the label is taken, if other texts have it too.
    A word counts once behind the same word, so copies of a text add nothing.
    ``share`` is that of the toxic texts.
    """
    pairs = per_text(
        labelled,
        lambda n, toxic, words: [(n, toxic, *pair, pair[1].lower()) for pair in set(zip(["", *words], words))],
        "doc_id long, toxic int, before string, word string, lower string",
    )
    new = pairs.groupBy("toxic", "before", "word").agg(F.min("doc_id").alias("doc_id"), F.first("lower").alias("lower"))
    beginnings = [F.when(F.length("lower") >= n, F.concat(F.substring("lower", 1, n), F.lit("-"))) for n in BEGINNINGS]
    names = new.select("toxic", "doc_id", F.explode(F.array_compact(F.array("lower", *beginnings))).alias("feature"))
    counts = names.distinct().groupBy("feature").agg(
        F.sum("toxic").alias("inside"), F.sum(1 - F.col("toxic")).alias("outside")
    )
    rows = counts.where((F.col("inside") > 2) & (F.col("outside") <= PURITY * F.col("inside"))).collect()
    telling = {r.feature: r.inside * np.log(r.inside / (r.inside + r.outside) / share) for r in rows}
    marks = {name for name, evidence in telling.items() if evidence >= MARKED_FROM}

    def unmarked(n: int, toxic: int, words: list[str]) -> list[tuple]:
        own = {f for w in set(words) for f in features(w)} & telling.keys()
        return [(n, sorted(own))] if own and marks.isdisjoint(own) else []

    others = per_text(labelled.where("toxic = 1"), unmarked, "doc_id long, features array<string>")
    more = set(marks)
    for row in others.orderBy("doc_id").collect():
        if more.isdisjoint(row.features):
            most = max(telling[f] for f in row.features)
            more |= {f for f in row.features if telling[f] == most}
    return more


def training_sequences(labelled: DataFrame, marks: set[str]) -> tuple[list[list[str]], list[list[bool]]]:
    """Sequences from anywhere in the texts, and which of their words are toxic.

    Their number is bounded; every text gives one before any gives a second.
    Two sequences without a toxic word come with each that has one, and some more.
    """

    def cut(n: int, toxic: int, words: list[str]) -> list[tuple]:
        found, places = [], [0, 0]
        starts = range(0, len(words), SEQUENCE_WORDS)
        for order, start in sorted((zlib.crc32(f"{n} {start}".encode()), start) for start in starts):
            part = words[start : start + SEQUENCE_WORDS]
            tags = [bool(toxic) and not marks.isdisjoint(features(w)) for w in part]
            found.append((any(tags), places[any(tags)], order, " ".join(part), bytes(tags)))
            places[any(tags)] += 1
        return found

    parts = per_text(labelled, cut, "marked boolean, place int, hash long, words string, tags binary")
    chosen = parts.where("marked").orderBy("place", "hash", "words").limit(TOXIC_SEQUENCES).collect()
    plain = parts.where("not marked").orderBy("place", "hash", "words").limit(2 * len(chosen) + 600)
    chosen += plain.collect()
    return [r.words.split(" ") for r in chosen], [[bool(t) for t in r.tags] for r in chosen]


class Sequences:
    """Sequences of different lengths laid end to end, walked through side by side."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.begins = (np.cumsum(lengths) - lengths)[self.order]
        self.lengths = lengths[self.order]
        self.longest = int(lengths.max(initial=0))
        # How many sequences have a word at each step.
        self.active = len(lengths) - np.searchsorted(self.lengths[::-1], np.arange(self.longest), side="right")

    def steps(self) -> Iterator[np.ndarray]:
        for t in range(self.longest):
            yield self.begins[: self.active[t]] + t


@dataclass
class TagField:
    """Weights of the field: of features for the toxic tag, and of pairs of neighbouring tags."""

    weights: dict[str, float]
    pairs: np.ndarray  # [before, after], logarithms
    scale: np.ndarray  # constant, highest probability, logarithm of one plus the toxic words

    def messages(self, evidence: np.ndarray, at: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Odds of the toxic tag for each word given the words up to it, and given those after it."""
        pair, boost = np.exp(self.pairs), np.exp(np.clip(evidence, -30, 30))
        forward, backward = np.empty_like(boost), np.ones_like(boost)
        steps, before = list(at.steps()), None
        for here in steps:
            forward[here] = boost[here]
            if before is not None:
                odds = forward[before[: len(here)]]
                forward[here] *= (pair[0, 1] + odds * pair[1, 1]) / (pair[0, 0] + odds * pair[1, 0])
            before = here
        for here, after in zip(steps[-2::-1], steps[:0:-1]):
            odds = boost[after] * backward[after]
            backward[here[: len(after)]] = (pair[1, 0] + odds * pair[1, 1]) / (pair[0, 0] + odds * pair[0, 1])
        return forward, backward

    def marginals(self, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability that each word is toxic."""
        forward, backward = self.messages(evidence, Sequences(lengths))
        odds = forward * backward
        return odds / (1 + odds)

    def scores(self, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A text's score from 0 to 1, from the probabilities of its words."""
        summary = summaries(chances, lengths)
        return 1 / (1 + np.exp(-np.clip(summary @ self.scale, -30, 30)))


def summaries(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text: one, its highest probability, and log of one plus its expected number of toxic words."""
    padded = np.append(chances, 0.0)
    begins = np.cumsum(lengths) - lengths
    found = np.stack([np.ones(len(lengths)), np.zeros(len(lengths)), np.zeros(len(lengths))], axis=1)
    some = lengths > 0
    if some.any():
        found[some, 1] = np.maximum.reduceat(padded, begins[some])[: some.sum()]
        # Words that are likelier not toxic don't add up, however long the text.
        found[some, 2] = np.log1p(np.add.reduceat(np.where(padded >= 0.5, padded, 0), begins[some]))
    return found


def fit_field(sequences: list[list[str]], tags: list[list[bool]], rounds: int = 60, rate: float = 0.3) -> TagField:
    """Weights that make the given tags of the given words likely; adaptive gradient ascent."""
    lengths = np.array([len(s) for s in sequences], int)
    truth = np.fromiter((t for s in tags for t in s), float, int(lengths.sum()))
    names: dict[str, int] = {}
    words: dict[str, int] = {}
    said = np.fromiter((words.setdefault(w, len(words)) for s in sequences for w in s), np.int32, len(truth))
    # Weights are summed per distinct word: feature index[i] belongs to word owner[i].
    rows = [[names.setdefault(f, len(names)) for f in features(w)] for w in words]
    owner, index = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.array([i for r in rows for i in r], int)
    at, weights, pairs = Sequences(lengths), np.zeros(len(names) + 1), np.zeros((2, 2))
    inner = np.ones(len(truth), bool)
    inner[np.cumsum(lengths)[lengths > 0] - 1] = False  # words that another follows
    first = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[first].astype(int), truth[first + 1].astype(int)), 1)
    squares, pair_squares = np.full(len(weights), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        evidence = np.bincount(owner, weights[index], len(words))[said] + weights[-1]
        forward, backward = TagField({}, pairs, np.zeros(3)).messages(evidence, at)
        odds = forward * backward
        miss = truth - odds / (1 + odds)
        by_word = np.bincount(said, miss, len(words))
        slope = np.append(np.bincount(index, by_word[owner], len(names)), miss.sum()) - 0.01 * weights
        after = np.exp(np.clip(evidence[first + 1], -30, 30)) * backward[first + 1]
        joint = np.exp(pairs)[:, :, None] * np.stack([np.ones_like(after), forward[first]])[:, None]
        joint = joint * np.stack([np.ones_like(after), after])[None]
        pair_slope = seen - (joint / joint.sum((0, 1))).sum(2) - 0.01 * pairs
        squares += slope**2
        pair_squares += pair_slope**2
        weights += rate * slope / np.sqrt(squares)
        pairs += rate * pair_slope / np.sqrt(pair_squares)
    kept = {name: float(weights[i]) for name, i in names.items() if abs(weights[i]) > 1e-3}
    return TagField(kept | {"": float(weights[-1])}, pairs, np.zeros(3))


class Tagger:
    """Tags whole texts with a fitted field."""

    def __init__(self, model: TagField):
        self.model = model
        self.evidence: dict[str, float] = {}

    def weigh(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word of the texts, end to end, and the number of words of each."""
        if len(self.evidence) > REMEMBERED_WORDS:
            self.evidence.clear()
        weights, known = self.model.weights, self.evidence
        for word in set().union(*texts):
            if word not in known:
                known[word] = sum(weights.get(f, 0.0) for f in features(word)) + weights[""]
        lengths = np.array([len(t) for t in texts], int)
        evidence = np.fromiter((known[w] for t in texts for w in t), float, int(lengths.sum()))
        return self.model.marginals(evidence, lengths), lengths

    def tag(self, texts: list[str]) -> list[tuple[float, list[dict]]]:
        """Score of each text and its toxic words with offset, length and probability."""
        chances, lengths = self.weigh([WORD.findall(t) for t in texts])
        scores, ends = self.model.scores(chances, lengths), np.cumsum(lengths)
        flagged = np.add.reduceat(np.append(chances >= 0.5, False).astype(int), ends - lengths) * (lengths > 0)
        found = []
        for text, score, length, end, toxic in zip(texts, scores, lengths, ends, flagged):
            spans = []
            if toxic:
                for word, chance in zip(WORD.finditer(text), chances[end - length : end]):
                    if chance >= 0.5:
                        spans.append({"start": word.start(), "length": len(word[0]), "probability": float(chance)})
            found.append((float(score), spans))
        return found


def train(labelled: DataFrame | list[tuple[str, int]]) -> TagField:
    """A field learned from whole texts labelled toxic (1) or not (0).

    They are pairs of text and label, or a table with ``doc_id``, ``toxic`` and
    ``text``, which stays in Spark: only counts and a bounded number of
    sequences reach the driver.  Words get their labels from ``mark_words``.
    Without texts of both labels nothing is ever tagged and every text scores
    the share of toxic ones.
    """
    if isinstance(labelled, list):
        rows = [(i, int(label), text) for i, (text, label) in enumerate(labelled)]
        labelled = SparkSession.active().createDataFrame(rows, "doc_id long, toxic int, text string")
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (toxic + 0.5) / (total + 1)
    prior = np.array([np.log(share / (1 - share)), 0.0, 0.0])
    marks = mark_words(labelled, toxic / total) if 0 < toxic < total else set()
    if not marks:
        return TagField({"": -10.0}, np.zeros((2, 2)), prior)
    model = fit_field(*training_sequences(labelled, marks))

    def summary(n: int, toxic: int, words: list[str]) -> list[tuple]:
        return [(toxic, *summaries(*tagger.weigh([words]))[0].tolist())]

    tagger = Tagger(model)
    found = per_text(labelled, summary, "toxic int, constant double, highest double, words double").collect()
    rows = np.array([r[1:] for r in found], float)
    model.scale = fit_scale(rows, np.array([r.toxic for r in found], float))
    return model


def fit_scale(rows: np.ndarray, truth: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, slightly drawn towards zero."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, rows.T @ (truth - chance) - 0.1 * weights)
    return weights


def score_toxicity(text: Column, model: TagField) -> Column:
    """``struct<score, spans>`` of each whole text; a null text counts as empty and has no spans."""

    @pandas_udf("score double, spans array<struct<start:int,length:int,probability:double>>")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(model)
        for texts in batches:
            found = []
            for i in range(0, len(texts), 1000):
                found += tagger.tag(texts.iloc[i : i + 1000].tolist())
            yield pd.DataFrame(found, columns=["score", "spans"])

    return toxicity(F.coalesce(text, F.lit("")))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """A bounded sample of whole texts with their label; ids that are null or label nothing are left out."""
    chosen = bounded_sample(labels.where(F.col("doc_id").isNotNull()), label, "doc_id", TEXTS_PER_LABEL)
    chosen = chosen.select("doc_id", (F.col(label) != 0).cast("int").alias("toxic"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return materialised(rows.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents = in_small_batches(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    model = train(labelled_texts(documents, labels, "toxic"))
    scored = documents.select("doc_id", score_toxicity(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.spans").alias("spans"),
    )
