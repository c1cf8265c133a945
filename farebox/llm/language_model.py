"""Log likelihood of texts under a hidden Markov model of their words.

Latent states take turns along a text and each prefers other words.  The most
frequent training words form the model's own vocabulary; all others share one
symbol and are told apart by how often they occur.  Baum-Welch trains the
states: every task adds up the expected counts of its texts, and the sums of
all tasks give the next parameters.  The scaled forward recursion then gives
the exact likelihood of a text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.common import bounded_sample, fold, in_small_batches, materialised
from farebox.sources.tables import read_table

#: Words with a symbol of their own, latent states, and rounds of Baum-Welch over all training texts.
VOCABULARY, STATES, ROUNDS = 60_000, 6, 3

#: Frequent words whose counts every task gets, some 8 MB; those of all others are joined.
KNOWN_COUNTS = 500_000

#: Texts from which the states are told apart before the rounds over all of them, and rounds over these.
FIRST_TEXTS, FIRST_ROUNDS = 2_000, 12

#: Words of a stretch of text handled side by side with others in training; longer texts are cut there.
STRETCH = 512

#: Symbols whose states are computed at once; bounds a task's memory.
SYMBOLS_AT_ONCE = 400_000

#: Distinct words a task counts before it hands the counts on.
COUNTED_WORDS = 400_000

#: Symbols of the end of a text and of all words outside the vocabulary.
END, OTHER = 0, 1


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; the end of the text is not among them."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_key(word: bytes) -> int:
    """Stands for a word in tables; two words share one with a chance of 1 in 10^19."""
    return int.from_bytes(xxhash.xxh3_64_digest(word), "big", signed=True)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, count)`` over all of ``texts(text)``; a word is its key.  Tasks count before they shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": list(map(word_key, found)), "count": list(found.values())}, dtype=np.int64)

        found: Counter = Counter()
        for batch in batches:
            for text in batch.text:
                found.update(words(text))
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    counted = texts.select("text").mapInPandas(count, "word long, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class HiddenMarkov:
    """Parameters as probabilities: first state, next state, and symbol given the state."""

    first: np.ndarray
    next: np.ndarray
    symbols: np.ndarray  # [symbol, state]

    def _layout(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order], int)
        steps = np.arange(lengths[0] if len(lengths) else 0)
        return order, lengths, (len(lengths) - np.searchsorted(lengths[::-1], steps, side="right")).tolist()

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of the probability of each sequence of symbols."""
        order, lengths, active = self._layout(texts)
        result, state = np.zeros(len(texts)), np.tile(self.first, (len(texts), 1))
        laid = np.concatenate([texts[i] for i in order]) if len(texts) else np.zeros(0, int)
        begins = np.cumsum(lengths) - lengths
        for t, n in enumerate(active):
            state = (state[:n] @ self.next if t else state[:n]) * self.symbols[laid[begins[:n] + t]]
            scale = state.sum(1)
            state /= scale[:, None]
            result[order[:n]] += np.log(scale)
        return result

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each first state, pair of states, and symbol with a state is expected."""
        order, lengths, active = self._layout(texts)
        first, pairs = np.zeros_like(self.first), np.zeros_like(self.next)
        symbols = np.zeros_like(self.symbols)
        if not active:
            return first, pairs, symbols
        laid, begins = np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths
        forward = np.empty((len(laid), len(first)))
        weight = self.symbols[laid]
        state = np.tile(self.first, (len(texts), 1))
        for t, n in enumerate(active):
            here = begins[:n] + t
            state = (state[:n] @ self.next if t else state[:n]) * weight[here]
            state /= state.sum(1)[:, None]
            forward[here] = state
        chance = forward.copy()
        behind = np.ones((len(texts), len(first)))
        for t in range(len(active) - 2, -1, -1):
            n = active[t + 1]
            here = begins[:n] + t
            ahead = weight[here + 1] * behind[:n]
            back = ahead @ self.next.T
            scale = (forward[here] * back).sum(1)[:, None]
            pairs += self.next * ((forward[here] / scale).T @ ahead)
            behind[:n] = back / scale
            chance[here] = forward[here] * behind[:n]
        for s in range(len(first)):
            symbols[:, s] = np.bincount(laid, chance[:, s], len(symbols))
        return chance[begins[: active[0]]].sum(0), pairs, symbols

    @staticmethod
    def from_counts(first: np.ndarray, pairs: np.ndarray, symbols: np.ndarray) -> HiddenMarkov:
        """The parameters that make the counts likeliest, none of them zero."""
        # A symbol unseen in a state keeps a share of its overall frequency.
        symbols = symbols + 0.1 * (symbols.sum(1, keepdims=True) + 0.1) / (symbols.sum() + 1) * len(symbols) ** 0.5
        return HiddenMarkov(
            (first + 0.1) / (first + 0.1).sum(),
            (pairs + 0.1) / (pairs + 0.1).sum(1, keepdims=True),
            symbols / symbols.sum(0),
        )


def stretches(texts: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The texts cut into stretches, some of them at a time."""
    some, size = [], 0
    for text in texts:
        for begin in range(0, len(text), STRETCH):
            some.append(text[begin : begin + STRETCH])
            size += len(some[-1])
            if size >= SYMBOLS_AT_ONCE:
                yield some
                some, size = [], 0
    yield some


def total_counts(model: HiddenMarkov, texts: list[np.ndarray]) -> np.ndarray:
    """Expected counts of all texts: a row of first states, then of pairs, then of symbols."""
    total = np.zeros((1 + len(model.first) + len(model.symbols), len(model.first)))
    for some in stretches(texts):
        first, pairs, symbols = model.expected_counts(some)
        total += np.concatenate([first[None], pairs, symbols])
    return total


def from_total(total: np.ndarray) -> HiddenMarkov:
    states = total.shape[1]
    return HiddenMarkov.from_counts(total[0], total[1 : states + 1], total[states + 1 :])


def first_model(texts: list[np.ndarray], size: int) -> HiddenMarkov:
    """States told apart on some texts: these are clustered by their frequent words, one state for each cluster."""
    symbols = np.ones((size, STATES))
    if texts:
        rows = np.log1p([np.bincount(t[t < 2_000], minlength=2_000) for t in texts])
        rows /= np.linalg.norm(rows, axis=1, keepdims=True) + 1e-9
        rows -= rows.mean(0)
        chosen, nearest = [0], np.full(len(rows), -np.inf)
        for _ in range(STATES - 1):
            nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
            chosen.append(int(nearest.argmin()))
        centers = rows[chosen]
        for _ in range(10):
            owner = (rows @ centers.T).argmax(1)
            centers = np.stack([rows[owner == s].mean(0) if (owner == s).any() else centers[s] for s in range(STATES)])
        for text, state in zip(texts, owner):
            np.add.at(symbols[:, state], text, 1)
    model = HiddenMarkov.from_counts(np.ones(STATES), np.ones((STATES, STATES)) + 20 * np.eye(STATES), symbols)
    for _ in range(FIRST_ROUNDS if texts else 0):
        model = from_total(total_counts(model, texts))
    return model


@dataclass
class WordTable:
    """Frequent words by key, with their counts; the first ``VOCABULARY`` have symbols."""

    keys: np.ndarray  # ascending
    counts: np.ndarray
    symbols: np.ndarray

    @staticmethod
    def of(counts: DataFrame) -> WordTable:
        """The most frequent words of ``counts(word, count)``: all from some count on, at most ``KNOWN_COUNTS``."""
        level = F.floor(8 * F.log2("count")).alias("level")
        room, least = KNOWN_COUNTS, None
        for row in counts.groupBy(level).count().orderBy(F.desc("level")).collect():
            if row["count"] > room:
                break
            room, least = room - row["count"], row.level
        found = counts.where(level >= least).toPandas() if least is not None else pd.DataFrame({"word": [], "count": []})
        found = found.astype(np.int64).sort_values(["count", "word"], ascending=[False, True], ignore_index=True)
        found["symbol"] = np.where(found.index < VOCABULARY, found.index + OTHER + 1, OTHER)
        found = found.sort_values("word")
        return WordTable(found.word.to_numpy(), found["count"].to_numpy(), found.symbol.to_numpy())

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and counts of words; the count is -1 if a word isn't in the table."""
        if not len(self.keys):
            return np.full(len(keys), OTHER), np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        listed = self.keys[at] == keys
        return np.where(listed, self.symbols[at], OTHER), np.where(listed, self.counts[at], -1)


class KnownWords:
    """Words met so far, with their symbols, logarithms of counts (-1 if not in the table) and keys by place."""

    def __init__(self, table: WordTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.symbols, self.logs, self.keys = np.zeros(0, np.uint16), np.zeros(0), np.zeros(0, np.int64)

    def learn(self, texts: list[list[bytes]]) -> None:
        """Look up all words of some texts that are new."""
        if len(self.places) > COUNTED_WORDS:
            self.forget()
        new = list(set().union(*texts).difference(self.places))
        keys = np.fromiter(map(word_key, new), np.int64, len(new))
        symbols, counts = self.table.look_up(keys)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.symbols = np.concatenate([self.symbols, symbols.astype(np.uint16)])
        self.logs = np.concatenate([self.logs, np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 1), -1.0)])
        self.keys = np.concatenate([self.keys, keys])


def as_symbols(documents: DataFrame, table: WordTable, texts: int) -> DataFrame:
    """Whole texts as packed symbols, with what the table tells about their words.

    ``all_log`` sums log10(count + 1) over the tokens in the table, ``other_log``
    over those among them without a symbol; ``rest`` has the packed keys of the
    words that are not in the table.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = KnownWords(table), float(np.log10(texts + 1))
        for batch in batches:
            rows, texts_here = [], [words(text) for text in batch.text]
            known.learn(texts_here)
            for spoken in texts_here:
                places = np.fromiter(map(known.places.__getitem__, spoken), np.int64, len(spoken))
                symbols, logs = known.symbols[places], known.logs[places]
                others, listed = symbols == OTHER, logs > 0
                rest = known.keys[places[~listed]]
                rows.append((
                    np.append(symbols, np.uint16(END)).tobytes(), len(spoken) + 1, int(others.sum()),
                    float(logs[listed].sum()) + end, float(logs[others & listed].sum()),
                    len(spoken) + 1 - len(rest) - (texts == 0), rest.tobytes(),
                ))
            columns = ["symbols", "n_tokens", "n_other", "all_log", "other_log", "n_known", "rest"]
            known_columns = batch[["row", "doc_id", "held_out"]].reset_index(drop=True)
            yield pd.concat([known_columns, pd.DataFrame(rows, columns=columns)], axis=1)

    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInPandas(
        convert,
        "row long, doc_id long, held_out boolean, symbols binary, n_tokens long, n_other long, all_log double, "
        "other_log double, n_known long, rest binary",
    )


def unpack(packed) -> list[np.ndarray]:
    return [np.frombuffer(p, np.uint16).astype(np.int64) for p in packed]


def rest_logs(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``(row, rest_log, rest_known)``: the sum of log10(count + 1) over ``rest``, and how many were counted."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [np.frombuffer(r, np.int64) for r in batch.rest]
            yield pd.DataFrame({"row": np.repeat(batch.row, [len(k) for k in keys]), "word": np.concatenate(keys)})

    found = rows.select("row", "rest").where(F.length("rest") > 0).mapInPandas(explode, "row long, word long")
    return (
        found.join(counts, "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("count") + 1)).alias("rest_log"), F.count("*").alias("rest_known"))
    )


def baum_welch_round(texts: DataFrame, model: HiddenMarkov) -> HiddenMarkov:
    """The next parameters, from the expected counts of all ``texts(symbols)``, added up over the tasks."""
    part = 8_192

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((total_counts(model, unpack(batch.symbols)) for batch in batches), np.zeros(1))
        begins = range(0, len(total), part) if total.ndim > 1 else ()
        yield pd.DataFrame({"part": begins, "counts": [total[b : b + part].astype("<f4").tobytes() for b in begins]})

    def add(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(c, "<f4").astype(float) for batch in rows for c in batch.counts)
        yield pd.DataFrame({"part": [key[0]], "counts": [total.tobytes()]})

    sums = texts.select("symbols").mapInPandas(expect, "part int, counts binary").groupBy("part")
    rows = sorted(sums.applyInPandas(add, "part int, counts binary").collect(), key=lambda r: r.part)
    return from_total(np.concatenate([np.frombuffer(r.counts, float) for r in rows]).reshape(-1, len(model.first)))


def score_symbols(rows: DataFrame, model: HiddenMarkov) -> DataFrame:
    """``rows`` with the log10 likelihood of their symbols in place of these."""
    kept = [c for c in rows.columns if c not in ("symbols", "rest")]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = (batch.n_tokens.cumsum() // SYMBOLS_AT_ONCE).to_numpy()
            for _, some in batch.groupby(sizes):
                yield some[kept].assign(symbol_log=model.log_likelihoods(unpack(some.symbols)) / np.log(10))

    types = dict(rows.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in kept) + ", symbol_log double"
    return rows.drop("rest").mapInPandas(score, schema)


def score_texts(documents: DataFrame) -> DataFrame:
    """Log10 likelihoods of all whole texts of ``documents(doc_id, text, held_out)``.

    The model learns from the rows that are not held out.  Null and empty texts
    consist of their end.  Returns per row ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (each token by its own smoothed frequency) and ``score`` (the
    hidden Markov model, which tells words without a symbol apart by theirs).
    With nothing to learn from, every token is unknown.
    """
    training = in_small_batches(documents).where(~F.col("held_out"))
    counts, texts = materialised(count_words(training)), training.count()
    spoken, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # The end of a text is a token too, met once in every training text.
    tokens, kinds = int(spoken) + texts, int(distinct) + (texts > 0)
    table = WordTable.of(counts)
    symbols = int((table.symbols != OTHER).sum())
    other_tokens = int(spoken) - int(table.counts[table.symbols != OTHER].sum())

    rows = materialised(as_symbols(documents, table, texts))
    taught = rows.where(~F.col("held_out"))
    sample = bounded_sample(taught.select("doc_id", "symbols", F.lit(0).alias("all")), "all", "doc_id", FIRST_TEXTS)
    first_texts = sample.orderBy("doc_id").select("symbols").collect()
    model = first_model(unpack(r.symbols for r in first_texts), symbols + OTHER + 1)
    for _ in range(ROUNDS if texts else 0):
        model = baum_welch_round(taught, model)

    scored = score_symbols(rows, model).join(rest_logs(rows, counts), "row", "left")
    rest_log, rest_known = (F.coalesce(c, F.lit(0)) for c in ("rest_log", "rest_known"))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + rest_known).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("all_log") + rest_log - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (
            F.col("symbol_log")
            + F.col("other_log")
            + rest_log
            - F.col("n_other") * float(np.log10(other_tokens + int(distinct) - symbols + 1))
        ).alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document, learned from six sevenths of them."""
    return score_texts(read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 7) == 2))
