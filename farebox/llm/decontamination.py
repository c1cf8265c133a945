"""Benchmark decontamination: passages within a small edit distance of a benchmark item.

Items and passages of text are walked through by the same random walks: at each
step a walk notes the present word, and a coin, drawn for this step and word,
decides whether it moves on.  Passages that differ by few insertions, deletions
or replacements soon walk in step again, so their notes differ in few places.
Each of several tables compares the notes of a few steps.  Walks start at every
word of an item, so that some of them keep clear of the edits, however long the
item is and wherever it was edited.  A passage that agrees with an item in one
walk is compared with the whole item exactly, word by word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from farebox.llm.common import in_small_batches
from farebox.sources.tables import read_table

#: Words of an item that may be inserted, deleted or replaced, as a share of its words.
EDITS = 0.2

#: Steps whose notes each table compares.  A walk moves on at every second step,
#: so that three notes lie within some four words.
TABLES = ((0, 2, 5), (0, 3, 5), (0, 2, 6), (0, 3, 6))

#: Items compared in one pass over the texts, and words of text, or pairs of
#: passage and item, handled at once.
ITEMS_AT_ONCE, WORDS_AT_ONCE, PAIRS_AT_ONCE = 20_000, 1_000_000, 200_000

#: Slots of the sieves for notes and for an item's words, as powers of two.
NOTE_BITS, WORD_BITS = 22, 10

WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    """Words in lower case, without punctuation."""
    return WORD.findall((text or "").lower())


def edit_distances(items: np.ndarray, texts: np.ndarray, anywhere: bool) -> np.ndarray:
    """Fewest word edits between the item and a passage of the text in each row, for each end of the passage.

    Passages begin at the first word of their text or, if ``anywhere``, at the best one.
    """
    column = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.tile(column * (not anywhere), (len(texts), 1))
    for i in range(items.shape[1]):
        best = np.minimum(row[:, 1:] + 1, row[:, :-1] + (texts != items[:, i : i + 1]))
        row = np.concatenate([np.full((len(texts), 1), i + 1, np.int32), best], axis=1) - column
        row = np.minimum.accumulate(row, axis=1) + column
    return row


class ItemIndex:
    """Finds passages of text that are near copies of the given ``(item_id, text)``.

    Ids may be null or occur twice; of items with the same id the closest counts.
    """

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.vocabulary: dict[str, int] = {}
        self.ids, self.items = [], []
        for item_id, text in items:
            if found := words(text):
                self.ids.append(item_id)
                self.items.append(
                    np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in found], np.int32)
                )
        self.lengths = np.array([len(i) for i in self.items], np.int64)
        self.most = (EDITS * self.lengths).astype(np.int64)
        if not self.items:
            return
        self.owner = np.repeat(np.arange(len(self.items)), self.lengths)
        ends = np.cumsum(self.lengths)
        self.offset = np.arange(ends[-1]) - (ends - self.lengths)[self.owner]
        laid = np.concatenate([*self.items, np.zeros(max(map(max, TABLES)) + 1, np.int32)])
        self.has_word = np.zeros((len(self.items), 1 << WORD_BITS), bool)
        self.has_word[self.owner, laid[: ends[-1]] % (1 << WORD_BITS)] = True
        draw = np.random.default_rng(7)
        self.tables = []
        for steps in TABLES:
            # Bit n of a word's number is its coin for step n.
            coins = draw.integers(0, 1 << 16, len(self.vocabulary) + 1, np.uint16)
            self.tables.append((coins, self._levels(laid, steps, coins, ends[self.owner])))

    def _levels(self, laid: np.ndarray, steps: tuple[int, ...], coins: np.ndarray, ends: np.ndarray) -> list[tuple]:
        """For each noted step: the step, a sieve of the notes so far, and the notes of walks that end there.

        Walks end at the last step or, in items too short for any whole walk, at the last one within the item.
        """
        at, notes, step, reached = np.arange(len(ends)), np.zeros(len(ends), np.uint64), 0, []
        for noted in steps:
            at, notes = self._walk(laid, at, notes, coins, step, noted)
            reached.append((noted, notes, at < ends))
            step = noted
        depth = np.sum([inside for _, _, inside in reached], axis=0)
        deepest = np.zeros(len(self.items), np.int64)
        np.maximum.at(deepest, self.owner, depth)
        levels = []
        for level, (noted, notes, inside) in enumerate(reached, 1):
            sieve = np.zeros(1 << NOTE_BITS, bool)
            sieve[notes[inside] >> np.uint64(64 - NOTE_BITS)] = True
            places = np.flatnonzero((depth == level) & (deepest[self.owner] == level))
            places = places[np.argsort(notes[places], kind="stable")]
            levels.append((noted, sieve, notes[places], places))
        return levels

    @staticmethod
    def _walk(laid, at, notes, coins, step: int, noted: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and notes of walks that go on from ``step`` to ``noted`` and note the word there."""
        for now in range(step, noted):
            at = at + (coins[laid[at]] >> now & 1)
        notes = (notes + laid[at].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        return at, notes ^ (notes >> np.uint64(31))

    def _agreeing(self, laid: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items, and where they would start in ``laid``, for all walks with the same notes."""
        spoken = np.flatnonzero(laid)
        for coins, levels in self.tables:
            start, at, notes, step = spoken, spoken, np.zeros(len(spoken), np.uint64), 0
            for noted, sieve, ended, places in levels:
                at, notes = self._walk(laid, at, notes, coins, step, noted)
                likely = np.flatnonzero(sieve[notes >> np.uint64(64 - NOTE_BITS)])
                start, at, notes, step = start[likely], at[likely], notes[likely], noted
                first = np.searchsorted(ended, notes)
                count = np.searchsorted(ended, notes, side="right") - first if len(ended) else first
                agrees = np.flatnonzero(count)
                for part in np.split(agrees, np.flatnonzero(np.diff(np.cumsum(count[agrees]) // PAIRS_AT_ONCE)) + 1):
                    many = count[part]
                    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    place = places[np.repeat(first[part], many) + nth]
                    yield self.owner[place], np.repeat(start[part], many) - self.offset[place]

    def search(self, texts: list[str | None]) -> list[tuple[int, int | None, int, int, int]]:
        """``(text number, item, first word, words, edits)``: the best passage for each text and item."""
        if not self.items:
            return []
        # Texts are laid end to end, with gaps that no passage can cross.
        get, gap = self.vocabulary.get, int(self.lengths.max() + 3 * self.most.max()) + 8
        spoken = [[get(w, 0) for w in words(t)] for t in texts]
        begins = gap + np.cumsum([0, *(len(s) + gap for s in spoken)])
        laid = np.zeros(begins[-1] + gap, np.int32)
        for begin, ids in zip(begins.tolist(), spoken):
            laid[begin : begin + len(ids)] = ids
        seen = np.concatenate([[0], np.cumsum(laid > 0)])
        # Edits before a walk move the start; all starts within a block are compared at once.
        pairs = [np.zeros(0, np.int64)]
        for items, starts in self._agreeing(laid):
            for length, items, starts in self._sharing_words(laid, seen, items, starts):
                pairs.append(items * len(laid) + starts // (int(EDITS * length) + 1))
        items, blocks = np.divmod(np.unique(np.concatenate(pairs)), len(laid))
        best: dict[tuple[int, int | None], tuple[int, int, int]] = {}
        for number, begin, length, edits in self._compare(laid, items, blocks):
            text = int(np.searchsorted(begins, begin, side="right")) - 1
            key, found = (text, self.ids[number]), (edits, begin - int(begins[text]), length)
            best[key] = min(found, best.get(key, found))
        return [(text, item, first, length, edits) for (text, item), (edits, first, length) in best.items()]

    def _sharing_words(
        self, laid: np.ndarray, seen: np.ndarray, items: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By length of item: the pairs of item and start with enough of the item's words around them."""
        most, lengths = self.most[items], self.lengths[items]
        known = seen[starts + lengths + most] - seen[starts - most]
        enough = known >= lengths - most
        items, starts, lengths = items[enough], starts[enough], lengths[enough]
        for length in np.unique(lengths).tolist():
            own, most = lengths == length, int(EDITS * length)
            of, at = items[own], starts[own]
            around = laid[(at - most)[:, None] + np.arange(length + 2 * most)]
            shared = self.has_word[of[:, None], around % (1 << WORD_BITS)] & (around > 0)
            enough = shared.sum(axis=1) >= length - most
            yield length, of[enough], at[enough]

    def _compare(
        self, laid: np.ndarray, items: np.ndarray, blocks: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """``(item, start, words, edits)`` of the closest passage near each block, if it is close enough."""
        lengths = self.lengths[items]
        for length in np.unique(lengths).tolist():
            own, most = np.flatnonzero(lengths == length), int(EDITS * length)
            width = length + 3 * most
            for part in np.array_split(own, 1 + len(own) * width // WORDS_AT_ONCE):
                begin = blocks[part] * (most + 1) - most
                around = laid[begin[:, None] + np.arange(width)]
                wanted = np.stack([self.items[i] for i in items[part]]) if len(part) else np.zeros((0, length), np.int32)
                by_end = edit_distances(wanted, around, anywhere=True)
                ends = by_end.argmin(axis=1)
                for n in np.flatnonzero(by_end.min(axis=1) <= most).tolist():
                    end = int(ends[n])
                    back = edit_distances(wanted[n : n + 1, ::-1], around[n : n + 1, :end][:, ::-1], anywhere=False)
                    words_found = int(back.argmin())
                    yield int(items[part[n]]), int(begin[n]) + end - words_found, words_found, int(by_end[n, end])


def chunks(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` in parts of about ``WORDS_AT_ONCE`` words, each text whole."""
    sizes = texts.str.len().fillna(0).cumsum() // (6 * WORDS_AT_ONCE)
    return (chunk for _, chunk in texts.groupby(sizes.to_numpy()))


def passes(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """``(item_id, text)`` of all items with text, a bounded number at a time."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    count = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return ([tuple(row) for row in items.where(part == i).collect()] for i in range(count))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, edits)`` for every benchmark item found in a document.

    At most a fifth of an item's words may be edited; of several passages for
    the same item the closest and first is given.  Case and punctuation don't
    count.  Null and empty texts and items match nothing; documents and items
    without an id are searched like others, and repeated rows are each
    reported.  Items are sent to all tasks, a bounded number in each pass.
    """

    def one_pass(items: list[tuple[int | None, str]]) -> DataFrame:
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = ItemIndex(items)
            for batch in batches:
                ids = batch.doc_id.astype("Int64")
                for chunk in chunks(batch.text):
                    found = [(ids[chunk.index[text]], *passage) for text, *passage in index.search(chunk.tolist())]
                    columns = ["doc_id", "item_id", "first_word", "n_words", "edits"]
                    yield pd.DataFrame(found, columns=columns).astype("Int64")

        return in_small_batches(documents).select("doc_id", "text").mapInPandas(
            find, "doc_id long, item_id long, first_word long, n_words long, edits long"
        )

    return reduce(DataFrame.unionByName, map(one_pass, passes(benchmark)))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, exactly or nearly."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def holds_item(text: Column, items: list[tuple[int | None, str]]) -> Column:
    """Whether a text contains one of the items, exactly or nearly."""

    @pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items)
        for texts in batches:
            found = pd.Series(False, texts.index)
            for chunk in chunks(texts):
                found[chunk.index[[text for text, *_ in index.search(chunk.tolist())]]] = True
            yield found

    return holds(text)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, as they were.

    Each text is judged where it lies, so documents need no id and are not shuffled.
    """
    documents = in_small_batches(documents)
    for items in passes(benchmark):
        documents = documents.where(~holds_item(F.col("text"), items))
    return documents
