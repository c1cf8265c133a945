"""Runs of words that repeat with a period, found by matching parts of a text within it.

A run is a stretch of words in which the word one period further on is always
the same, long enough to hold the period several times, and not longer to
either side.  Its words after the first period are repetition.

Texts are laid end to end and their suffixes sorted by doubling, which also
gives, for every block of 1, 2, 4 ... words, the suffixes that start with it.
Blocks taken at regular places ask for their next occurrence in the window that
follows: the least place, beyond their own, among these suffixes, which a
wavelet tree over the suffix array answers.  The distance is the only period
that a run around the block can have.  Blocks in progression that agree on it
are joined and extended word by word, which settles the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from farebox.llm.common import in_small_batches

#: A run has this many words at least, and holds its period this many times.
SHORTEST, TIMES = 6, 4

#: Bytes of text that are searched together, unless one text is longer.
TEXT_AT_ONCE = 2_000_000

#: Places between two blocks of the same size, for small blocks; larger ones stand half their size apart.
SPACING = 4


class WaveletTree:
    """Whole numbers from 0 to n - 1 in any order, for questions about ranges of places.

    Each level holds one bit of every number, packed into 64-bit words with the
    count of ones before each word.
    """

    def __init__(self, numbers: np.ndarray):
        self.levels = []
        for bit in range(len(numbers).bit_length() - 1, -1, -1):
            ones = (numbers >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(numbers) - int(ones.sum())))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    @staticmethod
    def ones(packed: np.ndarray, before: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many ones stand before each place of a level."""
        word = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(packed[word] & mask)

    def next_above(self, start: np.ndarray, stop: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of at least ``least`` in each range of places, or -1."""
        below, low, high = np.zeros_like(start), start, stop
        for bit, packed, before, zeros in self.levels:
            ones_low, ones_high = self.ones(packed, before, low), self.ones(packed, before, high)
            up = (least >> bit & 1).astype(bool)
            below += up * (high - low - ones_high + ones_low)
            low, high = np.where(up, zeros + ones_low, low - ones_low), np.where(up, zeros + ones_high, high - ones_high)
        exists = below < stop - start
        found, low, high, left = np.zeros_like(start), start, stop, np.where(exists, below, 0)
        for bit, packed, before, zeros in self.levels:
            ones_low, ones_high = self.ones(packed, before, low), self.ones(packed, before, high)
            smaller = high - low - ones_high + ones_low
            up = left >= smaller
            left = left - up * smaller
            found |= up.astype(np.int64) << bit
            low, high = np.where(up, zeros + ones_low, low - ones_low), np.where(up, zeros + ones_high, high - ones_high)
        return np.where(exists, found, -1)


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of ``words``, and the blocks to ask about.

    For each block size there are the places of blocks, and the range of the
    suffix array that starts with the same words; blocks that occur once are
    left out.
    """
    count = len(words)
    rank, asked = np.zeros(count + 1, np.int64), []
    places, keys, first_slot = np.arange(count), words, np.zeros(count, np.int64)
    size = 1
    while len(places):
        # Places that start with the same words stand together; sort each such group by the words that follow.
        order = np.argsort(keys, kind="stable") if size == 1 else np.lexsort((keys, first_slot))
        places, keys, first_slot = places[order], keys[order], first_slot[order]
        index = np.arange(len(places))
        new_group = np.append(True, first_slot[1:] != first_slot[:-1])
        slot = first_slot + index - np.maximum.accumulate(new_group * index)
        changes = np.flatnonzero(new_group | np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(changes, len(places)))
        first_slot = np.repeat(slot[changes], sizes)
        rank[places] = first_slot + 1  # 0 stands for the end of all texts
        shared = np.repeat(sizes > 1, sizes)
        places, first_slot, sizes = places[shared], first_slot[shared], np.repeat(sizes, sizes)[shared]
        here = places % max(SPACING, size // 2) == 0
        asked.append((size, places[here], first_slot[here], first_slot[here] + sizes[here]))
        keys = rank[np.minimum(places + size, count)]
        size *= 2
    suffixes = np.empty(count, np.int64)
    suffixes[rank[:-1] - 1] = np.arange(count)
    return suffixes, asked


def matching(words: np.ndarray, place: np.ndarray, step: int, period: np.ndarray, width: int) -> np.ndarray:
    """How many words from ``place`` on, in direction ``step``, equal those a period before or after."""
    matched, open_ = np.zeros_like(place), np.arange(len(place))
    while len(open_):
        at = place[open_, None] + step * (matched[open_, None] + np.arange(width))
        other = at - step * period[open_, None]
        # The first and last entry of ``words`` occur nowhere else and stand for all places beyond the ends.
        same = words[np.clip(at, -1, len(words) - 2) + 1] == words[np.clip(other, -1, len(words) - 2) + 1]
        length = np.where(same.all(1), width, np.argmin(same, 1))
        matched[open_] += length
        open_ = open_[length == width]
    return matched


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of each run, by start and period.

    ``words`` are whole numbers from 0; those of different texts must differ.
    """
    found = [np.zeros((3, 0), np.int64)]
    if len(words) >= SHORTEST:
        suffixes, asked = sorted_suffixes(words)
        tree = WaveletTree(suffixes)
        fenced = np.concatenate([[-1], words, [-2]])
        for size, place, start, stop in asked:
            period = tree.next_above(start, stop, place + 1) - place
            # Other periods are seen by blocks of another size.
            near = (period > size // 2) & (period <= size)
            place, period = place[near], period[near]
            if not len(place):
                continue
            order = np.lexsort((place, period))
            place, period = place[order], period[order]
            apart = (np.diff(period) != 0) | (np.diff(place) > size)
            first, last = np.append(True, apart), np.append(apart, True)
            start, stop, period = place[first], place[last] + size + period[last], period[first]
            width = max(SPACING, size // 2)
            start = start - matching(fenced, start - 1, -1, period, width)
            stop = stop + matching(fenced, stop, 1, period, width)
            long = stop - start >= np.maximum(SHORTEST, TIMES * period)
            found.append(np.stack([start, stop - start, period])[:, long])
    start, length, period = np.unique(np.concatenate(found, axis=1)[[0, 2, 1]], axis=1)[[0, 2, 1]]
    return start, length, period


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and where each text begins and the last one ends."""
    split = pc.ascii_split_whitespace(texts)
    bounds = split.offsets.to_numpy().astype(np.int64)
    words = split.flatten()
    # Blanks around a text leave empty words.
    real = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(real), np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[bounds - bounds[0]]


def collapse(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of each text, and its words without their repetition.

    Words are separated by ASCII white space; ``runs`` have ``start``, counted
    in words from 0, ``length`` and ``period``, in the order of start and
    period.  ``collapsed`` joins the remaining words with single spaces.  A
    null text has no words.  Every row is treated by itself, so ids may be
    null or repeated; other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            ends = np.cumsum(pc.binary_length(texts).to_numpy()) // TEXT_AT_ONCE
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(ends)) + 1, [len(texts)]]).tolist()
            for first, last in zip(cuts, cuts[1:]):
                if first < last:
                    yield answer(batch.column("doc_id").slice(first, last - first), texts.slice(first, last - first))

    def answer(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        words, bounds = split_words(texts)
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        start, length, period = find_runs(np.repeat(np.arange(len(texts)), np.diff(bounds)) << 32 | numbers)
        owner = np.searchsorted(bounds, start, "right") - 1
        repeated = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeated, start + period, 1)
        np.add.at(repeated, start + length, -1)
        kept = np.cumsum(repeated[:-1]) == 0
        kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        runs = pa.StructArray.from_arrays(
            [pa.array(start - bounds[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"]
        )
        run_bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
        kept_words = pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(kept)))
        columns = [doc_ids, pa.ListArray.from_arrays(run_bounds, runs), pc.binary_join(kept_words, " ")]
        return pa.record_batch(columns, ["doc_id", "runs", "collapsed"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return in_small_batches(texts).mapInArrow(search, schema)


def run_digests(documents: DataFrame) -> DataFrame:
    """For each document its number of runs, the one that repeats most often, and digests of all runs and of what remains.

    Of runs that repeat equally often the first counts, and then the one with
    the shortest period; without a run its columns are null.
    """
    more_often = lambda run, other: run["length"] * other["period"] > other["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more_often(run, best), run).otherwise(best))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    found = collapse(documents).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", lambda run: F.concat(line(run), F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
