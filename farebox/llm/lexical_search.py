"""The documents that rank highest for the words of a query, by sequential reads.

Every word of a query has a list of the documents that hold it, highest impact
first.  A search reads all lists of a query from the top and knows, for each
document, what it has scored so far and the most it can still reach, as no
later entry of a list exceeds the next one.  It goes on until the best
documents, their order and their scores are settled, and never looks a
document up.

Spark first reduces the documents to counts of the queries' words.  Tasks then
build and search the lists of some documents each, and the best of all tasks
are ranked once more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from farebox.llm.common import in_small_batches
from farebox.session import run_folder
from farebox.sources.tables import read_table

#: Queries whose words are sent to all tasks at once; more take further passes over the documents.
QUERIES_AT_ONCE = 5_000

#: Documents, and entries of their lists, that a task searches at once.
DOCUMENTS_IN_LISTS, ENTRIES_IN_LISTS = 65_536, 4_000_000

#: Entries of each list that the first read takes; every further one takes four times as many.
FIRST_READ = 256

#: Bytes of a text by what they are for words: letters in lower case, digits and all beyond ASCII stay.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower()
)


def words(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def word_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, words, counts``: how often each document with a word has those of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [words(text) for text in batch.column("text").to_pylist()]
            length = np.array([len(text) for text in texts], np.int64)
            found = np.fromiter(
                (number for text in texts for number in map(vocabulary.get, text, repeat(-1))), np.int64, length.sum()
            )
            key = np.repeat(np.arange(len(texts)) * len(vocabulary), length) + found
            key, counts = np.unique(key[found >= 0], return_counts=True)
            text, number = np.divmod(key, max(len(vocabulary), 1))
            bounds = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            columns = [
                batch.column("doc_id"),
                pa.array(length),
                pa.ListArray.from_arrays(bounds, pa.array(number, pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
            ]
            yield pa.record_batch(columns, ["doc_id", "length", "words", "counts"]).filter(pa.array(length > 0))

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return in_small_batches(texts).mapInArrow(count, "doc_id long, length long, words array<int>, counts array<int>")


def collection_counts(counted: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents, words in all of them, and documents that hold each of the ``size`` words of the queries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(size, np.int64)
        for batch in batches:
            holders += np.bincount(batch.column("words").flatten().to_numpy(), minlength=size)
        number = np.flatnonzero(holders)
        yield pa.record_batch([pa.array(number), pa.array(holders[number])], ["word", "holders"])

    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    found = counted.select("words").mapInArrow(count, "word long, holders long").groupBy("word").agg(F.sum("holders"))
    holders = np.zeros(size, np.int64)
    for word, number in found.collect():  # at most one row for each word of the queries
        holders[word] = number
    return documents, length, holders


class ImpactLists:
    """For each word, the documents that hold it and what it adds to their scores, highest first."""

    def __init__(self, doc_ids: np.ndarray, document: np.ndarray, word: np.ndarray, share: np.ndarray, weights: np.ndarray):
        order = np.argsort(word << 20 | (1 << 20) - 1 - share)
        self.doc_ids, self.document = doc_ids, document[order]
        self.impact = share[order] * weights[word[order]]
        self.bounds = np.searchsorted(word[order], np.arange(len(weights) + 1))

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above zero, and their scores."""
        ends = self.bounds[query + 1]
        at = self.bounds[query]
        query_lists = np.flatnonzero(ends > at)
        at, ends = at[query_lists], ends[query_lists]
        scored = np.zeros(len(self.doc_ids), np.int64)
        read = np.zeros((len(self.doc_ids), len(at)), bool)
        bounds = np.zeros(len(at), np.int64)
        open_, size = np.arange(len(self.doc_ids)), FIRST_READ
        while True:
            for number, (start, end) in enumerate(zip(at.tolist(), ends.tolist())):
                stop = min(start + size, end)
                documents = self.document[start:stop]
                scored[documents] += self.impact[start:stop]
                read[documents, number] = True
                bounds[number] = self.impact[stop] if stop < end else 0
                at[number] = stop
            size *= 4
            lower = scored[open_]
            upper = lower + (~read[open_] @ bounds if bounds.any() else 0)
            # A document that can only equal the k-th score may still win by its id.
            least = max(1, np.partition(lower, -k)[-k]) if len(open_) >= k else 1
            kept = upper >= least
            open_, lower, upper = open_[kept], lower[kept], upper[kept]
            if (lower == upper).all():
                first = np.lexsort((self.doc_ids[open_], -lower))[:k]
                return open_[first], lower[first]


def search_pass(documents: DataFrame, queries: dict[int, set[bytes]], k: int, folder: str) -> DataFrame:
    """The best ``k`` documents of each task for a bounded number of queries."""
    vocabulary = {word: number for number, word in enumerate(sorted(set().union(*queries.values())))}
    asked = [(query_id, np.array(sorted(map(vocabulary.get, held)), np.int64)) for query_id, held in queries.items()]
    word_counts(documents, vocabulary).write.parquet(folder)
    counted = documents.sparkSession.read.parquet(folder)
    number, length, holders = collection_counts(counted, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * held + 1))) for held in holders.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            held = table.column("words").chunk(0)
            count = table.column("counts").chunk(0).flatten().to_numpy().astype(np.int64)
            size = 10 + 90 * table.column("length").to_numpy() * number // length
            document = np.repeat(np.arange(len(table)), held.value_lengths().to_numpy())
            share = 1_000_000_000 * count // (1000 * count + 8 * size[document])
            doc_ids = table.column("doc_id").to_numpy()
            lists = ImpactLists(doc_ids, document, held.flatten().to_numpy().astype(np.int64), share, weights)
            found = [(query_id, *lists.best(query, k)) for query_id, query in asked]
            return pa.record_batch(
                [
                    pa.array(np.repeat([query_id for query_id, _, _ in found], [len(best) for _, best, _ in found]), pa.int64()),
                    pa.array(doc_ids[np.concatenate([best for _, best, _ in found])]),
                    pa.array(np.concatenate([scores for _, _, scores in found])),
                ],
                ["item_id", "doc_id", "score"],
            )

        waiting, documents, entries = [], 0, 0
        for batch in batches:
            if batch.num_rows and asked:
                waiting.append(batch)
                documents += batch.num_rows
                entries += len(batch.column("words").flatten())
            if documents >= DOCUMENTS_IN_LISTS or entries >= ENTRIES_IN_LISTS:
                yield answer(waiting)
                waiting, documents, entries = [], 0, 0
        if waiting:
            yield answer(waiting)

    ranked = counted.where(F.col("doc_id").isNotNull() & (F.size("words") > 0))
    return ranked.mapInArrow(search, "item_id long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each query.

    ``documents`` have ``doc_id`` and ``text``, ``queries`` have ``item_id`` and
    ``text``; other columns are not read.  Each word of a query counts once; a
    word scores more the rarer it is among documents, the more often a document
    has it, and the shorter the document is.  Equal scores rank by ``doc_id``.
    Documents without any word don't count.  Those without an id count among
    all, but are not returned; documents that share an id are ranked one by
    one.  Queries that share an id are one query; those without an id or a
    word, and those whose words no document holds, return nothing.
    """
    asked = queries.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    passes = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    folder = run_folder(documents.sparkSession, "word_counts")

    def one_pass(number: int) -> DataFrame:
        held: dict[int, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect():
            held.setdefault(row.item_id, set()).update(words(row.text))
        return search_pass(documents, held, k, f"{folder}/{number}")

    found = reduce(DataFrame.unionByName, map(one_pass, range(passes)))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 10)
