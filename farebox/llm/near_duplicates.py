"""Near duplicates: an exact Jaccard join of documents on their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  Shingles are put in one order, rare ones first;
linked sets then share a shingle within the first quarter of either.  Documents
with the same number of shingles and the same prefix form one group, and only
groups are compared through an index of prefixes.  Groups that share a shingle
and pass the length and position filters are expanded into their members, whose
whole sets are compared.  Most unrelated texts that share a phrase have few other
common shingles in their prefixes; too few to be similar, so they are not compared.

Documents that are already connected need no comparison among themselves, so
a first round compares each document with the first one of its index entries,
and a second one only what is still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from farebox.llm.common import in_small_batches, joined_by_id, materialised
from farebox.llm.components import connected_components
from farebox.sources.tables import read_table

#: Words of a shingle; a shorter text is one shingle.
SHINGLE_WORDS = 5

#: Least similarity of linked documents, as a fraction.
SIMILAR = (3, 4)

#: Counters over which shingles are hashed to estimate their frequency.  They
#: only set the order of the shingles; any order gives the same links.
COUNTERS, COUNTERS_PER_ROW = 2**19, 2**14

#: Words a worker remembers the hash of; bounds its memory.
REMEMBERED_WORDS = 500_000

#: Tasks over which the comparisons with one document are spread at most.
HUB_PARTS = 64


class WordHashes(dict):
    """Word -> its 64-bit hash, computed when the word is first met."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


class Shingler:
    """Shingle sets of texts as sorted 64-bit hashes."""

    FACTORS = np.array(
        [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64
    )

    def __init__(self):
        self.known = WordHashes()

    def __call__(self, text: str | None) -> np.ndarray:
        """The distinct shingles of a text in ascending order."""
        found = np.sort(self.all(text))
        return found[np.append(True, found[1:] != found[:-1])] if len(found) else found

    def all(self, text: str | None) -> np.ndarray:
        """Every shingle as it comes.  ASCII white space separates words; A-Z count as lower case."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE_WORDS, len(words))
        if not width:
            return hashes
        count = len(words) - width + 1
        mixed = np.full(count, width, np.uint64)
        for i in range(width):
            mixed += hashes[i : i + count] * self.FACTORS[i]
            mixed ^= mixed >> np.uint64(29)
        return mixed * self.FACTORS[0]


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64) % COUNTERS


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """How many shingles fall on each of ``COUNTERS`` counters, over all of ``texts``.

    Each task sends its counters once and they are added up before the driver
    gets them, so the result has the same few megabytes for any corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, total = Shingler(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                found = [shingler.all(text) for text in batch.text.iloc[begin : begin + 500]]
                total += np.bincount(slots(np.concatenate(found)), minlength=COUNTERS)
        rows = total.reshape(-1, COUNTERS_PER_ROW)
        yield pd.DataFrame({"part": range(len(rows)), "counts": [r.astype("<i4").tobytes() for r in rows]})

    def add(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS_PER_ROW, np.int64)
        for batch in rows:
            for counts in batch.counts:
                total += np.frombuffer(counts, "<i4")
        yield pd.DataFrame({"part": [key[0]], "counts": [total.tobytes()]})

    parts = texts.select("text").mapInPandas(count, "part int, counts binary").groupBy("part")
    rows = parts.applyInPandas(add, "part int, counts binary").collect()
    total = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), np.int64)
    for row in rows:
        total[row.part] = np.frombuffer(row.counts, np.int64)
    return total.ravel()


def prefix(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The shingles of a set, rare ones first, of which any similar set has at least one in its own prefix."""
    part, whole = SIMILAR
    length = len(shingles) - -(-len(shingles) * part // whole) + 1
    return shingles[np.lexsort((shingles, frequencies[slots(shingles)]))][:length]


def outlines(documents: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Size and digests of each document's set and prefix; equal digests mean equal sets and prefixes."""

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler(text) for text in batch.text]
            yield pd.DataFrame({
                "doc_id": batch.doc_id,
                "n_shingles": [len(s) for s in sets],
                "whole": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "start": [xxhash.xxh3_128_digest(prefix(s, frequencies).tobytes()) if len(s) else b"" for s in sets],
            })

    return documents.select("doc_id", "text").mapInPandas(
        outline, "doc_id long, n_shingles long, whole binary, start binary"
    )


def prefix_index(leaders: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``(shingle, group_id, size, position)`` for every shingle of the prefixes of ``leaders``."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.iloc[begin : begin + 500]
                sets = [shingler(text) for text in part.text]
                starts = [prefix(s, frequencies) for s in sets]
                lengths = [len(s) for s in starts]
                yield pd.DataFrame({
                    "shingle": np.concatenate(starts).view(np.int64),
                    "group_id": np.repeat(part.doc_id.to_numpy(np.int64), lengths),
                    "size": np.repeat([len(s) for s in sets], lengths).astype(np.int32),
                    "position": np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]),
                })

    return leaders.select("doc_id", "text").mapInPandas(index, "shingle long, group_id long, size int, position int")


def can_link(entry: str, other: str) -> Column:
    """Whether two sets whose entries are for the first shingle that both prefixes have can be similar enough.

    Of the set whose prefix ends first, all shingles that both sets share lie
    behind its prefix or are common to both prefixes.
    """
    part, whole = SIMILAR
    size, position, common = (F.col(f"{entry}.{name}") for name in ("size", "position", "common"))
    other_size, other_position, other_common = (F.col(f"{other}.{name}") for name in ("size", "position", "common"))
    behind = F.ceil(F.greatest(size, other_size) * part / whole) - 1
    shared = F.least(size - position, other_size - other_position, F.least(common, other_common) + behind)
    lengths = F.least(size, other_size) * whole >= F.greatest(size, other_size) * part
    return lengths & (shared * (part + whole) >= (size + other_size) * part)


def verified(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose whole sets are similar enough.

    The text of ``b`` is sent to where ``a`` is, once for each pair; pairs with
    the same ``a`` are spread over several tasks and read one after another.
    """
    part = F.pmod(F.xxhash64("b"), F.lit(HUB_PARTS)).alias("part")
    asked = pairs.select(F.col("b").alias("doc_id"), F.col("a").alias("hub"), part)
    hubs = asked.select(F.col("hub").alias("doc_id"), "hub", "part").distinct()
    texts = joined_by_id(documents.select("doc_id", "text"), asked.unionByName(hubs), "doc_id")
    texts = texts.repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("doc_id") != F.col("hub"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, hub, own = Shingler(), None, np.zeros(0, np.uint64)
        part, whole = SIMILAR
        for batch in batches:
            linked = []
            for doc_id, at, text in zip(batch.doc_id, batch.hub, batch.text):
                shingles = shingler(text)
                if doc_id == at:
                    hub, own = at, shingles
                elif at == hub:
                    both = len(np.intersect1d(own, shingles, assume_unique=True))
                    if both * whole >= part * (len(own) + len(shingles) - both):
                        linked.append((at, doc_id))
            yield pd.DataFrame(linked, columns=["a", "b"], dtype=np.int64)

    return texts.select("doc_id", "hub", "text").mapInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document of ``documents(doc_id, text)``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Null and empty texts have no shingle and link with nothing.
    Rows that repeat an id belong to one document only if their texts agree;
    ids must not be null.
    """
    frequencies = shingle_frequencies(in_small_batches(documents))
    outline = materialised(outlines(documents, frequencies))
    # Documents with equal sets are one class, and classes with equal prefixes and sizes one group.
    classes = outline.where("n_shingles > 0").groupBy("whole", "start", "n_shingles")
    classes = materialised(classes.agg(F.min("doc_id").alias("class_id")))
    groups = classes.groupBy("start", "n_shingles").agg(F.min("class_id").alias("group_id"))
    leaders = joined_by_id(documents, materialised(groups.select(F.col("group_id").alias("doc_id"))), "doc_id")
    members = materialised(classes.join(groups, ["start", "n_shingles"]).select("group_id", "class_id"))

    found = F.count("*").over(Window.partitionBy("shingle"))
    shared = prefix_index(leaders, frequencies).withColumn("_n", found).where("_n > 1").drop("_n")
    # How many shingles of its prefix a group has in common with any others.
    shared = shared.withColumn("common", F.count("*").over(Window.partitionBy("group_id")).cast("int"))
    entries = materialised(shared.join(members, "group_id").drop("group_id"))

    first = entries.groupBy("shingle").agg(F.min(F.struct("class_id", "size", "position", "common")).alias("f"))
    pairs = entries.alias("e").join(first, "shingle").where(can_link("f", "e"))
    pairs = pairs.select(F.col("f.class_id").alias("a"), F.col("e.class_id").alias("b"))
    pairs = pairs.unionByName(members.select(F.col("group_id").alias("a"), F.col("class_id").alias("b")))
    compared = materialised(pairs.where("a != b").distinct())
    links = materialised(verified(documents, compared))
    components = connected_components(links)

    rest = materialised(still_apart(entries, members, components).join(compared, ["a", "b"], "left_anti"))
    more = materialised(verified(documents, rest))
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    named = classes.join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    named = named.select("whole", F.coalesce("component", "class_id").alias("component_id"))
    return outline.join(named, "whole", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def still_apart(entries: DataFrame, members: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that may be similar and lie in different components so far."""
    component = components.select(F.col("id").alias("class_id"), "component")
    labelled = lambda rows: rows.join(component, "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id")
    )

    def apart(rows: DataFrame, key: str, fits: Column) -> DataFrame:
        entry = Window.partitionBy(key)
        mixed = labelled(rows).withColumn("_mixed", F.min("component").over(entry) != F.max("component").over(entry))
        mixed = materialised(mixed.where("_mixed").drop("_mixed"))
        return (
            mixed.alias("x")
            .join(mixed.alias("y"), F.col(f"x.{key}") == F.col(f"y.{key}"))
            .where((F.col("x.component") != F.col("y.component")) & (F.col("x.class_id") < F.col("y.class_id")) & fits)
            .select(F.col("x.class_id").alias("a"), F.col("y.class_id").alias("b"))
        )

    return apart(entries, "shingle", can_link("x", "y")).unionByName(apart(members, "group_id", F.lit(True))).distinct()


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_first_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each component of near duplicates: that of the smallest id.

    Documents without words are no copies of each other and all stay, as do
    rows without an id.
    """
    known = documents.where(F.col("doc_id").isNotNull())
    kept = near_duplicates(known).where("doc_id = component_id").select("doc_id").distinct()
    first = joined_by_id(known, kept, "doc_id").select(*documents.columns)
    if not known.groupBy("doc_id").count().where("count > 1").isEmpty():
        first = first.dropDuplicates(["doc_id"])
    return first.unionByName(documents.where(F.col("doc_id").isNull()))
