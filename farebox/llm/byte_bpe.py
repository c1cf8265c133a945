"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a byte string has exactly one token that can end its encoding:
the one that merging would also leave next to the last token of the shorter
prefix.  Keeping that token for each prefix encodes a string of any length in
linear time, makes appending exact, and lets an edit re-encode only the bytes
near it.  Texts are first cut by the split pattern; each piece is encoded on
its own and the pieces met before are remembered.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from farebox.llm.common import in_small_batches
from farebox.sources.tables import read_table

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of a generation and pairs of tokens that a worker remembers; they bound its memory.
REMEMBERED_PIECES = 200_000
REMEMBERED_PAIRS = 2_000_000

#: Bytes of text that a worker cuts into pieces before it encodes them.
TEXT_AT_ONCE = 4_000_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank file at ``path``: a Base64 token and its rank on each line."""
    lines = spark.read.text(path).where("value != ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in lines)}


class Merges:
    """Which tokens may stand next to each other, given the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.start = max(ranks.values()) + 1  # stands for the start of a piece
        by_ending: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                by_ending.setdefault(token[-3:], {2, 1}).add(len(token))
        #: The lengths, longest first, that a token ending in these three bytes can have.
        self.lengths = {ending: tuple(sorted(found, reverse=True)) for ending, found in by_ending.items()}
        self.pairs: dict[int, bool] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """``data`` after merging the neighbours of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, self.start), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.start:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def adjoin(self, left: int, right: int) -> bool:
        """Whether merging leaves the tokens ``left`` and ``right`` side by side as they are."""
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs.clear()
        both = [self.tokens[t] for t in (left, right) if t != self.start]
        known = self.pairs[left * (self.start + 1) + right] = self.merge(b"".join(both)) == both
        return known

    def extend(self, data: bytes, last: list[int], stop: int) -> None:
        """Add to ``last`` the last token of each prefix of ``data`` up to ``stop`` bytes.

        ``last[n]`` is the token that ends the encoding of the first n bytes;
        exactly one token fits behind the last token of the prefix before it.
        """
        ranks, pairs, lengths, width, tokens = self.ranks, self.pairs, self.lengths, self.start + 1, self.tokens
        for end in range(len(last), stop + 1):
            for length in lengths.get(data[end - 3 : end], (2, 1)) if end > 2 else (2, 1):
                if length <= end and (token := ranks.get(data[end - length : end])) is not None:
                    before = last[end - length]
                    fits = pairs.get(before * width + token)
                    if fits or fits is None and self.adjoin(before, token):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for the byte {data[end - 1]}")


class PrefixEncoding:
    """The encoding of one piece that can be appended to and edited in place."""

    def __init__(self, merges: Merges, data: bytes = b""):
        self.merges = merges
        self.data = b""
        self.last = [merges.start]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what was known of the shorter prefixes stays."""
        self.data += more
        self.merges.extend(self.data, self.last, len(self.data))

    def become(self, data: bytes) -> None:
        """Encode ``data`` instead, keeping the prefixes it has in common with the present bytes."""
        kept = len(commonprefix((self.data, data)))
        self.data = data
        del self.last[kept + 1 :]
        self.merges.extend(data, self.last, len(data))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:stop]`` and encode again near the edit.

        Once as many prefixes in a row as the longest token has bytes end in
        the same tokens as before, all later ones do too and are taken over.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[: start + 1]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self.merges.extend(self.data, self.last, end)
            same = same + 1 if end > start + len(new) and self.last[end] == old[end - shift] else 0
            if same >= self.merges.longest:
                self.last += old[end - shift + 1 :]
                break

    def ids(self) -> list[int]:
        """The tokens from the last to the first, turned round."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.merges.tokens[self.last[end]])
        return found[::-1]


class PieceIds:
    """Token ids of the pieces of texts, as little-endian 32-bit integers.

    Pieces met for the first time are encoded in alphabetical order, so that
    each takes over the prefixes it shares with the one before.  Known pieces
    are kept in two generations: when the newer is full it becomes the older,
    from which pieces still in use come back.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        if len(self.known) > REMEMBERED_PIECES:
            self.older, self.known = self.known, {}
        ranks, shared = self.merges.ranks, PrefixEncoding(self.merges)
        for piece in sorted(p for p in pieces if p not in self.known):
            ids = self.older.get(piece)
            if ids is None:
                data = piece.encode("utf-8", "surrogateescape")
                if data in ranks:  # a piece that is itself a token stays whole
                    ids = ranks[data].to_bytes(4, "little")
                else:
                    shared.become(data)
                    ids = b"".join([t.to_bytes(4, "little") for t in shared.ids()])
            self.known[piece] = ids

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are given as their pieces."""
        self.learn(set().union(*texts))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of each text, packed as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  Texts are whole, of any
    length; bytes that are not UTF-8 are encoded as they are.
    """
    pattern = regex.compile(SPLIT_PATTERN)

    @pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = PieceIds(ranks)
        for texts in batches:
            packed, waiting, size = [], [], 0
            for text in texts:
                waiting.append(pattern.findall(text.decode("utf-8", "surrogateescape")))
                size += len(text)
                if size > TEXT_AT_ONCE:
                    packed += known.encode(waiting)
                    waiting, size = [], 0
            yield pd.Series(packed + known.encode(waiting), dtype=object)

    return ids(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for; null ids give no bytes."""

    @pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in ranks.items()}
        for packed in batches:
            yield pd.Series([b"".join(map(tokens.__getitem__, np.frombuffer(p, "<u4").tolist())) for p in packed])

    return data(F.coalesce(ids, F.lit(b"")))


def encode_texts(documents: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``documents`` with the packed token ids of ``text`` in column ``ids``.

    Rows are neither added nor dropped; a column that already has the name in
    ``ids`` is replaced.
    """
    ranks = read_ranks(documents.sparkSession, rank_file)
    return in_small_batches(documents).withColumn(ids, encode(F.col(text), ranks))


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    ranks = read_ranks(spark, rank_file or default_rank_file())
    documents = in_small_batches(read_table(spark, folder, "documents"))
    packed = documents.select("doc_id", encode(F.col("text"), ranks).alias("ids"))
    return packed.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def default_rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names, for every node to read."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), "byte_bpe_50k.tiktoken")
