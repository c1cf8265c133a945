"""Token ids of documents in compact binary files, and their way back.

Documents are put in ascending order of their ids, each task encodes the texts
of one range of them, and Spark writes what the task makes as one file.  A file
holds records, each followed by a line feed: a head, the ids and token counts
of some documents, and blocks of their token ids as :mod:`farebox.llm.token_coder`
codes them.  Each block can be read, and checked, without the others.  The last
record of a file is the number of token ids in it, as eight big-endian bytes.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from farebox.llm.common import in_small_batches
from farebox.llm.token_coder import decode_ids, encode_ids
from farebox.session import run_folder
from farebox.sources.tables import read_table

#: Marks a record, and gives its documents, token ids, vocabulary size and bytes of index and of blocks.
RECORD_HEAD = struct.Struct("<4sIQIIQ")
RECORD_MARK = b"TOK1"

#: Bytes of text whose documents share a record, if they are shorter than that.
TEXT_AT_ONCE = 8_000_000

#: Parts of texts that a worker remembers besides those of one batch; some 200 MB.
REMEMBERED = 1_000_000

#: The token that ends each document.
END_TOKEN = 2

#: Kinds of bytes.  Next to an unclear one no text is cut; of others it is only known that they aren't blank.
UNCLEAR, OTHER, LETTER, DIGIT, MARK, APOSTROPHE, BREAK, SPACE = range(8)

#: What may lie between two bytes: the start of a part always, before the last blank of several, or after that.
INSIDE, CUT, LAST_BLANK, AFTER_BREAK = range(4)

#: Characters of several bytes that are blank, or no letters in spite of their first byte.
UNCLEAR_CHARACTERS = [c.encode() for c in map(chr, range(0x80, 0x10000)) if c.isspace() or c in "\u180e\xd7\xf7"]


def kind_of(byte: int) -> int:
    if byte >= 0x80:  # the first bytes of Latin and Cyrillic letters, or any other
        return LETTER if 0xC3 <= byte <= 0xC9 or byte in (0xD0, 0xD1) else OTHER
    character = chr(byte)
    if character in " '":
        return SPACE if character == " " else APOSTROPHE
    if character in "\t\n\v\f\r":
        return BREAK
    if character.isalnum():
        return LETTER if character.isalpha() else DIGIT
    return MARK if character.isprintable() else UNCLEAR


def between(one: int, two: int) -> int:
    """What lies between two neighbouring bytes of these kinds."""
    if UNCLEAR in (one, two) or one == SPACE and two < BREAK:
        return INSIDE
    if two >= BREAK:
        return LAST_BLANK if one >= BREAK else CUT
    if one == BREAK:
        return AFTER_BREAK
    # An apostrophe may belong to the letters behind it, as in "don't".
    alike = one == two or {one, two} == {MARK, APOSTROPHE} or (one, two) == (APOSTROPHE, LETTER)
    return INSIDE if alike or OTHER in (one, two) else CUT


KINDS = bytes(map(kind_of, range(256)))
LETTER_STARTS = bytes(byte >= 0x80 and KINDS[byte] == LETTER for byte in range(256))
BETWEEN = bytes(between(pair >> 3, pair & 7) for pair in range(64)) + bytes(192)


def part_bounds(data: bytes, texts: np.ndarray) -> np.ndarray:
    """Where parts of the texts start that the tokenizer encodes on their own, and the end.

    ``texts`` holds the same for the texts, which follow each other in ``data``.
    The tokenizer cuts before and behind each run of letters, of digits, of marks
    and of blanks, but leaves a single space, or the last one of several blanks,
    with what follows.  Where that is not certain from a few bytes, a part goes on.
    """
    others = data.translate(None, bytes(range(0x80)))
    for character in UNCLEAR_CHARACTERS:
        if character in others:
            data = data.replace(character, bytes(len(character)))
    kinds = np.frombuffer(bytearray(data.translate(KINDS)), np.uint8)
    if others:
        np.copyto(kinds[1:], LETTER, where=np.frombuffer(data.translate(LETTER_STARTS), bool)[:-1])
    found = np.zeros(len(data) + 1, np.uint8)
    found[1:-1] = np.frombuffer((kinds[:-1] << 3 | kinds[1:]).tobytes().translate(BETWEEN), np.uint8)
    found[texts] = CUT
    at = np.flatnonzero(found == LAST_BLANK)
    after = kinds.take(at + 1, mode="clip")
    text_ends = texts.take(np.searchsorted(texts, at, "right"))
    found[at[(after == UNCLEAR) | (after >= BREAK) | (at + 1 == text_ends)]] = INSIDE
    at = np.flatnonzero(found == AFTER_BREAK)
    found[at[kinds.take(at - 2, mode="clip") == UNCLEAR]] = INSIDE
    return np.flatnonzero(found)


class PartTokenizer:
    """Token ids of texts, with each distinct part of them encoded once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.known: dict[str, bytes] = {}  # the token ids of parts, four bytes each

    def tokens(self, parts: list[str]) -> list[bytes]:
        """The token ids of distinct parts, after encoding those that are new."""
        found = list(map(self.known.get, parts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            new = [parts[i] for i in missing]
            encoding = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoding.ids, np.int32).tobytes()
            ends = (4 * np.cumsum(np.bincount(encoding.word_ids, minlength=len(new)))).tolist()
            for i, part, start, stop in zip(missing, new, [0, *ends], ends):
                self.known[part] = found[i] = ids[start:stop]
        return found

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, each followed by ``end``, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
        starts = part_bounds(data, bounds)
        parts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        parts = parts.dictionary_encode()
        tokens = self.tokens(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        tokens.append(np.int32(end).tobytes())
        text_ends = np.searchsorted(starts, bounds[1:])
        order = np.insert(parts.indices.to_numpy(), text_ends, len(tokens) - 1)
        _, offsets, ids = pa.array(tokens, pa.large_binary()).take(pa.array(order)).buffers()
        stops = np.frombuffer(offsets, np.int64)[text_ends + np.arange(1, len(texts) + 1)] // 4
        return np.frombuffer(ids, np.int32, stops[-1]), np.diff(stops, prepend=0)


@lru_cache(maxsize=1)
def part_tokenizer(definition: str) -> PartTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return PartTokenizer(definition)


def record(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray, vocabulary: int) -> bytes:
    """Documents and their token ids as bytes."""
    known = np.asarray(doc_ids.is_valid())
    index = known.tobytes() + doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes() + counts.astype("<i8").tobytes()
    index, blocks = zlib.compress(index, 1), b"".join(encode_ids(ids, vocabulary))
    return RECORD_HEAD.pack(RECORD_MARK, len(counts), len(ids), vocabulary, len(index), len(blocks)) + index + blocks


def read_records(data: bytes) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The document ids, token counts and token ids of each record of a file."""
    at = 0
    while data.startswith(RECORD_MARK, at):
        _, documents, tokens, vocabulary, index_size, block_size = RECORD_HEAD.unpack_from(data, at)
        at += RECORD_HEAD.size
        index = zlib.decompress(data[at : at + index_size])
        known = np.frombuffer(index, bool, documents)
        doc_ids, counts = np.frombuffer(index, "<i8", 2 * documents, documents).reshape(2, documents)
        at += index_size
        ids = decode_ids(data, at, at + block_size, vocabulary)
        if len(ids) != tokens:
            raise ValueError("a record lacks some of its blocks")
        yield pa.array(doc_ids, mask=~known), counts, ids
        at += block_size + 1
    if data and at + 9 != len(data):
        raise ValueError("the file doesn't end where its records do")


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end: int = END_TOKEN
) -> None:
    """Write the token ids of ``text`` of all documents to new files below ``path``.

    Each document ends with the token ``end``.  Documents are in ascending order
    of ``doc_id`` over all files, in the order of their part numbers; those
    without an id come first, and those that share one follow each other in
    no fixed order.  A null text counts as empty.  Other columns are not read.
    A folder that exists already is refused.
    """
    spark = documents.sparkSession
    definition = spark.read.text(tokenizer_file, wholetext=True).first().value

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = part_tokenizer(definition)
        total = 0

        def packed(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal total
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids, counts = tokenizer.encode(table.column("text").chunk(0), end)
            total += len(ids)
            return row(record(table.column("doc_id").chunk(0), counts, ids, tokenizer.vocabulary))

        row = lambda data: pa.record_batch([pa.array([data], pa.binary())], ["data"])
        waiting, size = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                size += batch.nbytes
            if size >= TEXT_AT_ONCE:
                yield packed(waiting)
                waiting, size = [], 0
        if waiting:
            yield packed(waiting)
        if total:
            yield row(struct.pack(">Q", total))

    rows = in_small_batches(documents).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
    )
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "data binary").select(F.col("data").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files below ``path``: ``doc_id, start, n_tokens, token_ids``.

    ``start`` counts the token ids of all documents before it.  ``token_ids``
    are little-endian unsigned 32-bit integers.  A damaged file is an error.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(
        F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("part"), "content"
    )
    total = F.conv(F.hex(F.expr("substring(content, length(content) - 8, 8)")), 16, 10).cast("long")
    # One narrow row for each file, however many documents it holds.
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("part", total.alias("total")).select("part", F.coalesce(before, F.lit(0)).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column("start").to_pylist(), batch.column("content")):
                for doc_ids, counts, ids in read_records(content.as_py()):
                    ends = np.cumsum(counts)
                    bounds = pa.array(np.concatenate([[0], 4 * ends]), pa.int64())
                    tokens = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(counts), [None, bounds.buffers()[1], pa.py_buffer(ids.tobytes())]
                    )
                    starts = pa.array(start + ends - counts)
                    columns = [doc_ids, starts, pa.array(counts), tokens]
                    found = pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
                    for at in range(0, len(counts), 1_000):
                        some = found.slice(at, 1_000)
                        yield some.set_column(3, "token_ids", some.column(3).cast(pa.binary()))
                    start += len(ids)

    return files.join(F.broadcast(offsets), "part").mapInArrow(decode, "doc_id long, start long, n_tokens long, token_ids binary")


def token_file_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and read them back.

    Returns each document's place among all token ids, how many it has with its
    end token, and a checksum of them.
    """
    path = run_folder(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file or default_tokenizer_file())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def default_tokenizer_file() -> str:
    """The tokenizer definition in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), "byte_bpe_50k.json")
