"""Token files against the tokenizer itself.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farebox.llm import token_coder, token_files

ODD_TEXTS = [
    None, "", " ", "  a  b", "a\n b", "a \nb", "a\n\n  b c d", "é x   y", "don't stop 's 12 3.5 ...", "end \n", "\n ",
    "a\t b  c", "<|endoftext|> x", "\x1c a \x1c b", "long " * 5000, "the same text", "the same text",
]


#: Characters at whose borders a tokenizer cuts in different ways, or not at all.
PIECES = [
    *"aBsé\u0416\xd7\u5b57\u0639\u0301\xb212'.,_ ", "'s", "'ll", "  ", *"\n\t\r\0\x1c\x7f\x85\xa0\u2003\u3000\u180e\u200b\u201d",
    "\U0001f600", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    library = pytest.importorskip("tokenizers")
    found = library.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def written(spark, tmp_path, documents):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, path, token_files.default_tokenizer_file())
    return token_files.read_token_files(spark, path)


def test_files_hold_the_ids_of_the_library_in_order(spark, tmp_path, tokenizer):
    rows = [(i, text, "kept") for i, text in enumerate(ODD_TEXTS)] + [(None, "without an id", "kept"), (-5, "first", "kept")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    found = written(spark, tmp_path, documents).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert [r.doc_id for r in found] == [None, -5, *range(len(ODD_TEXTS))]
    texts, start = dict((r[0], r[1]) for r in rows), 0
    for row in found:
        expected = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected
        assert (row.start, row.n_tokens) == (start, len(expected))
        start += len(expected)


def part_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_files.PartTokenizer(file.read())


def test_texts_are_cut_only_where_the_library_cuts(tokenizer):
    draw, parts = random.Random(3), part_tokenizer()
    for _ in range(20):
        texts = ["".join(draw.choices(PIECES, k=draw.randrange(9))) for _ in range(1_000)]
        ids, counts = parts.encode(pa.array(texts), 2)
        expected = [found.ids + [2] for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert counts.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]


def test_a_word_is_encoded_once_whatever_stands_around_it():
    words, parts = ["alpha", "beta", "gamma"], part_tokenizer()
    marks, gaps = [",", ".", " -"], ["\n", "\n\n", ": ", "!"]
    parts.encode(pa.array([f"{a}{m} {b}{g}{a}" for a in words for b in words for m in marks for g in gaps]), 2)
    assert set(parts.known) == {*words, *(f" {word}" for word in words), *marks, "\n", ":", "!"}


def test_repeated_ids_and_empty_tables(spark, tmp_path):
    documents = spark.createDataFrame([(1, "a"), (1, "b c"), (1, "a")], "doc_id long, text string")
    found = written(spark, tmp_path, documents).orderBy("start").collect()
    assert [r.doc_id for r in found] == [1, 1, 1] and [r.start for r in found][0] == 0
    assert sorted(r.n_tokens for r in found) == [2, 2, 3]
    assert written(spark, tmp_path / "none", documents.limit(0)).count() == 0


@pytest.mark.parametrize("count", [0, 1, 255, 257, 5000, 70_000])
def test_coded_ids_come_back(count, monkeypatch):
    monkeypatch.setattr(token_coder, "BLOCK_IDS", 30_000)
    draw = np.random.default_rng(count)
    for vocabulary in (2, 50_257):
        # Ids that partly repeat, so that all three predictions take part.
        ids = np.where(draw.random(count) < 0.5, np.arange(count) % 7 % vocabulary, draw.integers(0, vocabulary, count))
        data = b"".join(token_coder.encode_ids(ids, vocabulary))
        assert (token_coder.decode_ids(data, 0, len(data), vocabulary) == ids).all()


def test_repetition_is_learned_and_damage_noticed():
    ids = np.tile(np.random.default_rng(1).integers(0, 50_257, 500), 400)
    data = token_coder.encode_block(ids, 50_257)
    assert len(data) < len(ids) / 2
    for at in (40, len(data) // 2, len(data) - 3):
        damaged = bytearray(data)
        damaged[at] ^= 16
        with pytest.raises(token_coder.DamagedBlock):
            token_coder.decode_block(bytes(damaged), 0, 50_257)
    with pytest.raises(token_coder.DamagedBlock):
        token_coder.decode_block(data[:-40], 0, 50_257)
