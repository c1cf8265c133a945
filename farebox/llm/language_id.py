"""Language identification by compression.

A text is compressed once per language, each time with a zstandard dictionary
of raw content in that language.  The language whose dictionary gives the
smallest result is the answer; when another one comes too close, the text is
rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from farebox.llm.common import bounded_sample, fold, in_small_batches
from farebox.sources.tables import read_table

#: Labelled texts taken per language, and characters used of each, to fill the dictionaries.
TEXTS_PER_LANGUAGE = 512
CHARACTERS_PER_TEXT = 2_000

#: Bytes of a language's dictionary for texts in general.  Longer texts are
#: compressed in blocks, so that the dictionary matters as much at their end.
DICTIONARY_BYTES, LEVEL, BLOCK_BYTES = 110_000, 5, 4_096

#: A short text compresses to a few bytes, too coarse to tell languages apart;
#: its sizes are summed over a panel of smaller dictionaries.
SHORT_BYTES, PANEL, PANEL_BYTES, PANEL_LEVEL = 256, 8, 15_000, 6

#: A text is rejected when the second language is within a share of the best size.
#: It is set from labelled texts, of which one in ``ASIDE`` and at most so many in
#: all are kept out of the dictionaries for that; with fewer than three languages it is fixed.
ASIDE, MOST_ASIDE, FIXED_MARGIN = 8, 1_000, 0.001

#: Rejecting a text in a learned language is as bad as accepting so many in others.
COST_OF_REJECTION = 10

UNDETERMINED = "und"

#: ASCII characters other than letters become spaces; they say nothing about the language.
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def normalised(text: str) -> bytes:
    """Lower-case words between single spaces, or nothing if ``text`` has no letter."""
    if not any(map(str.isalpha, text)):
        return b""
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()
    return b" %s " % b" ".join(words)


def dictionaries(labelled: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id") -> dict:
    """Raw content per language, from at most ``TEXTS_PER_LANGUAGE`` texts of each.

    The sample has a fixed bound, so it fits the driver whatever the number of
    labelled rows.  Rows without a language or text are left out.
    """
    rows = in_small_batches(labelled).where(F.col(text).isNotNull())
    rows = bounded_sample(rows, language, key, TEXTS_PER_LANGUAGE)
    content: dict[str, list[bytes]] = {}
    for row in rows.select(language, F.substring(text, 1, CHARACTERS_PER_TEXT), key).orderBy(key).collect():
        if words := normalised(row[1]):
            content.setdefault(row[0], []).append(words)
    return content


class Compressors:
    """Compressed sizes of a text under each language's dictionaries."""

    def __init__(self, content: dict[str, list[bytes]], margins: tuple[float, float] = (FIXED_MARGIN, FIXED_MARGIN)):
        self.margins = margins  # of short and of longer texts
        self.languages = sorted(content)
        self.whole = {k: self._compressor(content[k], DICTIONARY_BYTES, LEVEL) for k in self.languages}
        self.panel = {
            k: [self._compressor(content[k][i::PANEL] or content[k], PANEL_BYTES, PANEL_LEVEL) for i in range(PANEL)]
            for k in self.languages
        }

    @staticmethod
    def _compressor(texts: list[bytes], size: int, level: int) -> zstandard.ZstdCompressor:
        # Eight bytes are the least that zstandard takes as a dictionary.
        content = b" ".join(texts)[:size].ljust(8)
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=level)
        return zstandard.ZstdCompressor(dict_data=raw, level=level, write_content_size=False, write_dict_id=False)

    def sizes(self, words: bytes) -> list[float]:
        """Bytes per language, in the order of ``languages``."""
        if len(words) <= SHORT_BYTES:
            return [sum(len(c.compress(words)) for c in self.panel[k]) / PANEL for k in self.languages]
        blocks = [words[i : i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)]
        return [float(sum(map(len, map(self.whole[k].compress, blocks)))) for k in self.languages]

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether it is rejected."""
        words = normalised(text or "")
        if not words or not self.languages:
            return UNDETERMINED, 0.0, True
        sizes = self.sizes(words)
        best = min(sizes)
        # As if each byte saved made the language e times as likely; ties go to the first name.
        score = 1 / sum(math.exp(best - s) for s in sizes)
        second = sorted(sizes)[1] if len(sizes) > 1 else math.inf
        margin = self.margins[len(words) > SHORT_BYTES]
        return self.languages[sizes.index(best)], score, second - best < margin * best


def rejection_margins(content: dict[str, list[bytes]]) -> tuple[float, float]:
    """The margins, for short and for longer texts, that best tell learned languages from others.

    Texts kept out of the dictionaries are measured twice: against all
    languages, and without their own, as if it had not been learned.
    """
    if len(content) < 3:
        return FIXED_MARGIN, FIXED_MARGIN
    compressors = Compressors({k: [t for i, t in enumerate(v) if i % ASIDE] or v for k, v in content.items()})
    lead = lambda sizes: (sorted(sizes)[1] - min(sizes)) / min(sizes)
    margins = []
    for short in (True, False):
        learned, others = [], []
        for number, language in enumerate(compressors.languages):
            for text in content[language][::ASIDE][: max(1, MOST_ASIDE // len(content))]:
                if short or len(text) > SHORT_BYTES:
                    sizes = compressors.sizes(text[:SHORT_BYTES] if short else text)
                    learned.append(lead(sizes))
                    others.append(lead(sizes[:number] + sizes[number + 1 :]))
        wrong = lambda m: COST_OF_REJECTION * sum(x < m for x in learned) + sum(x >= m for x in others)
        margins.append(min([FIXED_MARGIN, *(x + 1e-6 for x in sorted(others))], key=wrong))
    return margins[0], margins[1]


def identify(text: Column, content: dict[str, list[bytes]]) -> Column:
    """``struct<lang, score, rejected>`` for each whole text.

    Nearly all texts in languages that were not learned are rejected.
    ``lang`` is ``und`` and the row is rejected when the text is null, has no
    letter, or no language was learned.
    """

    margins = rejection_margins(content)

    @pandas_udf("lang string, score double, rejected boolean")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = Compressors(content, margins)
        for texts in batches:
            yield pd.DataFrame([compressors.identify(t) for t in texts], columns=["lang", "score", "rejected"])

    return language(text)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    content = dictionaries(documents.where(~F.col("held_out")))
    found = documents.select("doc_id", "held_out", identify(F.col("text"), content).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language is clear, as they were; it learns from those that name theirs."""
    content = dictionaries(documents)
    found = documents.withColumn("_language", identify(F.col("text"), content))
    return found.where(~F.col("_language.rejected")).drop("_language")
