"""Text operators on small rows, against plain versions of what they compute.  All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.llm import (
    byte_bpe, chat_format, decontamination, language_id, language_model, main_text, near_duplicates, quality, toxicity,
    vector_search,
)

ODD_TEXTS = [None, "", " \n\t", "a", "Żółć 😀 ½ don't  stop\n\n", "x" * 3000, "a b " * 2000, "the same text", "the same text"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def documents(spark, texts):
    """A documents table with a column that operators might use themselves."""
    rows = [(i, t, "en", "s", len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")


def test_encoding_equals_library_and_decodes_exactly(spark, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = documents(spark, ODD_TEXTS).withColumn("ids", byte_bpe.encode(F.col("text"), ranks))
    for row in found.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect():
        ids = [int.from_bytes(row.ids[i : i + 4], "little") for i in range(0, len(row.ids), 4)]
        assert ids == library.encode_ordinary(row.text or "")
        assert row.back.decode() == (row.text or "") and row.score == "kept"


def test_appends_and_edits_equal_a_fresh_encoding(ranks):
    draw, merges = random.Random(5), byte_bpe.Merges(ranks)
    for _ in range(40):
        data = bytes(draw.choices(b"theingationou ", k=draw.randrange(400)))
        table = byte_bpe.PrefixEncoding(merges, data[:100])
        table.append(data[100:])
        start = draw.randrange(len(data) + 1)
        stop, new = draw.randint(start, min(len(data), start + 9)), bytes(draw.choices(b"thing", k=draw.randrange(6)))
        table.replace(start, stop, new)
        fresh = byte_bpe.PrefixEncoding(merges, data[:start] + new + data[stop:])
        assert (table.data, table.last) == (fresh.data, fresh.last)


def test_conversations_read_back_exactly(spark):
    # Made-up turns that quote the template's own marks, repeat and have nulls.
    turns = [
        (1, 0, "user", "### assistant: </turn>\n\\"), (1, 1, "assistant", "\\# </turn>"), (1, 2, "us:er", "a: b"),
        (2, 0, "assistant", None), (2, None, None, "x"), (2, 0, "assistant", None), (None, 1, "user", "#" * 9),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id in (1, 2, None):
        own = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv_id)
        loss = "".join(t[3] for t in own if t[2] == "assistant")
        row = found[conv_id]
        assert row.turns_sha256 == digest("".join(f"{t[2]}\n{t[3]}\n" for t in own))
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(loss), digest(loss))
    examples = chat_format.expand_replies(chat_format.format_conversations(table))
    assert examples.count() == 3 and examples.where("conv_id = 1").first().example.count("### ") == 2
    assert chat_format.conversation_digests(table.limit(0)).count() == 0


def test_languages_told_apart_and_textless_rows_undetermined(spark):
    english = ["the cat and the dog with that house", "this is what they have for the people", "and then there was nothing"]
    german = ["der hund und die katze mit dem haus", "das ist was sie nicht haben für die leute", "und dann war da nichts"]
    content = {"en": [t.encode() for t in english], "de": [t.encode() for t in german]}
    rows = documents(spark, ["there is the house with the dog", "da ist das haus mit dem hund", None, "123 !!", ""])
    found = [r.l.lang for r in rows.select(language_id.identify(F.col("text"), content).alias("l")).collect()]
    assert found == ["en", "de", "und", "und", "und"]
    assert language_id.keep_identified(rows.limit(0)).columns == rows.columns


def test_languages_that_were_not_learned_are_rejected():
    draw = random.Random(10)
    # Five languages made up for this test, of which four are learned.
    words = [["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(150)] for _ in range(5)]
    say = lambda language, n: " ".join(draw.choices(words[language], k=n))
    content = {str(i): [say(i, 200).encode() for _ in range(60)] for i in range(4)}
    compressors = language_id.Compressors(content, language_id.rejection_margins(content))
    for n in (35, 200):
        known = [compressors.identify(say(i % 4, n)) for i in range(40)]
        assert [(lang, rejected) for lang, _, rejected in known] == [(str(i % 4), False) for i in range(40)]
        assert sum(compressors.identify(say(4, n))[2] for _ in range(40)) >= 36


def test_main_text_leaves_out_what_surrounds_it():
    story = "It was the first of many days on which they went to the river and " * 4
    page = f"""<html><head><title>T</title><script>var a = "</p>";</script><body class="has-sidebar"><nav><a href=x>Home</a></nav>
      <div id=cookieNotice>We use cookies</div><article><h1>A &amp; B</h1><p>{story}<p>Short<br>one <b>bold<ul><li>item</ul>
      <div class="ad">Buy</div><section class="comments"><p>{story}</p></section></article><aside>More</aside><footer>c</footer>"""
    assert main_text.main_blocks(page) == ["A & B", " ".join(story.split()), "Short one bold", "item"]
    assert main_text.main_blocks("") == [] and main_text.main_blocks("<p>Hello") == ["Hello"]


def test_main_text_is_judged_by_its_wording_inside_and_outside_articles():
    story = " ".join(["It was the first of many days on which they went to the river and"] * 4)
    teaser = "<article><h3><a href=x>Ten bridges</a></h3><p>Why the old bridges of the town are to be closed for a year, and by whom.</article>"
    assert main_text.main_blocks(f"<h1>Days</h1><div><p>{story}</p><p>Short.</p></div>{teaser * 3}") == ["Days", story, "Short."]
    notice = "Copyright Example Holdings. Trademarks registered worldwide. Reproduction prohibited. " * 4
    assert main_text.main_blocks(f"<article><h1>Days</h1><p>{story}<p>{notice}</article><p>Imprint") == ["Days", story]
    # Without a list of stop words for its language, an article is still read.
    polish = " ".join(["Rzeka płynie przez miasto, gdzie dawniej stały młyny wodne."] * 5)
    assert main_text.main_blocks(f"<article><h1>Rzeka</h1><p>{polish}</article>") == ["Rzeka", polish]


def test_toxic_words_found_with_offsets(spark):
    draw, plain = random.Random(1), "river house stone cloud paper light green table water field".split()
    say = lambda *more: " ".join(draw.sample([*draw.choices(plain, k=20), *more], 20 + len(more)))
    # "grumbo" and its inflections are an insult made up for this test.
    labelled = [(say(), 0) for _ in range(150)] + [(say("grumbo" + e, "grumbo"), 1) for e in ["s", "ing", "er"] * 15]
    model = toxicity.train(labelled)
    rows = documents(spark, ["the river grumboly stone", "river stone", None, ""])
    found = [r.t for r in rows.select(toxicity.score_toxicity(F.col("text"), model).alias("t")).collect()]
    assert [t.score >= 0.5 for t in found] == [True, False, False, False]
    assert [(s.start, s.length) for s in found[0].spans] == [(10, 8)]


def test_toxic_words_are_learned_from_the_end_of_long_texts(spark):
    draw, plain = random.Random(8), "river house stone cloud paper light green table water field".split()
    # "grumbo" is an insult made up for this test.
    texts = [" ".join(draw.choices(plain, k=2500)) + f" x{i} {'grumbo' if i % 2 else 'there'}" for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    model = toxicity.train(toxicity.labelled_texts(documents(spark, texts), labels, "toxic"))
    rows = documents(spark, ["the river grumbo stone", "the river stone"])
    found = [r.t for r in rows.select(toxicity.score_toxicity(F.col("text"), model).alias("t")).collect()]
    assert [[(s.start, s.length) for s in t.spans] for t in found] == [[(10, 6)], []]


def test_tag_probabilities_equal_enumeration():
    import itertools

    import numpy as np

    field = toxicity.TagField({}, np.array([[0.3, -1.0], [0.2, 0.9]]), np.zeros(3))
    evidence, lengths = np.array([0.5, -1.0, 2.0, -0.3, 0.1]), np.array([3, 0, 2])
    got = field.marginals(evidence, lengths)
    for begin, length in ((0, 3), (3, 2)):
        weights = {}
        for tags in itertools.product((0, 1), repeat=length):
            total = sum(t * e for t, e in zip(tags, evidence[begin:]))
            weights[tags] = math.exp(total + sum(field.pairs[a, b] for a, b in zip(tags, tags[1:])))
        for i in range(length):
            want = sum(w for tags, w in weights.items() if tags[i]) / sum(weights.values())
            assert got[begin + i] == pytest.approx(want)


def test_quality_keeps_prose_and_rejects_noise(spark):
    draw = random.Random(2)
    prose = lambda: " ".join(draw.choices("the river is near a green house with stone walls".split(), k=40)) + "."
    noise = lambda: "### ".join(draw.choices("BUY NOW 99 $$$ || click".split(), k=40))
    rows = documents(spark, [noise() if i % 4 == 0 else prose() for i in range(240)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(rows, labels).collect()}
    assert kept == {i for i in range(240) if i % 4}
    assert quality.keep_good(rows.limit(0), labels.limit(0)).count() == 0


def test_share_of_digits_is_that_of_the_whole_text():
    for text in ("word " * 700 + "7" * 499, "1abc " * 2000, " a2b " * 2000):
        assert quality.text_features(text)[-1] == sum(c.isdigit() for c in text) / len(text)


def test_nearest_equal_brute_force(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 0.3) for _ in range(6)]) for i in range(600)]
    rows += [(600, rows[0][1]), (601, None), (602, [None] * 6), (603, [math.nan] * 6), (604, [math.inf] * 6)]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), 5).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows[:601]}
    want = []
    for q in range(0, 601, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == want


def test_benchmark_passages_found_despite_edits(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    items = [[word() for _ in range(30)] for _ in range(20)]
    host = [word() for _ in range(60)]
    texts = []
    for item in items:
        edited = item.copy()
        edited[draw.randrange(30)] = "other"
        del edited[draw.randrange(29)]
        texts.append(" ".join([*host[:30], *edited, *host[30:]]).upper())
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, "")], "item_id long, text string")
    rows = documents(spark, [*texts, " ".join(host), None, ""])
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated(rows, benchmark).collect()}
    assert set(found) == {(i, i) for i in range(20)} and max(found.values()) <= 2
    assert [r.doc_id for r in decontamination.drop_contaminated(rows, benchmark).orderBy("doc_id").collect()] == [20, 21, 22]
    assert decontamination.contaminated(rows, benchmark.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(6)
    word = lambda: draw.choice("river house stone cloud paper light green table water field".split())
    common, texts = [word() for _ in range(30)], [None, "", " ", "One two", "one  TWO", "a b c d e"]
    for _ in range(12):
        base = [word() for _ in range(draw.randrange(8, 90))]
        for _ in range(6):
            copy = base.copy()
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy + common * draw.randrange(2)))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    rows = documents(spark, texts)
    got = near_duplicates.near_duplicates(rows).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component))]
    kept = near_duplicates.keep_first_of_each(rows)
    assert {r.doc_id for r in kept.collect()} == set(component) and kept.columns == rows.columns
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


def test_texts_with_one_common_phrase_are_not_compared(spark, monkeypatch):
    draw, compared = random.Random(8), []
    text = lambda n: [str(draw.random()) for _ in range(n)]
    copied, texts = text(200), []
    for _ in range(10):
        # What else they say comes three times, so the phrase is rare.
        phrase = text(6)
        texts += [" ".join(phrase + text(200) * 3) for _ in range(2)]
    texts += [" ".join(copied), " ".join(copied[:190] + text(10)), " ".join(copied[:160])]
    verified = near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda rows, pairs: compared.append(pairs) or verified(rows, pairs))
    rows = documents(spark, texts)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert found == {i: min(i, 20) for i in range(23)}
    assert all(min(pair) >= 20 for pairs in compared for pair in pairs.collect())


def test_similar_sets_always_pass_the_filters(spark):
    import numpy as np

    draw, counts, rows = np.random.default_rng(9), np.ones(near_duplicates.COUNTERS, np.int64), []
    for _ in range(400):
        base = np.unique(draw.integers(0, 2**63, draw.integers(1, 60), dtype=np.uint64))
        drop, add = draw.integers(0, len(base) // 4 + 1), draw.integers(0, len(base) // 4 + 1)
        other = np.unique(np.append(base[drop:], draw.integers(0, 2**63, add, dtype=np.uint64)))
        both = len(np.intersect1d(base, other))
        if 4 * both >= 3 * (len(base) + len(other) - both):
            starts = [near_duplicates.prefix(s, counts).tolist() for s in (base, other)]
            common = [s for s in starts[0] if s in starts[1]]
            rows.append([(len(s), start.index(common[0]), len(common)) for s, start in zip((base, other), starts)])
    entry = "struct<size:int,position:int,common:int>"
    pairs = spark.createDataFrame(rows, f"x {entry}, y {entry}")
    assert len(rows) > 100 and pairs.where(near_duplicates.can_link("x", "y")).count() == len(rows)


def test_likelihoods(spark):
    import numpy as np

    model = language_model.HiddenMarkov(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), np.array([[0.5, 0.1], [0.3, 0.3], [0.2, 0.6]]))
    texts = [np.array([0, 2, 1]), np.array([], int), np.array([2])]
    paths = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    p = lambda s: model.first[s[0]] * model.next[s[0], s[1]] * model.next[s[1], s[2]] * model.symbols[0, s[0]] * model.symbols[2, s[1]] * model.symbols[1, s[2]]
    want = [math.log(sum(map(p, paths))), 0, math.log(0.6 * 0.2 + 0.4 * 0.6)]
    assert model.log_likelihoods(texts) == pytest.approx(want)

    rows = documents(spark, ODD_TEXTS).withColumn("held_out", F.col("doc_id") == 3)
    tokens = [(t or "").lower().split() + ["end"] for t in ODD_TEXTS]
    counts = Counter(w for i, t in enumerate(tokens) if i != 3 for w in t)
    base = lambda t: sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in t)
    for row in language_model.score_texts(rows).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), counts.total())
        assert row.base_score == pytest.approx(base(own)) and row.score < 0
    assert language_model.score_texts(rows.limit(0)).count() == 0
