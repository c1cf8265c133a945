"""Search for edited benchmark items, against a comparison of every item with every place.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from farebox.llm import decontamination

DRAW = random.Random(12)
WORDS = ["".join(DRAW.choices("abcdefghij", k=DRAW.randint(1, 7))) for _ in range(3000)]


def say(n: int) -> list[str]:
    """Words of which a few are very frequent, as in real texts."""
    return [WORDS[int(3000 * DRAW.random() ** 4)] for _ in range(n)]


def edited(item: list[str], share: float, kinds: str, within: int) -> list[str]:
    result = item.copy()
    for place in sorted(DRAW.sample(range(within), int(share * len(item))), reverse=True):
        kind = DRAW.choice(kinds)
        result[place : place + (kind != "i")] = [] if kind == "d" else say(1)
    return result


def closest(item: list[str], text: list[str]) -> int:
    """Fewest word edits between the item and any passage, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


@pytest.mark.parametrize("share", [0.1, 0.15, 0.2])
@pytest.mark.parametrize("length", [15, 32, 45, 90, 120])
def test_edited_items_are_found_wherever_the_edits_lie(length, share):
    items = [say(length) for _ in range(60)]
    index = decontamination.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    for kinds, within in (("r", length), ("rid", length), ("r", length * 7 // 10)):
        texts = [" ".join(say(20) + edited(item, share, kinds, within) + say(20)) for item in items]
        found = {(text, item) for text, item, *_ in index.search(texts)}
        assert sum((i, i) in found for i in range(60)) >= 57


def test_finds_equal_a_comparison_with_every_place():
    items = [say(n) for n in (1, 3, 6, 12, 18, 25, 25, 40)]
    texts = [say(60) for _ in range(12)]
    for text in texts[:9]:
        text[20:20] = edited(DRAW.choice(items[3:]), DRAW.choice([0, 0.2, 0.3]), "rid", 12)
    index = decontamination.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    found = {(text, item): edits for text, item, _, _, edits in index.search([" ".join(t) for t in texts])}
    distances = {(t, i): closest(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == {(t, i): edits for (t, i), edits in distances.items() if edits <= int(0.2 * len(items[i]))}


def test_rows_without_ids_and_repeated_ids(spark):
    first, second = " ".join(say(20)), " ".join(say(20))
    documents = spark.createDataFrame(
        [(None, first, "a"), (1, second, "b"), (1, second, "b"), (2, "", "c"), (3, None, "d"), (None, "x", "e")],
        "doc_id long, text string, items string",
    )
    benchmark = spark.createDataFrame(
        [(7, first), (7, second), (None, second), (8, None), (9, "")], "item_id long, text string"
    )
    found = [tuple(r) for r in decontamination.contaminated(documents, benchmark).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 7, 0, 20, 0), *[(1, 7, 0, 20, 0)] * 2, *[(1, None, 0, 20, 0)] * 2], key=str
    )
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert sorted(r["items"] for r in kept.collect()) == ["c", "d", "e"] and kept.columns == documents.columns
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == 6
