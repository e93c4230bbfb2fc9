import random

import numpy as np
import pytest

from remitlake.llm import contamination
from tests.llm.conftest import prose


def least_edits(item, text):
    """Fewest edits between the item and any stretch of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for a in item:
        last, row = row, [row[0] + 1]
        for j, b in enumerate(text):
            row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_finds_all_within_the_budget_and_none_beyond():
    rng = random.Random(3)
    items = [prose(12 + i, 100 + i) for i in range(6)]
    passages = contamination.Passages(list(range(6)), [contamination.letters(t.encode()) for t in items])
    for case in range(120):
        which = rng.randrange(6)
        chars = list(items[which])
        for _ in range(rng.randrange(len(chars) // 7)):
            at = rng.randrange(len(chars))
            chars[at: at + rng.choice([0, 1])] = rng.choice(["", "q", "é"])
        text = prose(rng.randrange(9), case) + " " + "".join(chars) + " " + prose(rng.randrange(9), case + 1)
        text = " ".join(text.split())
        found = {i: k for i, _, _, k in passages.search(contamination.letters(text.encode()))}
        edits = least_edits(items[which], text)
        assert found.get(which) == (edits if edits <= passages.edits[which] else None)


def test_short_passages_have_the_same_budget():
    """Made-up passages of 1 to 45 characters, with edits, against the full table."""
    rng = random.Random(8)
    items = ["".join(rng.choice("abcde ") for _ in range(n)).replace(" ", "x", n == 1) for n in range(1, 46)]
    items = [" ".join(t.split()) or "x" for t in items]
    indexes = contamination.by_width(items, [contamination.letters(t.encode()) for t in items], 1)
    assert sum(len(x.ids) for x in indexes) == len(items)
    for case in range(150):
        chars = list(rng.choice(items))
        for _ in range(rng.randrange(len(chars) // 8 + 1)):
            chars[rng.randrange(len(chars))] = rng.choice(["", "q", "é"])
        text = " ".join((prose(rng.randrange(4), case) + " " + "".join(chars) + " " + prose(rng.randrange(4), case + 1)).split())
        found = {x.ids[i] for x in indexes for i, *_ in x.search(contamination.letters(text.encode()))}
        assert found == {t for t in items if least_edits(t, text) <= contamination.edits_allowed(len(t))}


@pytest.mark.parametrize("turns", [1, 4])
def test_table(spark, documents, monkeypatch, turns):
    """With little room for passages they are searched in several turns."""
    items = [(1, prose(30, 1)), (2, prose(30, 2)), (2, prose(30, 2)), (3, None), (4, ""), (5, "short"), (None, prose(30, 3))]
    monkeypatch.setattr(contamination, "ITEM_BYTES", 1 << 20 if turns == 1 else 200)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = documents([(1, "x " + prose(30, 1).upper().replace(" ", "\n ") + " y", None, None), (2, prose(50, 9), None, None), (3, None, None, None),
                       (4, "", None, None), (5, prose(150_000, 8) + " " + prose(30, 1) + " z " + prose(30, 1), None, None),
                       (6, "short", None, None), (1, prose(30, 3), None, None)])
    got = sorted((r["doc_id"], r["item_id"] or 0, r["edits"]) for r in contamination.contaminated(table, benchmark).collect())
    assert got == [(1, 0, 0), (1, 1, 0), (5, 1, 0), (5, 1, 0)]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contaminated(documents([(1, "text", None, None)]), none).count() == 0
    assert contamination.contaminated(documents([]), spark.createDataFrame([(1, prose(30))], none.schema)).count() == 0


def test_alignment_gives_place_and_edits():
    text, item = (np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in ("abcdefghij the quack fox zz", "the quick fox"))
    assert contamination.align(item, text, 5, 16, 3) == (1, 11, 24)
    assert contamination.align(item, text, 5, 16, 0) is None
