import math
import re
from collections import Counter

import pytest

from remitlake.llm import jobs, ranked
from remitlake.sources.tables import read_table


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def expected(documents, items, k=20):
    """Every document scored for every item, in plain Python."""
    counted = [(i, c) for i, text in documents if (c := terms(text))]
    n, length, df = len(counted), sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    rows = []
    for item, text in items:
        asked, scored = terms(text), []
        for i, c in counted:
            m = 75 + 25 * c.total() * n // length
            score = sum(r * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, r in asked.items() if t in c)
            scored += [(-score, i is None, i or 0, i)] if score > 0 else []
        rows += [(item, rank + 1, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored, key=lambda s: s[:3])[:k])]
    return sorted(rows, key=str)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_ranked_documents_equal_scoring_everything(spark, data_root, table):
    folder = f"{data_root}/{table}"
    documents = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, folder, "benchmark").distinct().collect()]
    assert sorted(map(tuple, jobs.ranked_documents(spark, folder).collect()), key=str) == expected(documents, items)


def test_blocks_bundles_ties_and_empty_texts(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(ranked, "BUNDLE_ITEMS", 2)
    texts = [f"common {'rare' if i % 11 == 0 else 'usual'} w{i % 5} {'x ' * (i % 7)}" for i in range(120)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(500, "rare common")] * 3 + [(None, "rare common"), (600, None), (601, ""), (602, "?! -")]
    items = [(1, "Rare rare w3"), (2, "common USUAL"), (3, None), (4, "nowhere"), (5, "w1 w2, w3"), (None, "x rare")]
    asked = spark.createDataFrame([(*r, 1) for r in [*items, items[0]]], "item_id long, text string, term int")
    table = documents([(i, t, None, "s") for i, t in rows])
    assert sorted(map(tuple, ranked.rank(table, asked, k=5).collect()), key=str) == expected(rows, items, 5)
    assert ranked.rank(table.where("false"), asked).count() == 0
    assert ranked.rank(table, asked.where("false")).count() == 0
