import re

import numpy as np
import pytest

from remitlake.llm import near_dups
from tests.llm.conftest import prose


def shingles(text):
    words = [w for w in re.split("[\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Component ids and set sizes by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    first = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return sorted((rows[i][0], len(sets[i]), first[root[i]]) for i in range(len(rows)))


def edited(text, every, shift=0):
    """The text with some words replaced, so copies differ from it and from each other."""
    return " ".join(f"edit{shift}" if (i + shift * 13) % every == 0 else w for i, w in enumerate(text.split()))


def check(documents, rows):
    got = near_dups.near_duplicates(documents([(i, t, None, None) for i, t in rows])).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == expected(rows)
    kept = [r["component_id"] for r in got if r["kept"]]
    assert len(kept) == len(set(kept)) == len({r["component_id"] for r in got})


def test_equals_all_pairs(documents):
    base = prose(200, 1)
    rows = [(i, prose(5 + i * 7, i)) for i in range(40)] + [(100 + i, base) for i in range(60)]
    rows += [(200 + i, edited(base, 30 + 10 * (i % 12), i)) for i in range(80)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "two words"), (304, "Two  WORDS"), (305, "two"), (306, prose(30_000, 3))]
    check(documents, rows)


@pytest.mark.parametrize("name, most", [("BLOCK", 8), ("BLOCK_ITEMS", 1000)])
def test_large_buckets_are_compared_in_blocks(documents, monkeypatch, name, most):
    monkeypatch.setattr(near_dups, name, most)
    monkeypatch.setattr(near_dups, "FEW", 3)
    base = prose(150, 2)
    check(documents, [(i, edited(base, 18 + i % 40, i)) for i in range(90)])


def test_real_rows(spark, documents, data_root):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    check(documents, rows)


def test_repeated_rows_and_empty_table(documents):
    got = near_dups.near_duplicates(documents([(1, prose(9), None, None)] * 3)).collect()
    assert sorted((r["component_id"], r["kept"]) for r in got) == [(1, False), (1, False), (1, True)]
    assert near_dups.near_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("share", [0.3, 0.75, 0.9])
def test_signatures_estimate_similarity(share):
    rng, found = np.random.default_rng(1), []
    for _ in range(60):
        a, b = rng.integers(0, 2**63, (2, 400)).astype(np.uint64)
        common = round(800 * share / (1 + share))
        found.append((near_dups.signature(a) == near_dups.signature(np.concatenate([a[:common], b[common:]]))).mean())
    assert np.mean(found) == pytest.approx(share, abs=0.02)
