import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitlake.llm import hmm
from tests.llm.conftest import prose


def test_forward_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    start, move, emit = rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 5, 3).T
    sequences = [[0, 3, 3, 1], [2], [4, 0, 1], [1, 1]]
    lengths = np.array([len(s) for s in sequences])
    got = hmm.forward(hmm.Model(start, move, emit), np.concatenate(sequences), np.cumsum(lengths) - lengths, lengths)
    for seq, score in zip(sequences, got):
        total = sum(start[p[0]] * emit[seq[0], p[0]] * math.prod(move[a, b] * emit[s, b] for a, b, s in zip(p, p[1:], seq[1:]))
                    for p in product(range(3), repeat=len(seq)))
        assert score == pytest.approx(math.log10(total))


def test_training_raises_the_likelihood():
    rng = np.random.default_rng(2)
    flat = np.concatenate([np.tile([1, 2, 1, 3], 50), np.tile([4, 5, 4, 4], 50)])
    starts, lengths = np.array([0, 200]), np.array([200, 200])
    model = hmm.Model.initial(np.full(6, 1 / 6), 2, 3)
    before = hmm.forward(model, flat, starts, lengths).sum()
    for _ in range(8):
        start, move, emit = hmm.expected_counts(model, flat, starts, lengths)
        assert start.sum() == pytest.approx(2, rel=1e-4) and emit.sum() == pytest.approx(400, rel=1e-4) and move.sum() == pytest.approx(398, rel=1e-4)
        emit = emit + 1e-3
        model = hmm.Model(start / start.sum(), (move + 1e-6) / (move + 1e-6).sum(1, keepdims=True), emit / emit.sum(0))
        now = hmm.forward(model, flat, starts, lengths).sum()
        assert now > before - 0.1
        before = now
    assert before > 0.6 * 400 * math.log10(1 / 6)


def test_counts_over_pieces_are_those_of_whole_texts():
    rng = np.random.default_rng(4)
    lengths = np.array([3000, 1, 512, 513, 40, 1999])
    flat, starts = rng.integers(0, 30, lengths.sum()), np.cumsum(lengths) - lengths
    model = hmm.Model.initial(rng.dirichlet([1] * 30), 4, 1)
    cut = hmm.pieces(starts, lengths)
    assert len(cut[0]) == 6 + 1 + 1 + 2 + 1 + 4 and cut[1].max() == hmm.SEGMENT + 2 * hmm.AROUND
    for whole, parts in zip(hmm.expected_counts(model, flat, starts, lengths), hmm.expected_counts(model, flat, *cut)):
        assert parts == pytest.approx(whole, rel=1e-3, abs=1e-2)


@pytest.mark.parametrize("lexicon", [hmm.LEXICON, 5])
def test_base_score_and_counts(documents, monkeypatch, lexicon):
    """A lexicon of five words sends nearly all words through the join instead."""
    monkeypatch.setattr(hmm, "LEXICON", lexicon)
    monkeypatch.setattr(hmm, "OWN", 4)
    monkeypatch.setattr(hmm, "END", 4 + hmm.SHARED)
    monkeypatch.setattr(hmm, "CLASSES", 5 + hmm.SHARED)
    texts = [prose(40, i) for i in range(12)] + [None, "", "The RIVER  unseen word " + "y" * 300, prose(3000, 5), "unseen unseen"]
    rows = documents([(i, t, None, None) for i, t in enumerate(texts)] + [(3, texts[3], None, None)])
    got = hmm.score_texts(rows, F.col("doc_id") % 4 == 2, passes=2).collect()
    train = [t for i, t in [*enumerate(texts), (3, texts[3])] if i % 4 != 2]
    counts = Counter(w.decode() for t in train for w in [*hmm.tokens((t or "").encode()), b"<end>"])
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(texts) + 1
    for r in got:
        found = [w.decode() for w in hmm.tokens((texts[r["doc_id"]] or "").encode())] + ["<end>"]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(found), sum(w in counts for w in found), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in found))
        assert r["score"] < 0


def test_model_beats_the_unigram_base_on_held_out_texts(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    got = hmm.score_texts(table, F.col("doc_id") % 7 == 2).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 0.97 * got[1]


def test_empty_tables(documents):
    assert hmm.score_texts(documents([]), F.lit(False), passes=1).count() == 0
    alone = hmm.score_texts(documents([(1, "all held out", None, None)]), F.lit(True), passes=1).first()
    assert (alone["n_tokens"], alone["n_known"], alone["train_tokens"], alone["base_score"]) == (4, 0, 0, 0.0)
