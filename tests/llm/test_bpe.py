import os
import random
import sys
from hashlib import sha256

import numpy as np
import pytest

from remitlake.config import prepare
from remitlake.llm import bpe, jobs
from remitlake.sources.tables import read_table

# Made-up pieces whose tokens depend on what stands beside them.
MIXED = ["aaab", "the and 'll'd's ", "é́éñ", "日本語", "1234", "!?'s..''", "<|endoftext|>", "각", "J̌", "👍🏽", " \n\t  "]


def vocabulary(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_joined_pieces_equal_the_whole(name):
    tokenizer = bpe._loaded(vocabulary(name))
    encode, chance = bpe.part_encoder(tokenizer), random.Random(5)
    for _ in range(400):
        some = chance.sample(MIXED, 3)
        text = "".join(chance.choice(chance.choice(some)) for _ in range(chance.randint(1, 400)))
        starts = bpe.halved(text, chance.randint(3, 50))
        parts = [encode(text, a, b) for a, b in zip(starts, [*starts[1:], len(text)])]
        assert bpe.join_all(text, parts, encode).ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_one_by_one_equal_the_whole(name):
    tokenizer, chance = bpe._loaded(vocabulary(name)), random.Random(6)
    words = bpe.WordEncoder(tokenizer, limit=500)
    latin = [*map(chr, range(256)), "The", "END", "'S", "'ll", "<|ENDOFTEXT|>", "<|endoftext|>", ". ", "  "]
    for i in range(400):
        texts = ["".join(chance.choice(latin if i % 2 else [*MIXED, " ", " ", "\u00a0", "\u0301"]) for _ in range(chance.randint(0, 30))) for _ in range(9)]
        whole = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)] == whole


def test_texts_of_any_length_encode_as_the_tokenizer_does(spark, documents):
    words = vocabulary("word_bpe_49k.json")
    texts = [None, "", " ", "Two words", "Two words", "x" * 5000, "ab" * 3000 + " end", "ab" * 3000 + " end",
             "<|endoftext|>" * 300, "".join(MIXED) * 50]
    rows = [(i if i != 3 else None, text, None, "s") for i, text in enumerate(texts)]
    tokens = bpe.encode(documents(rows), "text", words, ["doc_id", "row", "size", "key"], piece=100)
    found = bpe.decode(tokens, "ids", words, ["doc_id", "ids", "row", "key"]).collect()
    tokenizer = bpe._loaded(words)
    expected = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text, *_ in rows}
    assert len(found) == len(rows)
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == expected[r.doc_id]
        assert r.decoded == tokenizer.decode(expected[r.doc_id], skip_special_tokens=False)
        assert (r.row, r.key) == ("x", [2])
    assert bpe.encode(documents(rows).where("false"), "text", words, ["doc_id"]).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_document_tokens_equal_the_tokenizer(spark, data_root, table):
    folder, tokenizer = f"{data_root}/{table}", bpe._loaded(vocabulary("word_bpe_49k.json"))
    expected = []
    for r in read_table(spark, folder, "documents").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(map(tuple, jobs.document_tokens(spark, folder).collect())) == sorted(expected)


class Counting:
    """A tokenizer that counts the texts it encodes."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_words_are_encoded_many_at_a_time():
    tokenizer = Counting(bpe._loaded(vocabulary("word_bpe_49k.json")))
    words, chance = bpe.WordEncoder(tokenizer), random.Random(7)
    texts = [" ".join("".join(chance.choices("abcdeé'-1", k=8)) + chance.choice(["", ",", "."]) for _ in range(100)) for _ in range(20)]
    texts += ["a|b | c", "|", "||", ""]
    tokenizer.texts = 0
    found = words.encode(texts)
    assert tokenizer.texts < 200
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_remembered_words_stay_within_the_limit():
    limit, chance = 1 << 20, random.Random(8)
    words = bpe.WordEncoder(bpe._loaded(vocabulary("word_bpe_49k.json")), limit)
    for _ in range(30):
        words.encode(["often " + " ".join("".join(chance.choices("abcdefgh", k=8)) for _ in range(1000))])
        assert sys.getsizeof(words.known) + sum(sys.getsizeof(x) for item in words.known.items() for x in item) < 1.5 * limit
    assert "often" in words.known


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    texts = prepare(spark).range(0, 2000, 1, 1).selectExpr("repeat('abcd ', 4000) AS text")
    assert max(r.size for r in texts.mapInArrow(sizes, "size long").collect()) < 10 << 20


def test_long_texts_share_one_tokenizer(monkeypatch):
    import pyarrow as pa
    import tokenizers
    loads = []

    class Counted:
        @staticmethod
        def from_str(content):
            loads.append(content)
            return tokenizer_class.from_str(content)

    tokenizer_class = tokenizers.Tokenizer
    monkeypatch.setattr(tokenizers, "Tokenizer", Counted)
    words = vocabulary("word_bpe_49k.json") + " "  # not loaded by another test
    pieces = pa.RecordBatch.from_pydict({"key": ["a", "a", "b", "b"], "start": [0, 4, 0, 4], "text": ["two ", "words", "new ", "texts"]})
    encoded = pa.Table.from_batches(bpe._encode_pieces(words)([pieces]))
    found = [bpe._join_pieces(words)(encoded.slice(start, 2))["ids"][0].as_py() for start in (0, 2)]
    assert found == bpe.WordEncoder(bpe._loaded(words)).encode(["two words", "new texts"])
    assert len(loads) == 1
