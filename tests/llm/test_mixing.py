import pytest
from pyspark.sql import functions as F

from remitlake.llm import mixing
from tests.llm.conftest import prose


def shared_out(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by cutting and dividing anew until nothing is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        open_ -= above
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 900, "é": 50, None: 400}, {"a": 5000, "b": 10, "c": 0}, {None: 7}, {"z": 10, "Z": 10, "zz": 10}])
def test_targets(spark, sizes):
    table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.targets(table).collect()}
    assert got == pytest.approx(shared_out(sizes))


def test_mix_comes_near_its_targets_and_reruns_agree(documents):
    rows = [(i, prose(1 + i * i % 90, i), None, [None, "hot", "hot", "b", "c"][i % 5]) for i in range(2000)]
    table = documents(rows + [(5000, None, None, "b"), (5001, " \n", None, "b"), (5001, " \n", None, "b")])
    mix = mixing.mix_sources(table, mixing.word_count()).select("doc.doc_id", "doc.source", "size", "target", "copies")
    got = mix.collect()
    assert len(got) == len(rows) + 3 and all(0 <= r["copies"] <= 2 for r in got)
    for source in (None, "hot", "b", "c"):
        own = [r for r in got if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    assert sorted(map(str, got)) == sorted(map(str, mix.repartition(5).collect()))


def test_sources_without_words_and_empty_tables(documents):
    table = documents([(1, None, None, "a"), (2, "", None, None)])
    assert [r["copies"] for r in mixing.mix_sources(table, mixing.word_count()).collect()] == [0, 0]
    assert mixing.mix_sources(documents([]), F.lit(1)).count() == 0
