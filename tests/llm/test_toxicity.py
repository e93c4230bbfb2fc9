import numpy as np

from remitlake.llm import toxicity
from tests.llm.conftest import prose


def labelled(spark, n=600):
    """Made-up texts; those with the word "vile" are marked."""
    rows = [(prose(20 + i % 60, i) + (" you vile thing" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(n)]
    rows += [(None, 1), ("no label", None), ("", 0), (prose(30, 1), 7)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")


def test_learns_and_scores_all_rows(spark, documents):
    weights = toxicity.learn(labelled(spark), labelled(spark))
    assert 0 < np.count_nonzero(weights) < 300
    texts = [prose(50, 9001), prose(50, 9002) + " You VILE thing. ", None, "", prose(60_000, 4), prose(50, 9001)]
    got = {r["doc_id"]: r["score"] for r in toxicity.score(documents([(i, t, None, None) for i, t in enumerate(texts)]), weights).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    assert got[1] > 0.5 > max(got[0], got[2], got[3], got[4]) and got[0] == got[5] and got[2] == got[3]


def test_same_weights_again_and_nothing_to_learn(spark):
    table = labelled(spark, 200)
    assert np.array_equal(toxicity.learn(table, table), toxicity.learn(table.repartition(3), table.repartition(2)))
    assert not toxicity.learn(table, table.limit(0)).any()


def test_separates_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    table = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic IS NOT NULL")
    weights = toxicity.learn(table, table.where("doc_id % 5 > 0"))
    from pyspark.sql import functions as F
    rows = toxicity.score(table.where("doc_id % 5 = 0"), weights, carry={"toxic": F.col("toxic")}).toPandas()
    marked, clean = rows[rows.toxic == 1].score, rows[rows.toxic == 0].score
    assert (marked.to_numpy()[:, None] > clean.to_numpy()).mean() > 0.95 and (clean >= 0.5).mean() < 0.02
