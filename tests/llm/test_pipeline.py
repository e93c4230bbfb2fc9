import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.conftest import prose


def test_stages_on_odd_and_empty_tables(spark, data_root):
    folder = f"{data_root}/odd"
    source = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, source.limit(0), folder).count() == 0, name
    before = source.withColumn("score", F.lit("extra")).withColumn("doc", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder)
        assert after.columns == before.columns and 0.8 * before.count() < after.count() <= before.count(), name


def test_documents_without_an_id(spark, documents, sf01):
    passage = spark.read.parquet(f"{sf01}/benchmark.parquet").where("length(text) > 50").first()["text"]
    clean, copied, leaked = prose(40, 1), prose(40, 2), f"{prose(9, 3)} {passage} {prose(9, 4)}"
    rows = [(None, clean), (None, copied), (None, copied), (7, copied), (None, leaked), (8, leaked + " end"), (None, None), (None, None), (9, None), (9, None),
            (10, prose(40, 5)), (10, prose(40, 6))]
    table = documents([(i, text, None, None) for i, text in rows])
    listed = lambda df: sorted([(r["doc_id"], r["text"]) for r in df.collect()], key=str)
    assert listed(corpus_pipeline.drop_near_duplicates(spark, table, sf01)) == sorted(
        [(None, clean), (7, copied), (8, leaked + " end"), (None, None), (None, None), (9, None), *rows[-2:]], key=str)
    assert listed(corpus_pipeline.drop_benchmark_leaks(spark, table, sf01)) == sorted(
        [r for r in rows if passage not in (r[1] or "")], key=str)


def test_whole_run(spark, sf01):
    mix = corpus_pipeline.run(spark, sf01)
    leaks = spark.read.parquet(f"{sf01}/benchmark.parquet").select(F.col("text").alias("passage"))
    assert mix.where("text LIKE '%token = \"%'").count() == 0
    assert mix.join(leaks, F.contains("text", "passage")).count() == 0
    assert mix.groupBy("text").agg(F.count_distinct("doc_id").alias("n")).where("n > 1").count() == 0
    assert mix.where("copy > 2 OR n_chars <> length(text)").count() == 0
