"""Preparation of a training corpus: the stages that turn `documents` into the final mix.

Each stage takes `(spark, docs, sf_dir)` and returns the documents it passes on; `docs` has the columns
of `documents`, and `sf_dir` holds the other tables. Stages are written as Parquet in between. Rows
with null texts or sources pass every filter, as nothing speaks against them. Rows with a null id are
documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.config import work_dir
from remitlake.llm import contamination, credentials, jobs, mixing, near_dups, toxicity
from remitlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.5 by a model of the labelled ones."""
    weights = jobs.toxicity_model(spark, docs, sf_dir)
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return toxicity.score(whole, weights, id_col="doc").where("score < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows that repeat both id and text count once. Null ids count as larger than any other.
    """
    row = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.unhex(F.md5("text")).alias("text"))
    known = docs.withColumn("__row", row)
    # Only texts without words are kept more than once.
    times = F.when(F.col("__row.none"), F.count("*")).otherwise(1)
    kept = near_dups.near_duplicates(known, id_col="__row").where("kept").groupBy("__row").agg(times.alias("__times"))
    same = Window.partitionBy("__row").orderBy("source")
    return (known.join(kept, "__row").withColumn("__nth", F.row_number().over(same))
            .where("__nth <= __times").select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    known = docs.withColumn("__digest", F.unhex(F.md5("text")))
    leaks = contamination.contaminated(known, read_table(spark, sf_dir, "benchmark"), id_col="__digest").select("__digest").distinct()
    return known.join(leaks, "__digest", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    clean = credentials.redact(docs, credentials.learn_formats(docs))
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The final mix: every document as often as its source's target asks, numbered by `copy` from 1."""
    mixed = mixing.mix_sources(docs, mixing.word_count())
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc.*", "copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
