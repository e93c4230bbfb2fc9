"""The operators of this package applied to the tables of a folder, one job each.

Tables are `<folder>/<table>.parquet`. A text table has `doc_id` and `text`; which rows a model may
learn from is decided by the CRC-32 of the id, so that a fixed share is held out of training.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.config import work_dir
from remitlake.llm import (bpe, contamination, credentials, hmm, html_text, language, licenses, mixing, near_dups,
                           ranked, topk, toxicity, whitening)
from remitlake.sources.tables import read_table


def fold(modulus: int, remainder: int) -> Column:
    """True for the rows whose document id falls into the given fold, NULL without an id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def nearest_vectors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k best matches among all vectors for every twentieth vector, by exact integer inner product."""
    vectors = topk.quantised(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return topk.top_k(vectors.where(F.col("id") % 20 == 0), vectors, k)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from profiles of two thirds of the documents."""
    documents = read_table(spark, folder, "documents")
    learned = language.prototypes(documents.where(~fold(3, 1)))
    return (language.identify(documents, learned, carry={"held_out": fold(3, 1)})
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document, and where the standard phrases stand."""
    found = licenses.detect(read_table(spark, folder, "documents"))
    labels = F.array_sort(F.array_union("base_labels", F.col("detections.label")))
    trust = F.when(F.size("base_labels") > 0, 0.9).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.greatest(trust, F.coalesce(F.array_max("detections.trust"), F.lit(0.0))).alias("score"), "detections")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    sizes = f"{work_dir(spark, 'mix')}/sizes"
    read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("size")).write.parquet(sizes)
    documents = spark.read.parquet(sizes)  # so the texts are read and counted once
    return (mixing.mix_sources(documents, F.col("size"))
            .select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a word model trained on six sevenths of them."""
    return hmm.score_texts(read_table(spark, folder, "documents"), fold(7, 2))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    groups = near_dups.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind, their places, and a digest of those of known kinds."""
    documents = read_table(spark, folder, "documents")
    found = credentials.find_secrets(documents, credentials.learn_formats(documents))
    kinds = [kind for kind, *_ in credentials.KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*names: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*names))

    return found.select(
        "doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(of_kinds(*kinds)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str):
    """Weights learned from the labelled documents outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(~fold(5, 0)).select("doc_id", "toxic")
    return toxicity.learn(documents, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = read_table(spark, folder, "documents")
    return (toxicity.score(documents, toxicity_model(spark, documents, folder), carry={"held_out": fold(5, 0)})
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark passage, exactly or with few edits."""
    return contamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """Every embedding along the leading principal directions of all embeddings, in standard deviations."""
    vectors = read_table(spark, folder, "embeddings")
    return (whitening.whiten(vectors, "vec_id", "embedding", components, scale=1024.0, offset=100_000)
            .withColumnRenamed("id", "vec_id"))


def document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of the tokens and of the text that they decode to."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    tokens = bpe.encode(read_table(spark, folder, "documents"), "text", vocabulary, ["doc_id"])
    return bpe.decode(tokens, "ids", vocabulary, ["doc_id", "ids"]).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The documents that match the words of each benchmark item best."""
    return ranked.rank(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=k)
