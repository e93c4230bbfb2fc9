"""Ranked search for many items at once, with the terms of the index divided over a few owners.

Documents are dealt over blocks, and items over bundles. A bundle visits the owners in turn and carries, for
its block, the items' terms and a sparse accumulator of document scores; each owner adds the integer
contributions of its terms. Rare terms come first. A document leaves the accumulator once all terms still to
come can't lift it to the k-th score already reached, so common terms meet few documents and nothing is lost.

Terms are 64-bit hashes: among a thousand million distinct terms of the documents and a million of the
items, two share a hash with a chance of about one in 20,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.config import work_dir
from remitlake.llm.schemas import sliced
from remitlake.llm.words import ALPHANUMERIC, distinct, word_hashes

BLOCK_DOCUMENTS = 1 << 14
BUNDLE_ITEMS = 128
SHARES = (0.001, 0.01, 0.1)  # an owner's terms occur in at most this share of documents; the last owner has the rest
SIEVE = 1 << 20  # a term passes if an item's term has the same hash modulo this


def _terms(sieve: np.ndarray | None):
    """Number of terms of each text, and its distinct terms with their counts, as far as they pass the sieve."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                hashes = word_hashes(text.as_py(), ALPHANUMERIC)
                sizes.append(len(hashes))
                if sieve is not None:
                    hashes = hashes[sieve[hashes & np.uint64(SIEVE - 1)]]
                found, times = distinct(hashes)
                terms.append(found.view(np.int64))
                counts.append(times)
            long_list = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(terms, long_list),
                                              pa.array(counts, long_list)], ["id", "n", "terms", "counts"])
    return count


def term_counts(df: DataFrame, id_col: str, text_col: str, sieve: np.ndarray | None = None) -> DataFrame:
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_terms(sieve), f"id {kind}, n long, terms array<long>, counts array<long>")


def _each_term(counted: DataFrame, *keep: str) -> DataFrame:
    return counted.select(*keep, F.inline(F.arrays_zip("terms", "counts"))).withColumnsRenamed({"terms": "term", "counts": "tf"})


def _visit(owner: int, k: int):
    """Add the contributions of an owner's terms to the accumulators of one bundle and block."""
    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not bundles.num_rows:
            return bundles
        items = bundles["asked"][0].as_py()
        item, row, score = (bundles[c].combine_chunks().flatten().to_numpy() for c in ("item", "row", "score"))
        order = np.argsort(postings["term"].to_numpy(), kind="stable")
        terms, starts = np.unique(postings["term"].to_numpy()[order], return_index=True)
        spans = dict(zip(terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))
        gain = postings["gain"].to_numpy()[order]
        rows, place = np.unique(np.concatenate([row, postings["row"].to_numpy()[order]]), return_inverse=True)
        carried, posted = place[:len(row)], place[len(row):]
        out = []
        for number, asked in enumerate(items):
            total = np.zeros(len(rows), np.int64)
            mine = slice(*np.searchsorted(item, [number, number + 1]))
            total[carried[mine]] = score[mine]
            for t in asked["terms"]:
                if t["owner"] == owner and t["term"] in spans:
                    span = slice(*spans[t["term"]])
                    total[posted[span]] += gain[span] * t["times"]
            to_come = sum(t["times"] * t["most"] for t in asked["terms"] if t["owner"] > owner)
            found = np.flatnonzero(total)
            if len(found) > k:
                reached = np.partition(total[found], len(found) - k)[len(found) - k]
                found = found[total[found] + to_come >= reached]
            out.append((np.full(len(found), number), rows[found], total[found]))
        columns = {name: pa.array([np.concatenate(parts)], pa.list_(pa.int64()))
                   for name, parts in zip(("item", "row", "score"), zip(*out))}
        return pa.table({c: columns.get(c, bundles[c]) for c in bundles.column_names})
    return visit


def rank(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         item_col: str = "item_id", item_text_col: str = "text", k: int = 20) -> DataFrame:
    """The k documents with the highest score for each item: `item_id`, `rank` (from 1), `doc_id`, `score`.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. A rare term weighs more, a
    repeated one counts less each time, and long documents need more of it. Only scores above 0 count; equal
    ones go to the smaller id, null ids last. Null, blank and empty texts hold no term. Repeated rows of
    documents are each ranked. Repeated rows of items count once, and different texts of one item as one text.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "ranked-search")
    texts = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).distinct()
    wanted = _each_term(term_counts(texts, "id", "text"), "id").groupBy("id", "term").agg(F.sum("tf").alias("times"))
    wanted.write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    sieve = np.zeros(SIEVE, bool)  # at most SIEVE numbers come to the driver, whatever the number of items
    sieve[[r.at for r in wanted.select(F.pmod("term", F.lit(SIEVE)).alias("at")).distinct().collect()]] = True

    counted = term_counts(documents, id_col, text_col, sieve).where("n > 0")
    counted.select(F.monotonically_increasing_id().alias("row"), "*").write.parquet(f"{folder}/documents")
    counted = spark.read.parquet(f"{folder}/documents")
    size = counted.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    n = F.lit(size.documents).cast("long")
    blocks = max(1, -(-size.documents // BLOCK_DOCUMENTS))
    bundles = max(1, -(-wanted.select("id").distinct().count() // BUNDLE_ITEMS))

    # A term's weight, its owner, and the most that it can add to a score: at its highest count in a shortest text.
    known = _each_term(counted).groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("tf").alias("tf"))
    share = F.col("df") / n
    (wanted.join(known, "term").select(
        "id", "term", "times", F.pmod(F.xxhash64("id"), F.lit(bundles)).cast("int").alias("bundle"),
        F.floor(1000 * F.log((2 * n + 2) / (2 * F.col("df") + 1))).alias("weight"),
        sum((share > limit).cast("int") for limit in SHARES).alias("owner"), "tf", F.lit(75).cast("long").alias("m"))
     .withColumn("most", F.expr("weight * ((1000000000 * tf) div (1000 * tf + 12 * m))")).drop("tf", "m")
     .write.parquet(f"{folder}/asked"))
    asked = spark.read.parquet(f"{folder}/asked")

    def block():
        return F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block")

    length = F.expr(f"75 + (25 * n * {size.documents}L) div {size.terms}L").alias("m")
    (_each_term(counted, "row", block(), length).join(asked.select("bundle", "term", "owner", "weight").distinct(), "term")
     .select("owner", "bundle", "block", "row", "term",
             F.expr("weight * ((1000000000 * tf) div (1000 * tf + 12 * m))").alias("gain"))
     .write.partitionBy("owner").parquet(f"{folder}/index"))
    index = spark.read.schema("bundle int, block int, row long, term long, gain long, owner int").parquet(f"{folder}/index")

    (asked.groupBy("bundle", "id").agg(F.collect_list(F.struct("term", "times", "owner", "most")).alias("terms"))
     .groupBy("bundle").agg(F.collect_list(F.struct(F.col("id").alias("item"), "terms")).alias("asked"))
     .write.parquet(f"{folder}/bundles"))
    none = F.from_json(F.lit("[]"), "array<long>")
    carried = spark.read.parquet(f"{folder}/bundles").select(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "asked",
        none.alias("item"), none.alias("row"), none.alias("score"))
    shape = carried.schema
    for owner in range(len(SHARES) + 1):
        postings = index.where(F.col("owner") == owner).drop("owner")
        carried = (carried.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block"))
                   .applyInArrow(_visit(owner, k), shape))
    found = carried.select("asked", F.inline(F.arrays_zip("item", "row", "score"))).select(
        F.get("asked", F.col("item").cast("int"))["item"].alias("item_id"), "row", "score")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    return (found.join(counted.select("row", F.col("id").alias("doc_id")), "row")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
