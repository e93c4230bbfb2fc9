"""Exact top-k search by term-at-a-time accumulation.

Rows are sparse vectors: an array of term numbers and an array of integer weights. Candidates are
dealt over blocks of bounded size. Within a block each term has a posting list (rows and weights);
every query scatters its weighted postings into a dense array of scores, the best k are selected,
and the selections of all blocks are merged. The search is exhaustive, so its work is the number of
queries times the number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 32  # queries that share one dense array of scores


def quantised(df: DataFrame, id_col: str, vector_col: str, scale: float = 64.0) -> DataFrame:
    """Dense vectors as sparse integer rows: floor(scale * x) for each component, zeros left out.

    Vectors that are null or hold a null, infinite or NaN component are dropped; an empty vector
    stays, and scores 0 with everything.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    vector = F.col(vector_col).cast("array<double>")
    cells = F.transform(vector, lambda x, i: F.struct(i.alias("t"), F.floor(x * scale).alias("w")))
    cells = F.filter(cells, lambda c: c["w"] != 0)
    return (df.where(vector.isNotNull() & F.forall(vector, usable))
            .select(F.col(id_col).cast("long").alias("id"), cells.alias("cells"))
            .select("id", F.col("cells.t").alias("terms"), F.col("cells.w").alias("weights")))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, block_rows: int = 1 << 16) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both inputs have `id` long, `terms` array<int> without repeats and `weights` array<long>.
    Returns `query_id`, `rank` (from 1), `vec_id` and `score`; equal scores go to the smaller id. A
    candidate with the query's own id is left out. Candidate rows that repeat an id each count; equal
    query rows count once. Queries find every candidate when there are fewer than k.
    """
    spark = candidates.sparkSession
    blocks = max(-(-candidates.count() // block_rows), 2 * spark.sparkContext.defaultParallelism)
    columns = ("id", "terms", "weights")
    dealt = candidates.select(F.lit(False).alias("asks"), *columns,
                              F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int").alias("block"))
    asked = queries.select(*columns).distinct().select(
        F.lit(True).alias("asks"), *columns,
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    best = (dealt.unionByName(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("asks")
            .drop("block").mapInArrow(_searcher(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _cells(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, and for each cell its row, term and weight."""
    ids = rows["id"].to_numpy()
    lengths = np.array(pa.compute.list_value_length(rows["terms"]).to_numpy(), np.int64)
    terms = pa.compute.list_flatten(rows["terms"]).to_numpy()
    weights = pa.compute.list_flatten(rows["weights"]).to_numpy()
    return ids, np.repeat(np.arange(len(ids)), lengths), terms, weights


class _Block:
    """Posting lists of one block of candidates, in order of id so that ties fall to smaller ids."""

    def __init__(self, rows: pa.Table):
        self.ids, row, term, self.weight = _cells(rows.sort_by("id"))
        order = np.argsort(term, kind="stable")
        self.row, self.weight = row[order], self.weight[order]
        terms, starts = np.unique(term[order], return_index=True)
        self.postings = dict(zip(terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)])))
        self.most = int(np.abs(self.weight).max(initial=0))

    def scores(self, n: int, row: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """A dense array of scores: candidates by queries."""
        bound = self.most * int(np.abs(weight).max(initial=0)) * max(1, np.bincount(row, minlength=1).max())
        kind = np.int32 if bound < 2**31 - 1 else np.int64
        total = np.zeros((len(self.ids), n), kind)
        for t in np.unique(term).tolist():
            if t in self.postings:
                start, end = self.postings[t]
                of_query = np.zeros(n, kind)
                of_query[row[term == t]] = weight[term == t]
                total[self.row[start:end]] += self.weight[start:end, None].astype(kind) * of_query
        return total

    def best(self, query: int, scores: np.ndarray, k: int) -> np.ndarray:
        """Positions of the k best candidates."""
        own = slice(*np.searchsorted(self.ids, [query, query + 1]))
        others = np.ones(len(scores), bool)
        others[own] = False
        if others.sum() <= k:
            return np.flatnonzero(others)
        scores[own] = np.iinfo(scores.dtype).min
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        return np.concatenate([above, np.flatnonzero((scores == least) & others)[: k - len(above)]])


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            first = int(np.searchsorted(asks, True))
            if first:
                held.append(batch.slice(0, first))
            if first == len(asks):
                continue
            if not held:
                return
            block = block or _Block(pa.Table.from_batches(held))
            for start in range(first, len(asks), CHUNK):
                ids, *cells = _cells(pa.Table.from_batches([batch.slice(start, CHUNK)]))
                scores = np.ascontiguousarray(block.scores(len(ids), *cells).T)
                picks = [block.best(int(q), s, k) for q, s in zip(ids, scores)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, [len(p) for p in picks]), pa.int64()),
                    pa.array(block.ids[np.concatenate(picks)], pa.int64()),
                    pa.array(np.concatenate([s[p] for s, p in zip(scores, picks)]), pa.int64()),
                ], ["query_id", "vec_id", "score"])
    return search
