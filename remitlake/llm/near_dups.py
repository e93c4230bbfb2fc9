"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

A document is the set of its distinct five-word shingles. Equal sets are merged first, so thousands of
copies count as one. SuperMinHash signatures are cut into bands, and documents that agree on a band
share a bucket. Links are confirmed on the full sets, in two steps that avoid listing all pairs of a
large bucket: first every member is compared with the bucket's first one; then buckets whose members
aren't connected yet are compared throughout, small ones pair by pair and large ones in blocks of
bounded size. Texts are known by the number of the first row that has them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.config import work_dir
from remitlake.llm.schemas import extended, sliced
from remitlake.llm.words import mix, shingle_hashes

WIDTH = 5
SLOTS, ROWS = 128, 4  # 32 bands of 4: a pair at 0.75 is missed with a chance of 5 in a million
PIECE = 1 << 14  # shingles whose ranks are drawn together
_TOP, _TOP24, _LOW = np.uint64(40), np.uint64(24), np.uint64(0xFFFFFFFF)
FEW = 32  # members of a bucket up to which its pairs are listed
BLOCK = 1024  # members of a larger bucket in one block; a task compares two blocks
BLOCK_ITEMS = 1 << 22  # shingles of a block, so that long texts fit in memory as well


def signature(elements: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash of a set of 64-bit hashes: one value per slot.

    Each element draws a random permutation of the slots step by step and puts step + u, u in [0, 1),
    into the slot drawn; a slot keeps its least value. All elements take a step together, so once no
    slot is empty after a step, later steps can't lower any value and the rest is skipped.
    """
    least = np.full(slots, np.inf)
    for i in range(0, len(elements), PIECE):
        part = elements[i: i + PIECE]
        each, own = np.arange(len(part)), np.full(slots, np.inf)
        ranks = np.tile(np.arange(slots, dtype=np.int16), (len(part), 1))
        for step in range(slots):
            drawn = mix(part + np.uint64(step * 0x632BE59BD9B4E019 & (2**64 - 1)))
            pick = step + ((drawn >> _TOP) * np.uint64(slots - step) >> _TOP24).astype(np.intp)
            slot = ranks[each, pick]
            ranks[each, pick] = ranks[:, step]
            free = own[slot] == np.inf
            np.minimum.at(own, slot[free], step + (drawn[free] & _LOW) / 2.0**32)
            if (own < np.inf).all():
                break
        least = np.minimum(least, own)
    return least


def _bands(elements: np.ndarray) -> np.ndarray:
    """One hash per band of the signature."""
    rows = signature(elements).view(np.uint64).reshape(-1, ROWS)
    total = np.arange(len(rows), dtype=np.uint64)
    for i in range(ROWS):
        total = mix(total ^ rows[:, i])
    return total.view(np.int64)


def _key(elements: np.ndarray) -> bytes:
    return blake2b(elements.tobytes(), digest_size=16).digest()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        sets = [shingle_hashes(t.as_py(), WIDTH) for t in batch["text"]]
        bands = [_bands(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch["row"], batch["id"], pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_key(s) if len(s) else None for s in sets], pa.binary()), pa.array(bands, pa.list_(pa.int64())),
        ], ["row", "id", "n_shingles", "key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        sets = [shingle_hashes(t.as_py(), WIDTH) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([pa.array([_key(s) for s in sets], pa.binary()),
                                          pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["key", "items"])


def roots(pairs: np.ndarray, n: int) -> np.ndarray:
    """Union-find: the smallest member of each number's class, for numbers below n."""
    parent = list(range(n))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in pairs.tolist():
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return np.array([find(x) for x in range(n)], np.int64)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each batch, reduced to one link from each node to its class's first."""
    for batch in batches:
        names, codes = np.unique(np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()]), return_inverse=True)
        top = names[roots(codes.reshape(2, -1).T, len(names))]
        yield pa.RecordBatch.from_arrays([pa.array(names[top != names]), pa.array(top[top != names])], ["a", "b"])


def components(links: DataFrame, folder: str) -> DataFrame:
    """`node` and `root`, the smallest node reachable, for every node with a link (columns `a` and `b`).

    Union-find first reduces each partition's links to a forest. Then every node takes the smallest
    root among its neighbours and its root's root, until nothing changes; the steps needed grow with
    the logarithm of the longest path. Each step is written to `folder`.
    """
    spark = links.sparkSession
    links.mapInArrow(_forest, "a long, b long").distinct().write.parquet(f"{folder}/forest")
    forest = spark.read.parquet(f"{folder}/forest")
    edges = forest.unionByName(forest.select(F.col("b").alias("a"), F.col("a").alias("b")))
    now = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
    step, changed = 0, 1
    while changed:
        now.write.parquet(f"{folder}/roots-{step}")
        held = spark.read.parquet(f"{folder}/roots-{step}")
        near = edges.join(held, edges.b == held.node).groupBy("a").agg(F.min("root").alias("near"))
        jump = held.select(F.col("node").alias("over"), F.col("root").alias("beyond"))
        now = (held.join(near, held.node == near.a).withColumn("next", F.least("root", "near"))
               .join(jump, F.col("next") == F.col("over"))
               .select("node", F.least("next", "beyond").alias("root"), F.col("root").alias("was")))
        changed = now.where("root < was").limit(1).count()
        now, step = now.drop("was"), step + 1
    return held


def _linked(least: float):
    """Compare two blocks of a bucket and return the links that connect members not connected yet."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        keys, sizes = rows["node"].to_numpy(), np.array([len(x) for x in rows["items"]])
        items = np.concatenate(rows["items"].to_numpy())
        order = np.argsort(items, kind="stable")
        owner = np.repeat(np.arange(len(keys)), sizes)
        sorted_items, by_item = items[order], owner[order]
        low, high = np.searchsorted(sorted_items, items, "left"), np.searchsorted(sorted_items, items, "right")
        ends = np.cumsum(sizes)
        group = pd.factorize(rows["root"])[0]
        found = []
        for i in range(len(keys)):
            if (group == group[i]).all():
                break
            own = range(ends[i] - sizes[i], ends[i])
            common = np.bincount(np.concatenate([by_item[low[j]: high[j]] for j in own]), minlength=len(keys))
            union = sizes + sizes[i] - common
            for j in np.flatnonzero((common >= least * union) & (group != group[i])).tolist():
                if group[j] != group[i]:
                    found.append((keys[i], keys[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"])
    return compare


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.75) -> DataFrame:
    """One row per input row: the id, `n_shingles`, `component_id` (the smallest id reachable over links)
    and `kept` (true for one row of each component).

    Rows link when intersection / union of their shingle sets is at least `similarity`. A text with
    fewer than five words is one shingle; null and blank texts are linked with nothing. Of rows that
    share the smallest id, the first read is kept. A null id counts as larger than any other. Other
    input columns are ignored.
    """
    spark = df.sparkSession
    folder = work_dir(spark, "near-duplicates")
    source = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    shape = extended(source.select("row", "id").schema, "n_shingles long, key binary, bands array<long>")
    source.mapInArrow(_sketches, shape).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    sketches.where("key IS NOT NULL").groupBy("key").agg(first.alias("node")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    members = (sketches.join(texts, F.col("row") == F.col("node"), "left_semi")
               .select(F.col("row").alias("node"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket")))
    shared = members.groupBy("bucket").agg(F.min(F.struct("node", "n")).alias("head"), F.max("node").alias("last"), F.count("*").alias("size"),
                                             F.sum("n").alias("shingles"))
    members.join(shared.where("head.node < last").drop("last"), "bucket").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    wanted = sketches.join(buckets.select("node").distinct(), F.col("row") == F.col("node")).select("id", "key", "node")
    (df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
     .join(wanted.select(F.col("id").alias("of")), F.col("id").eqNullSafe(F.col("of")), "left_semi").select("text")
     .mapInArrow(_sets, "key binary, items array<long>")
     .join(wanted.select("key", "node"), "key").dropDuplicates(["node"]).select("node", "items").write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    def alike(n: Column, m: Column) -> Column:
        """Sizes that allow the similarity at all."""
        return F.least(n, m) >= similarity * F.greatest(n, m)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those pairs `a`, `b` whose full sets are similar enough."""
        common = F.size(F.array_intersect("items", "others"))
        return (pairs.distinct().join(sets.select(F.col("node").alias("a"), "items"), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("items").alias("others")), "b")
                .where(common >= similarity * (F.size("items") + F.size("others") - common)).select("a", "b"))

    to_head = buckets.where((F.col("node") > F.col("head.node")) & alike(F.col("n"), F.col("head.n")))
    confirmed(to_head.select(F.col("node").alias("a"), F.col("head.node").alias("b"))).write.parquet(f"{folder}/links/part=1")
    joined = components(spark.read.parquet(f"{folder}/links/part=1"), f"{folder}/first")

    known = buckets.join(joined, "node", "left").select("bucket", "size", "shingles", "node", "n", F.coalesce("root", "node").alias("root"))
    apart = known.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    known.join(apart, "bucket").write.parquet(f"{folder}/apart")
    rest = spark.read.parquet(f"{folder}/apart")
    few = rest.where(F.col("size") <= FEW)
    one, two = (few.select("bucket", *[F.col(c).alias(c + x) for c in ("node", "n", "root")]) for x in "12")
    confirmed(one.join(two, "bucket").where((F.col("node1") < F.col("node2")) & (F.col("root1") != F.col("root2")) & alike(F.col("n1"), F.col("n2")))
              .select(F.col("node1").alias("a"), F.col("node2").alias("b"))).write.parquet(f"{folder}/links/part=2")
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK), F.ceil(F.col("shingles") / BLOCK_ITEMS)).cast("int")
    many = (rest.where(F.col("size") > FEW).withColumn("mine", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("node", "root", "bucket", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")))
    (many.join(sets, "node").groupBy("bucket", "i", "j").applyInPandas(_linked(similarity), "a long, b long")
     .write.parquet(f"{folder}/links/part=3"))
    everything = components(spark.read.parquet(f"{folder}/links"), f"{folder}/second").withColumnRenamed("node", "of")

    placed = (sketches.select("row", "id", "n_shingles", "key").join(texts, "key", "left")
              .join(everything, F.col("node") == F.col("of"), "left")
              .select("row", "id", "n_shingles", F.coalesce("root", "node", "row").alias("group")))
    firsts = placed.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first"))
    return placed.join(firsts, "group").select(
        F.col("id").alias(id_col), "n_shingles", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))
