"""Mixing sources to target weights by systematic sampling.

Every source gets a target size. Each document expects target / source size copies; the expected
copies are summed along the source in order of document size, one random offset is added, and a
document is taken once for every whole number its stretch of the sum crosses. Because neighbours have
similar sizes, what is taken stays close to the target. Sources are summed in parts, so one that
holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256  # parts of the documents of similar size in one source


def word_count(text_col: str = "text") -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The target of each source, from one row per source with `source` and `source_size`.

    Sources in order of code point, null last, take the weights in turn and divide `share` times the
    total size among themselves. No target exceeds `most` times its source's size; what is cut off is
    divided anew. The cut sources are those with the least room for their weight, so running sums in
    that order give the final level in one pass over this small table.
    """
    ranked = sizes.withColumn("nth", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weighted = ranked.select("source", "source_size", (F.col("source_size") * F.lit(float(most))).alias("room"),
                             F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                          (F.col("nth") % len(weights) + 1).cast("int")).alias("weight"))
    order = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The level at which the first uncut source is served holds for all after it.
    served = weighted.withColumn("level", level).withColumn("cut", F.col("level") * F.col("weight") >= F.col("room"))
    final = F.min(F.when(~F.col("cut"), F.struct(F.col("room") / F.col("weight"), F.col("level")))).over(everything)["level"]
    return served.select("source", "source_size",
                         F.when(F.col("cut"), F.col("room")).otherwise(final * F.col("weight")).alias("target"))


def mix_sources(df: DataFrame, size: Column, source_col: str = "source", id_col: str = "doc_id", seed: int = 17,
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each row: `doc` (the whole input row as a struct), `size`,
    `source_size`, `target` and `copies`.

    Null sources form one source. Empty documents count as size 0 and may be taken; a source without
    any words has target 0 and none is taken. Equal rows are told apart by chance only, so a rerun takes
    the same number of each. Column names of the input can't clash, as they stay within `doc`.
    """
    sized = df.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"),
                      F.col(id_col).alias("id"), size.alias("size"))
    parted = (sized.withColumn("near", F.floor(32 * F.log2(F.col("size") + 1)).cast("int"))
              .withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(PARTS)).cast("int")))
    counts = parted.groupBy("source", "near", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    goals = targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    along = Window.partitionBy("source").orderBy("near", "part")
    goal = goals.select(F.col("source").alias("of"), "source_size", "target")
    offsets = (counts.withColumn("before", F.sum("n").over(along) - F.col("n"))
               .join(goal, F.col("source").eqNullSafe(F.col("of")))
               .select(F.struct("source", "near", "part").alias("key"), "before", "source_size", "target"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    start = F.pmod(F.xxhash64("key.source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    nth = F.col("before") + F.row_number().over(Window.partitionBy("key").orderBy("size", "id"))
    crossed = F.floor(start + nth * each) - F.floor(start + (nth - 1) * each)
    return (parted.select("doc", "id", "size", F.struct("source", "near", "part").alias("key"))
            .join(offsets, "key")
            .select("doc", "size", "source_size", "target", F.least(crossed, F.ceil(each)).cast("long").alias("copies")))
