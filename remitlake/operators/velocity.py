"""Per-customer trailing windows that stay balanced when one customer owns a large share of the fact.

A plain `Window.partitionBy(customer)` sends all of a customer's rows to one task. Both windows here
partition by (customer, time bucket) instead and copy just enough rows across bucket boundaries to
keep every frame complete:

* trailing_sum and trailing_hour_count: buckets are as long as the window; every row is also copied into
  the next bucket, at the moment when it leaves the window.
* trailing_row_mean: rows get their exact position in the customer's order from per-day counts
  (a small table of one row per customer and day), are cut into blocks of `block_rows` positions,
  and the last `n` rows of each block are copied into the next block as context.

Results are exact; copies of a row keep their multiplicity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.functions.columns import day_bucket

HOUR_MICROS = 3_600_000_000


def trailing_sum(targets: DataFrame, population: DataFrame | None, span: int, value: Column, key: str, ts: str,
                 out: str, with_start: bool) -> DataFrame:
    """For each target row, the sum of `value` over population rows of its key in the last `span` microseconds.

    The row's own instant counts; the one exactly `span` earlier only `with_start`. With `population=None` the
    targets are the population. Time is cut into stretches of `span`: the sum is that of the whole stretch
    before, less what has run out by now, plus what came in the row's own stretch. Both are running sums, so a
    busy stretch costs as much as its rows, not their square.
    """
    tcols = targets.columns
    micros, nothing = F.unix_micros(F.col(ts)), F.lit(None).cast(targets.select(F.struct(*tcols).alias("r")).schema["r"].dataType)
    stretch = F.floor(micros / F.lit(span)).cast("long")

    def events(df: DataFrame, stretch: Column, at: Column, change: Column, before: Column, row: Column) -> DataFrame:
        return df.select(key, stretch.alias("_b"), at.alias("_at"), change.alias("_w"), before.alias("_before"), row.alias("_row"))

    stored = targets if population is None else population
    none = (value - value)
    come = events(stored, stretch, micros * 2, value, none, F.struct(*tcols) if population is None else nothing)
    gone = events(stored.where(F.col(ts).isNotNull()), stretch + 1, (micros + span) * 2 + int(with_start), -value, value, nothing)
    rows = come.unionByName(gone)
    if population is not None:
        zero = F.lit(0).cast(come.schema["_w"].dataType)
        rows = rows.unionByName(events(targets, stretch, micros * 2, zero, zero, F.struct(*tcols)))
    whole = Window.partitionBy(key, "_b")
    running = whole.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Without this, rows that come partitioned by key alone would stay together in one task per key.
    summed = rows.repartition(key, "_b").withColumn(out, F.sum("_before").over(whole) + F.sum("_w").over(running))
    return summed.where(F.col("_row").isNotNull()).select(*[F.col(f"_row.{c}").alias(c) for c in tcols], out)


def trailing_hour_count(targets: DataFrame, population: DataFrame | None = None,
                        key: str = "customer_sk", ts: str = "ingestion_timestamp",
                        out: str = "tx_count_last_hour") -> DataFrame:
    """For each target row, the number of population rows with the same key and time in [t - 1h, t]."""
    return trailing_sum(targets, population, HOUR_MICROS, F.lit(1).cast("long"), key, ts, out, with_start=True)


def customer_positions(rows: DataFrame, key: str = "customer_sk", ts: str = "ingestion_timestamp",
                       tiebreak: str = "transaction_sk", out: str = "_pos") -> DataFrame:
    """1-based position of each row in its key's (ts, tiebreak) order, computed per (key, day)."""
    with_day = rows.withColumn("_d", day_bucket(F.col(ts)))
    local = with_day.withColumn(
        "_lrn", F.row_number().over(Window.partitionBy(key, "_d").orderBy(ts, tiebreak)))
    per_day = local.groupBy(key, "_d").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(F.col(key).alias("_key"), F.col("_d").alias("_day"), F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, F.col(key).eqNullSafe(F.col("_key")) & F.col("_d").eqNullSafe(F.col("_day")))
            .withColumn(out, F.col("_off") + F.col("_lrn"))
            .drop("_d", "_lrn", "_off", "_key", "_day"))


def trailing_row_mean(rows: DataFrame, value: str = "fraud_score", n: int = 30,
                      key: str = "customer_sk", ts: str = "ingestion_timestamp",
                      tiebreak: str = "transaction_sk", out: str = "avg_fraud_score_30d",
                      block_rows: int = 4096) -> DataFrame:
    """Mean of the non-null `value` over the n rows just before each row in its key's order.

    NULL for a key's first row or when those values are all NULL; NaN when one of them is NaN.
    """
    if block_rows <= n:
        raise ValueError("block_rows must exceed n")
    cols = rows.columns
    pos = customer_positions(rows, key, ts, tiebreak)
    block = F.floor((F.col("_pos") - 1) / F.lit(block_rows)).cast("long")
    own = pos.select(key, "_pos", value, block.alias("_blk"), F.struct(*cols).alias("_row"))
    row_type = own.schema["_row"].dataType
    context = (own.where((F.col("_pos") - 1) % F.lit(block_rows) >= F.lit(block_rows - n))
               .select(key, "_pos", value, (F.col("_blk") + 1).alias("_blk"),
                       F.lit(None).cast(row_type).alias("_row")))
    frame = Window.partitionBy(key, "_blk").orderBy("_pos").rowsBetween(-n, -1)
    averaged = own.unionByName(context).withColumn(out, F.avg(value).over(frame))
    return averaged.where(F.col("_row").isNotNull()).select(*[F.col(f"_row.{c}").alias(c) for c in cols], out)


def customer_velocity(fact: DataFrame) -> DataFrame:
    """Per stored row: mean score of the previous 30 rows and the count of rows in the last hour."""
    base = fact.select("transaction_sk", "transaction_id", "customer_sk", "ingestion_timestamp", "fraud_score")
    with_mean = trailing_row_mean(base)
    counted = trailing_hour_count(with_mean)
    return counted.select("transaction_id", "customer_sk", "ingestion_timestamp", "fraud_score",
                          "avg_fraud_score_30d", "tx_count_last_hour")
