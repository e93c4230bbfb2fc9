"""Processing-latency percentiles and the under-one-second SLA verdict.

The approximate form uses Spark's mergeable quantile sketch (one sketch per group for all three
percentiles). The exact form counts rows per distinct latency value and walks the cumulative counts:
the k-th percentile is the smallest value v with at least k% of the values <= v.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.config import day_bounds, day_start, today_of
from remitlake.functions.days import during

SLA_MS = 1000
SLA_MET = "✅ SLA_MET"
SLA_BREACH = "❌ SLA_BREACH"
PERCENTILES = (50, 95, 99)


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      percentiles: tuple[int, ...] = PERCENTILES) -> DataFrame:
    """Exact discrete percentiles per group: one row per group with columns p<k>.

    Rows are first reduced to (group, value, count), so the window that orders values only ever sees
    distinct values of one group, never the raw rows.
    """
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    by_group = Window.partitionBy(*group_cols)
    cum = by_group.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = (counts.withColumn("_cum", F.sum("_c").over(cum))
              .withColumn("_n", F.sum("_c").over(by_group)))
    return walked.groupBy(*group_cols).agg(*[
        F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * k, F.col(value_col))).cast("long").alias(f"p{k}")
        for k in percentiles
    ])


def approx_percentiles(value: Column, percentiles: tuple[int, ...] = PERCENTILES,
                       accuracy: int = 10000) -> Column:
    """One sketch for all percentiles; relative rank error is at most 1/accuracy."""
    return F.percentile_approx(value, [k / 100 for k in percentiles], accuracy)


def sla_status(p99: Column) -> Column:
    return F.when(p99 < SLA_MS, F.lit(SLA_MET)).otherwise(F.lit(SLA_BREACH))


def latency_sla(fact: DataFrame, as_of: datetime | None = None, exact: bool = False,
                days_back: int = 7) -> DataFrame:
    """Daily p50/p95/p99 latency from today minus `days_back` onward, newest first."""
    start = day_start(today_of(as_of) - timedelta(days=days_back))
    rows = (during(fact, start)
            .select(F.to_date("ingestion_timestamp").alias("query_date"), "processing_latency_ms"))
    totals = rows.groupBy("query_date").agg(F.count(F.lit(1)).alias("total_transactions"))
    if exact:
        pct = exact_percentiles(rows, ["query_date"], "processing_latency_ms")
        out = totals.join(pct, "query_date", "left")
    else:
        out = (rows.groupBy("query_date")
               .agg(F.count(F.lit(1)).alias("total_transactions"),
                    approx_percentiles(F.col("processing_latency_ms")).alias("_p"))
               .select("query_date", "total_transactions",
                       *[F.col("_p")[i].cast("long").alias(f"p{k}") for i, k in enumerate(PERCENTILES)]))
    return out.select(
        "query_date",
        F.col("p99").alias("p99_latency_ms"), F.col("p95").alias("p95_latency_ms"),
        F.col("p50").alias("p50_latency_ms"),
        sla_status(F.col("p99")).alias("sla_status"), "total_transactions",
    ).orderBy(F.desc("query_date"))


def latency_p99_today(fact: DataFrame, as_of: datetime | None = None, exact: bool = False) -> DataFrame:
    """One row: today's 99th-percentile latency (NULL when today has none)."""
    start, end = day_bounds(today_of(as_of))
    rows = during(fact, start, end).select("processing_latency_ms")
    if exact:
        with_key = rows.withColumn("_g", F.lit(0))
        pct = exact_percentiles(with_key, ["_g"], "processing_latency_ms", (99,))
        one = with_key.groupBy().agg(F.lit(0).alias("_g"))
        return one.join(pct, "_g", "left").select(F.col("p99").alias("p99_latency_ms"))
    return rows.agg(F.percentile_approx("processing_latency_ms", 0.99, 10000)
                    .cast("long").alias("p99_latency_ms"))
