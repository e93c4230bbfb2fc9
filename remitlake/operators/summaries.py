"""Small daily summaries of the fact from which reports for any period are made.

A summary holds counts and two sketches per day and corridor: one for quantiles of the latency (KLL) and one
for distinct customers (HyperLogLog). Sketches of several days merge into that of the whole period, with the
same error as one made from all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.operators.latency import PERCENTILES, sla_status

RANKS = 1600  # size of a quantile sketch; ranks are then off by less than 0.3 % of the rows
REGISTERS = 14  # binary logarithm; distinct counts are then off by 0.8 % (standard error)
PERIODS = ("week", "month", "quarter", "year")


def daily_sketches(fact: DataFrame) -> DataFrame:
    return fact.groupBy("date_sk", "origin_country", "destination_country").agg(
        F.count(F.lit(1)).alias("transactions"), F.hll_sketch_agg("customer_sk", F.lit(REGISTERS)).alias("customers"),
        F.kll_sketch_agg_bigint("processing_latency_ms", F.lit(RANKS)).alias("latency"))


def period_report(summaries: DataFrame) -> DataFrame:
    """Transactions, distinct customers and latency percentiles per week, month, quarter and year, over all
    corridors and for each."""
    day = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc(day, p).alias("period_start")) for p in PERIODS]))
    country = F.lit(None).cast("string")
    scopes = F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), country.alias("origin_country"), country.alias("destination_country")),
        F.struct(F.lit("corridor").alias("scope"), "origin_country", "destination_country")))
    sketches = ["transactions", "customers", "latency"]
    merged = (summaries.select(periods.alias("p"), "origin_country", "destination_country", *sketches)
              .select("p.*", scopes.alias("s"), *sketches).select("period", "period_start", "s.*", *sketches)
              .groupBy("period", "period_start", "scope", "origin_country", "destination_country")
              .agg(F.sum("transactions").alias("transactions"),
                   F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("unique_customers"),
                   F.kll_merge_agg_bigint("latency", F.lit(RANKS)).alias("latency")))
    shares = F.array(*[F.lit(k / 100) for k in PERCENTILES])
    quantiles = F.when(F.kll_sketch_get_n_bigint("latency") > 0, F.kll_sketch_get_quantile_bigint("latency", shares))
    found = merged.withColumn("quantiles", quantiles)
    return found.select(
        *[c for c in merged.columns if c != "latency"],
        *[F.col("quantiles")[i].alias(f"p{k}_latency_ms") for i, k in enumerate(PERCENTILES)],
        sla_status(F.col("quantiles")[PERCENTILES.index(99)]).alias("sla_status"))
