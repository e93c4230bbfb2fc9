"""Model features: recent transactions of current customers with calendar, corridor, residency and
customer-history features.

Two history definitions:

* as of the run (`point_in_time=False`): a customer's rows older than as_of minus 7 days, which can
  include the labelled row itself. One grouped aggregate per customer, joined back.
* point in time (`point_in_time=True`): for each row, the customer's rows older than that row's own
  time minus 7 days. Each history row becomes a contribution event at its time plus 7 days, each
  labelled row a query event at its own time; running sums per (customer, day) plus an exact
  carried-in total from earlier days give every query the sums of all strictly earlier
  contributions. The hot customer is spread over its days, and nothing pairs rows with rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.config import as_utc, day_start, today_of
from remitlake.functions.columns import day_bucket, is_alert, ts_lit
from remitlake.functions.days import during

FEATURE_COLUMNS = ["fraud_label", "amount_eur", "amount_brl", "fx_rate", "hour_of_day", "day_of_week",
                   "origin_country", "destination_country", "domestic_flag", "current_residency_cd",
                   "days_since_residency_change", "customer_historical_tx_count",
                   "customer_avg_fraud_score", "customer_prior_fraud_count", "kyc_verified",
                   "pci_compliant"]

WEEK_MICROS = 7 * 86_400_000_000


def _history_sums(score: Column) -> list[Column]:
    """Per-row contributions: row count, non-null finite score count and sum, NaN count, alerts."""
    finite = score.isNotNull() & ~F.isnan(score)
    return [F.lit(1).cast("long").alias("_h_n"),
            F.when(finite, 1).otherwise(0).cast("long").alias("_h_ns"),
            F.when(finite, score).otherwise(0.0).alias("_h_sum"),
            F.when(F.isnan(score), 1).otherwise(0).cast("long").alias("_h_nan"),
            F.when(is_alert(score), 1).otherwise(0).cast("long").alias("_h_alert")]


def _history_features() -> list[Column]:
    mean = (F.when(F.col("_h_nan") > 0, F.lit(float("nan")))
            .when(F.col("_h_ns") > 0, F.col("_h_sum") / F.col("_h_ns"))
            .otherwise(F.lit(0.0)))
    return [F.coalesce(F.col("_h_n"), F.lit(0)).cast("long").alias("customer_historical_tx_count"),
            F.coalesce(mean, F.lit(0.0)).alias("customer_avg_fraud_score"),
            F.coalesce(F.col("_h_alert"), F.lit(0)).cast("long").alias("customer_prior_fraud_count")]


def _recent_rows(fact: DataFrame, customers: DataFrame, as_of: datetime | None, days_back: int) -> DataFrame:
    start = day_start(today_of(as_of) - timedelta(days=days_back))
    current = customers.where(F.col("valid_to").isNull()).select(
        "customer_sk", "current_residency_cd", F.col("valid_from").alias("_valid_from"))
    rows = during(fact, start).select(
        "customer_sk", "ingestion_timestamp", "fraud_score", "amount_eur", "amount_brl", "fx_rate",
        "origin_country", "destination_country", "kyc_verified", "pci_compliant")
    return rows.join(current, "customer_sk")


def _as_of_history(fact: DataFrame, as_of: datetime | None) -> DataFrame:
    cutoff = as_utc(as_of) - timedelta(days=7)
    rows = fact.where(F.col("ingestion_timestamp") < ts_lit(cutoff)).select(
        "customer_sk", *_history_sums(F.col("fraud_score")))
    return rows.groupBy("customer_sk").agg(*[F.sum(c).alias(c) for c in
                                             ["_h_n", "_h_ns", "_h_sum", "_h_nan", "_h_alert"]])


def _point_in_time_history(recent: DataFrame, fact: DataFrame) -> DataFrame:
    """Attach history sums of strictly earlier (t - 7 days) rows to each recent row."""
    sums = ["_h_n", "_h_ns", "_h_sum", "_h_nan", "_h_alert"]
    keys = recent.select("customer_sk").distinct()
    contrib = (fact.where(F.col("ingestion_timestamp").isNotNull()).join(keys, "customer_sk", "left_semi")
               .select("customer_sk",
                       (F.unix_micros(F.col("ingestion_timestamp")) + F.lit(WEEK_MICROS)).alias("_t"),
                       F.lit(1).alias("_kind"), *_history_sums(F.col("fraud_score"))))
    row_type = F.struct(*recent.columns)
    queries = recent.select("customer_sk", F.unix_micros(F.col("ingestion_timestamp")).alias("_t"),
                            F.lit(0).alias("_kind"),
                            *[F.lit(0).cast("long").alias(c) if c != "_h_sum" else F.lit(0.0).alias(c)
                              for c in sums],
                            row_type.alias("_row"))
    contrib = contrib.withColumn("_row", F.lit(None).cast(queries.schema["_row"].dataType))
    events = queries.unionByName(contrib).withColumn(
        "_b", F.floor(F.col("_t") / F.lit(86_400_000_000)).cast("long"))
    # Spread a customer's days over tasks, whatever the partitioning of the inputs.
    events = events.repartition("customer_sk", "_b")
    per_bucket = events.groupBy("customer_sk", "_b").agg(*[F.sum(c).alias(f"_p{c}") for c in sums])
    earlier = Window.partitionBy("customer_sk").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("customer_sk", "_b",
                                *[F.coalesce(F.sum(f"_p{c}").over(earlier), F.lit(0)).alias(f"_c{c}")
                                  for c in sums])
    running = Window.partitionBy("customer_sk", "_b").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = events.select("customer_sk", "_b", "_kind", "_row",
                           *[F.sum(c).over(running).alias(f"_r{c}") for c in sums])
    at_queries = within.where(F.col("_kind") == 0).join(carried, ["customer_sk", "_b"])
    return at_queries.select(*[F.col(f"_row.{c}").alias(c) for c in recent.columns],
                             *[(F.col(f"_r{c}") + F.col(f"_c{c}")).alias(c) for c in sums])


def fraud_features(fact: DataFrame, customers: DataFrame, as_of: datetime | None = None,
                   point_in_time: bool = False, days_back: int = 90,
                   keep_time: bool = False) -> DataFrame:
    """Labelled training rows. `keep_time` adds ingestion_timestamp for time-based splits."""
    today = today_of(as_of)
    recent = _recent_rows(fact, customers, as_of, days_back)
    if point_in_time:
        with_history = _point_in_time_history(recent, fact)
    else:
        with_history = recent.join(_as_of_history(fact, as_of), "customer_sk", "left")
    ts = F.col("ingestion_timestamp")
    domestic = F.coalesce(F.col("origin_country") == F.col("destination_country"), F.lit(False))
    cols = [
        F.when(is_alert(F.col("fraud_score")), 1).otherwise(0).cast("int").alias("fraud_label"),
        "amount_eur", "amount_brl", "fx_rate",
        F.hour(ts).cast("int").alias("hour_of_day"),
        F.dayofweek(ts).cast("int").alias("day_of_week"),
        "origin_country", "destination_country",
        F.when(domestic, 1).otherwise(0).cast("int").alias("domestic_flag"),
        "current_residency_cd",
        F.datediff(F.lit(today), F.to_date(F.col("_valid_from"))).cast("int").alias("days_since_residency_change"),
        *_history_features(),
        "kyc_verified", "pci_compliant",
    ]
    if keep_time:
        cols.append("ingestion_timestamp")
    return with_history.select(*cols)
