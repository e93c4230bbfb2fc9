"""Fraud reporting over the transaction fact: corridor trends, daily rates, KPIs and rankings.

Every aggregate here is decomposable, so Spark combines partial results inside each task before the
shuffle; a customer that owns a large share of the fact therefore never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.config import day_bounds, day_start, today_of
from remitlake.functions.columns import (count_alerts, is_alert, ratio_half_up,
                                         mean_half_up, round_half_up, safe_ratio)
from remitlake.functions.days import during


def _since(fact: DataFrame, as_of: datetime | None, days_back: int) -> DataFrame:
    """Rows whose UTC ingestion date is today minus `days_back` or later, with no upper bound."""
    start = day_start(today_of(as_of) - timedelta(days=days_back))
    return during(fact, start)


def _today(fact: DataFrame, as_of: datetime | None) -> DataFrame:
    start, end = day_bounds(today_of(as_of))
    return during(fact, start, end)


def corridor_fraud_trend(fact: DataFrame, as_of: datetime | None = None, days_back: int = 30,
                         min_transactions: int = 10) -> DataFrame:
    """Daily fraud, volume, latency and KYC metrics per origin/destination pair, for the dashboard.

    Two-level aggregation instead of a distinct count: rows are first combined per (day, corridor,
    customer) with partial aggregation inside each task, then per (day, corridor), where the number
    of distinct customers is simply the number of first-level rows. Means are carried as exact
    decimal sums and counts through both levels.
    """
    alert = is_alert("fraud_score")
    score = F.col("fraud_score")
    finite = ~F.isnan(score) & (F.abs(score) < F.lit(1e18))
    keys = ["transaction_date", "origin_country", "destination_country"]
    first = (
        _since(fact, as_of, days_back)
        .withColumn("transaction_date", F.to_date("ingestion_timestamp"))
        .groupBy(*keys, "customer_sk")
        .agg(F.count(F.lit(1)).alias("n"),
             F.count_if(alert).alias("h"),
             F.sum("amount_eur").alias("vol"),
             F.sum(F.when(alert, F.col("amount_eur"))).alias("fvol"),
             F.sum(F.when(finite, score).try_cast("decimal(38,18)")).alias("s_dec"),
             F.count(F.when(finite, score)).alias("n_fin"),
             F.count_if(score.isNotNull() & ~finite).alias("n_special"),
             F.sum(score).alias("s_dbl"), F.count(score).alias("n_score"),
             F.sum("processing_latency_ms").alias("s_lat"), F.count("processing_latency_ms").alias("n_lat"),
             F.count_if(F.col("kyc_verified")).alias("kyc"))
    )
    second = first.groupBy(*keys).agg(
        F.sum("n").alias("total_transactions"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("h").alias("high_risk_count"),
        F.sum("vol").cast("decimal(25,2)").alias("total_volume_eur"),
        F.coalesce(F.sum("fvol"), F.lit(0)).cast("decimal(25,2)").alias("flagged_volume_eur"),
        F.sum("s_dec").alias("s_dec"), F.sum("n_fin").alias("n_fin"), F.sum("n_special").alias("n_special"),
        F.sum("s_dbl").alias("s_dbl"), F.sum("n_score").alias("n_score"),
        F.sum("s_lat").alias("s_lat"), F.sum("n_lat").alias("n_lat"), F.sum("kyc").alias("kyc"),
    ).where(F.col("total_transactions") >= min_transactions)
    mean_score = F.when(F.col("n_special") > 0, F.round(F.col("s_dbl") / F.col("n_score"), 3)).otherwise(
        F.round(F.try_divide(F.col("s_dec"), F.col("n_fin")), 3).cast("double"))
    mean_latency = F.round(F.try_divide(F.col("s_lat").cast("decimal(38,0)"), F.col("n_lat")), 0).cast("double")
    return second.select(
        *keys,
        F.col("total_transactions").cast("long").alias("total_transactions"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        F.col("high_risk_count").cast("long").alias("high_risk_count"),
        ratio_half_up(F.col("high_risk_count"), F.col("total_transactions"), 2, 100).alias("fraud_rate_pct"),
        "total_volume_eur", "flagged_volume_eur",
        mean_score.alias("avg_fraud_score"),
        mean_latency.alias("avg_latency_ms"),
        ratio_half_up(F.col("kyc"), F.col("total_transactions"), 2, 100).alias("kyc_verified_pct"),
    ).orderBy(F.desc("transaction_date"), F.desc("fraud_rate_pct"))


def daily_fraud_rate_by_origin(fact: DataFrame, as_of: datetime | None = None,
                               days_back: int = 30) -> DataFrame:
    """Per day and origin country: count, alerts and fraud rate, with no minimum group size."""
    return (
        _since(fact, as_of, days_back)
        .withColumn("transaction_date", F.to_date("ingestion_timestamp"))
        .groupBy("transaction_date", "origin_country")
        .agg(F.count(F.lit(1)).alias("total_transactions"), count_alerts().alias("high_risk_count"))
        .withColumn("fraud_rate_pct",
                    ratio_half_up(F.col("high_risk_count"), F.col("total_transactions"), 2, 100))
        .orderBy(F.desc("transaction_date"), F.desc("fraud_rate_pct"))
    )


def fraud_rate_by_residency_hour(fact: DataFrame, customers: DataFrame,
                                 as_of: datetime | None = None) -> DataFrame:
    """Today's fraud rate (inclusive threshold) per customer residency and UTC hour.

    The fact is reduced to one row per (customer_sk, hour) before it meets the dimension, so the join
    moves pre-aggregated rows only.
    """
    per_customer_hour = (
        _today(fact, as_of)
        .groupBy("customer_sk", F.hour("ingestion_timestamp").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n"), count_alerts(inclusive=True).alias("flagged"))
    )
    dim = customers.select("customer_sk", "residency_cd")
    return (
        per_customer_hour.join(dim, "customer_sk")
        .groupBy("residency_cd", "hour_of_day")
        .agg(F.sum("n").cast("long").alias("total_transactions"),
             F.sum("flagged").cast("long").alias("flagged_transactions"))
        .withColumn("hour_of_day", F.col("hour_of_day").cast("int"))
        .withColumn("fraud_rate", safe_ratio(F.col("flagged_transactions"), F.col("total_transactions")))
        .orderBy(F.desc("fraud_rate"))
    )


def customer_alert_totals(fact: DataFrame, inclusive: bool = False, score_places: int = 4) -> DataFrame:
    """One row per customer_sk: rows, alerts, volume and rounded mean score (partial-aggregated)."""
    return fact.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("total_tx"),
        count_alerts(inclusive=inclusive).alias("fraud_alerts"),
        F.sum("amount_eur").cast("decimal(25,2)").alias("lifetime_volume_eur"),
        mean_half_up("fraud_score", score_places).alias("avg_fraud_score"),
    )


def top_fraud_customers(fact: DataFrame, customers: DataFrame, top: int = 50) -> DataFrame:
    """The customer versions with most alerts (inclusive threshold), ties by customer_sk."""
    totals = customer_alert_totals(fact, inclusive=True)
    return (
        totals.join(customers.select("customer_sk", "residency_cd"), "customer_sk")
        .select("customer_sk", "residency_cd",
                F.col("total_tx").alias("total_transactions"),
                "fraud_alerts",
                "avg_fraud_score")
        .orderBy(F.desc("fraud_alerts"), F.asc("customer_sk"))
        .limit(top)
    )


def fraud_rate_overall(fact: DataFrame) -> DataFrame:
    """Headline KPI: alerts over all stored transactions with an id."""
    with_id = F.col("transaction_id").isNotNull()
    return fact.agg(
        F.count_if(with_id).alias("transactions"),
        F.count_if(with_id & is_alert("fraud_score")).alias("alerts"),
    ).withColumn("fraud_rate", safe_ratio(F.col("alerts"), F.col("transactions")))


def weekend_spikes(fact: DataFrame) -> DataFrame:
    """Weekend against weekday: days, volume per day and alert rate.

    Two-level aggregation: first per UTC date (partial-aggregated), then per day type over at most
    one row per calendar date.
    """
    per_day = (
        fact.where(F.col("ingestion_timestamp").isNotNull())
        .withColumn("d", F.to_date("ingestion_timestamp"))
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum("amount_eur").alias("vol"),
             count_alerts().alias("alerts"))
        .withColumn("day_type", F.when(F.dayofweek("d").isin(1, 7), F.lit("weekend"))
                    .otherwise(F.lit("weekday")))
    )
    return (
        per_day.groupBy("day_type")
        .agg(F.count(F.lit(1)).alias("days"),
             F.sum("n").cast("long").alias("total_transactions"),
             F.sum("vol").cast("decimal(25,2)").alias("total_volume_eur"),
             F.sum("alerts").alias("_alerts"))
        .select("day_type", "days", "total_transactions",
                safe_ratio(F.col("total_transactions"), F.col("days")).alias("avg_daily_transactions"),
                "total_volume_eur",
                safe_ratio(F.col("total_volume_eur"), F.col("days")).alias("avg_daily_volume_eur"),
                safe_ratio(F.col("_alerts"), F.col("total_transactions")).alias("alert_rate"))
    )


def alert_concentration(fact: DataFrame, customers: DataFrame, residency: str = "BR",
                        top: float = 0.1) -> DataFrame:
    """Share of alerts produced by the top `top` fraction of one residency's current customers.

    Customers are grouped by their alert count into a histogram (one row per distinct count, small by
    construction); the k largest counts are summed from its descending running totals, so no window
    ever spans the customers themselves.
    """
    current = customers.where(F.col("valid_to").isNull() & (F.col("residency_cd") == F.lit(residency)))
    alerts = fact.where(is_alert("fraud_score")).groupBy("customer_sk").agg(F.count(F.lit(1)).alias("a"))
    per_customer = (current.select("customer_sk").join(alerts, "customer_sk", "left")
                    .select(F.coalesce("a", F.lit(0)).cast("long").alias("a")))
    hist = per_customer.groupBy("a").agg(F.count(F.lit(1)).alias("c"))
    everything = Window.partitionBy(F.lit(0))
    running = everything.orderBy(F.desc("a")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist.withColumn("n", F.sum("c").over(everything))
              .withColumn("k", F.ceil(F.lit(top) * F.col("n")).cast("long"))
              .withColumn("before", F.sum("c").over(running) - F.col("c"))
              .withColumn("take", F.greatest(F.lit(0), F.least(F.col("c"), F.col("k") - F.col("before")))))
    return (
        ranked.agg(F.max("n").alias("n"), F.max("k").alias("k"),
                   F.sum(F.col("a") * F.col("c")).alias("total"),
                   F.sum(F.col("take") * F.col("a")).alias("top"))
        .select(F.lit(residency).alias("residency"),
                F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("customers"),
                F.coalesce(F.col("k"), F.lit(0)).cast("long").alias("top_customers"),
                F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total_alerts"),
                F.coalesce(F.col("top"), F.lit(0)).cast("long").alias("top_alerts"))
        .withColumn("alert_share",
                    F.when(F.col("total_alerts") > 0, safe_ratio(F.col("top_alerts"), F.col("total_alerts"))))
    )


TOP_PRIORITY = "🎯 TOP 20% (High Priority)"
LOWER_PRIORITY = "Lower Priority"


def fraud_pareto(fact: DataFrame, customers: DataFrame, top: int = 100) -> DataFrame:
    """Current customers ranked by alerts with shares, cumulative share and intervention priority.

    A customer's cumulative count is the sum of alerts over customers with at least as many alerts
    (ties share it). That depends only on the alert count, so it is taken from a histogram with one
    row per distinct count; the top `top` customers are ranked on their own and joined to it. No
    window ever spans all customers.
    """
    current = customers.where(F.col("valid_to").isNull()).select("customer_sk", "cpf_token",
                                                                 "current_residency_cd")
    per_customer = fact.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("total_tx"),
        count_alerts().alias("fraud_alerts"),
        F.sum("amount_eur").cast("decimal(25,2)").alias("lifetime_volume_eur"))
    kept = per_customer.where(F.col("fraud_alerts") > 0).join(current, "customer_sk")
    hist = kept.groupBy("fraud_alerts").agg(F.count(F.lit(1)).alias("_c"))
    everything = Window.partitionBy(F.lit(0))
    running = everything.orderBy(F.desc("fraud_alerts")).rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    weight = F.col("fraud_alerts") * F.col("_c")
    hist = (hist.withColumn("_cum", F.sum(weight).over(running))
            .withColumn("_T", F.sum(weight).over(everything))
            .withColumn("_N", F.sum("_c").over(everything))
            .select("fraud_alerts", "_cum", "_T", "_N"))
    leaders = kept.orderBy(F.desc("fraud_alerts"), F.asc("customer_sk")).limit(top)
    ranked = leaders.withColumn(
        "customer_rank",
        F.row_number().over(everything.orderBy(F.desc("fraud_alerts"), F.asc("customer_sk"))).cast("int"))
    # The ranked side holds at most `top` rows, so it is the side that is broadcast.
    out = F.broadcast(ranked).join(hist, "fraud_alerts")
    value_per_alert = F.round(F.col("lifetime_volume_eur") / F.col("fraud_alerts"), 2).cast("double")
    return out.select(
        "customer_rank", "cpf_token", "current_residency_cd", "total_tx", "fraud_alerts",
        "lifetime_volume_eur",
        ratio_half_up(F.col("fraud_alerts"), F.col("_T"), 2, 100).alias("pct_of_total_alerts"),
        ratio_half_up(F.col("_cum"), F.col("_T"), 2, 100).alias("cumulative_pct"),
        ratio_half_up(F.col("customer_rank"), F.col("_N"), 1, 100).alias("customer_percentile"),
        value_per_alert.alias("eur_value_per_alert"),
        F.when(F.col("_cum") * 10 <= F.col("_T") * 8, F.lit(TOP_PRIORITY)).otherwise(F.lit(LOWER_PRIORITY))
        .alias("intervention_priority"),
    ).orderBy("customer_rank")


def daily_corridor_summary(fact: DataFrame) -> DataFrame:
    """Counts, alerts and sums per stored day, origin and destination; rows stored twice count twice."""
    return fact.groupBy("date_sk", "origin_country", "destination_country").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_sk").alias("unique_customers"),
        count_alerts().alias("alerts"),
        F.sum("amount_eur").cast("decimal(25,2)").alias("volume_eur"),
        F.sum("tax_withheld_eur").cast("decimal(25,2)").alias("tax_withheld_eur"))
