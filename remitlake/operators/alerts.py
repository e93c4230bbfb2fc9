"""The high-risk review queue: today's alerts of current customers with velocity and amount flags."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.config import day_bounds, today_of
from remitlake.functions.columns import is_alert
from remitlake.functions.days import during
from remitlake.operators.velocity import trailing_hour_count

ALERT_COLUMNS = ["transaction_id", "customer_sk", "cpf_token", "current_residency_cd", "amount_eur",
                 "fraud_score", "fraud_reason", "tx_count_last_hour", "risk_level", "velocity_flag",
                 "amount_flag", "ingestion_timestamp"]


def current_versions(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("valid_to").isNull()).select("customer_sk", "cpf_token", "current_residency_cd")


def risk_level(score: Column) -> Column:
    return (F.when(score > 0.95, F.lit("CRITICAL")).when(score > 0.9, F.lit("HIGH"))
            .otherwise(F.lit("ELEVATED")))


def velocity_flag(count: Column, limit: int = 10) -> Column:
    return F.when(count > limit, F.lit("VELOCITY_ANOMALY")).otherwise(F.lit("NORMAL"))


def amount_flag(amount: Column, limit: int = 10000) -> Column:
    return F.when(amount > limit, F.lit("LARGE_AMOUNT")).otherwise(F.lit("STANDARD"))


def alert_candidates(fact: DataFrame, customers: DataFrame, start: datetime | None = None,
                     end: datetime | None = None) -> DataFrame:
    """Alert rows of current customers, optionally within [start, end); copies stay separate."""
    rows = fact.where(is_alert("fraud_score"))
    if start is not None:
        rows = during(rows, start, end)
    rows = rows.select("transaction_id", "customer_sk", "amount_eur", "fraud_score", "fraud_reason",
                       "ingestion_timestamp")
    return rows.join(current_versions(customers), "customer_sk")


def flag_alerts(candidates: DataFrame, population: DataFrame) -> DataFrame:
    """Add the one-hour count over `population` and the three classifications."""
    counted = trailing_hour_count(candidates, population.select("customer_sk", "ingestion_timestamp"))
    return counted.select(
        "transaction_id", "customer_sk", "cpf_token", "current_residency_cd", "amount_eur",
        "fraud_score", "fraud_reason", "tx_count_last_hour",
        risk_level(F.col("fraud_score")).alias("risk_level"),
        velocity_flag(F.col("tx_count_last_hour")).alias("velocity_flag"),
        amount_flag(F.col("amount_eur")).alias("amount_flag"),
        "ingestion_timestamp")


def high_risk_alerts(fact: DataFrame, customers: DataFrame, as_of: datetime | None = None,
                     limit: int | None = 100, restrict=None) -> DataFrame:
    """Today's riskiest alerts, score then time descending, then transaction id.

    Only facts from one hour before today's midnight onward can fall in a candidate's hour, and only
    those of customers with a candidate; the count reads just that slice of the fact. `restrict` is
    an optional candidates -> candidates filter (e.g. an entitlement) applied before the limit.
    """
    start, end = day_bounds(today_of(as_of))
    candidates = alert_candidates(fact, customers, start, end)
    if restrict is not None:
        candidates = restrict(candidates)
    order = [F.desc("fraud_score"), F.desc("ingestion_timestamp"), F.asc("transaction_id")]
    if limit:  # the order doesn't depend on the count, so only the rows shown are counted for
        candidates = candidates.orderBy(*order).limit(limit)
    keys = candidates.select("customer_sk").distinct()
    window_rows = (during(fact, start - timedelta(hours=1), end)
                   .select("customer_sk", "ingestion_timestamp")
                   .join(keys, "customer_sk", "left_semi"))
    return flag_alerts(candidates, window_rows).orderBy(*order)
