"""Jobs for the fraud dashboard and review queue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from remitlake.operators import fraud
from remitlake.sources.tables import Tables


def corridor_fraud_trend(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return fraud.corridor_fraud_trend(Tables(spark, base_dir).fact, as_of)


def daily_fraud_rate_by_origin(spark: SparkSession, base_dir: str,
                               as_of: datetime | None = None) -> DataFrame:
    return fraud.daily_fraud_rate_by_origin(Tables(spark, base_dir).fact, as_of)


def fraud_rate_by_residency_hour(spark: SparkSession, base_dir: str,
                                 as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return fraud.fraud_rate_by_residency_hour(t.fact, t.customers, as_of)


def top_fraud_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fraud.top_fraud_customers(t.fact, t.customers)


def fraud_rate_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.fraud_rate_overall(Tables(spark, base_dir).fact)


def weekend_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.weekend_spikes(Tables(spark, base_dir).fact)


def alert_concentration(spark: SparkSession, base_dir: str, residency: str = "BR",
                        top: float = 0.1) -> DataFrame:
    t = Tables(spark, base_dir)
    return fraud.alert_concentration(t.fact, t.customers, residency, top)
