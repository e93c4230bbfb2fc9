"""Jobs for the review queue, investigations, the Pareto view and model features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.operators import alerts, features, fraud, privacy, timeline, velocity
from remitlake.sources.tables import Tables

FEATURES_VIEW = "fraud_features"


def customer_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    return velocity.customer_velocity(Tables(spark, base_dir).fact)


def high_risk_alerts(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return alerts.high_risk_alerts(t.fact, t.customers, as_of)


def entitled_high_risk_alerts(spark: SparkSession, base_dir: str, principal: str = "analyst-br-01",
                              as_of: datetime | None = None) -> DataFrame:
    """The review queue restricted, before the limit, to the principal's entitled residencies."""
    t = Tables(spark, base_dir)
    grants = t.access_grants

    def restrict(candidates: DataFrame) -> DataFrame:
        return privacy.entitled_rows(candidates, grants, principal, "current_residency_cd", as_of)

    return alerts.high_risk_alerts(t.fact, t.customers, as_of, restrict=restrict)


def customer_fraud_timeline(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return timeline.customer_fraud_timeline(t.customers, t.fact, as_of)


def customer_fraud_timeline_matched(spark: SparkSession, base_dir: str,
                                    as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return timeline.customer_fraud_timeline(t.customers, t.fact, as_of, count_matched=True)


def customer_fraud_timeline_for_token(spark: SparkSession, base_dir: str, cpf_token: str | None = None,
                                      as_of: datetime | None = None) -> DataFrame:
    """Timeline of the customer with the given CPF token (exact match; NULL matches nothing)."""
    t = Tables(spark, base_dir)
    tokens = spark.createDataFrame([(cpf_token,)], "cpf_token string").where("cpf_token IS NOT NULL")
    return timeline.timeline_for_tokens(t.customers, t.fact, tokens, as_of)


def alerted_customer_timelines(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    queue = alerts.high_risk_alerts(t.fact, t.customers, as_of)
    return timeline.timeline_for_tokens(t.customers, t.fact, queue.select("cpf_token"), as_of)


def fraud_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fraud.fraud_pareto(t.fact, t.customers)


def fraud_features(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Training rows, also published as the temporary view `fraud_features`."""
    t = Tables(spark, base_dir)
    df = features.fraud_features(t.fact, t.customers, as_of)
    df.createOrReplaceTempView(FEATURES_VIEW)
    return df


def fraud_features_point_in_time(spark: SparkSession, base_dir: str,
                                 as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return features.fraud_features(t.fact, t.customers, as_of, point_in_time=True)
