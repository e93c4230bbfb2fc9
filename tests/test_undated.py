"""Rows without a time keep their place in per-row results and stay out of history and day counts."""

from datetime import datetime

from pyspark.sql import functions as F

from remitlake.operators import fraud
from remitlake.plans import investigation
from remitlake.sources.tables import Tables


def test_velocity_keeps_every_row(spark, odd):
    fact = Tables(spark, odd).fact
    assert fact.where("ingestion_timestamp IS NULL").count() > 0
    assert investigation.customer_velocity(spark, odd).count() == fact.count()


def test_weekend_days_are_dated(spark, odd):
    fact = Tables(spark, odd).fact
    days = {r["day_type"]: r["days"] for r in fraud.weekend_spikes(fact).collect()}
    dates = [r[0] for r in fact.select(F.to_date("ingestion_timestamp")).distinct().collect() if r[0]]
    weekend = sum(d.weekday() >= 5 for d in dates)
    assert days == {"weekend": weekend, "weekday": len(dates) - weekend}


def test_point_in_time_history_ignores_undated_rows(spark, odd):
    fact = Tables(spark, odd).fact
    dated = fact.where("ingestion_timestamp IS NOT NULL")
    from remitlake.operators.features import fraud_features
    counts = [fraud_features(f, Tables(spark, odd).customers, datetime(2024, 6, 30), point_in_time=True)
              .agg(F.count("*"), F.sum("customer_historical_tx_count")).first() for f in (fact, dated)]
    assert counts[0] == counts[1]


def test_null_token_matches_nothing(spark, sf01):
    assert investigation.customer_fraud_timeline_for_token(spark, sf01, None).count() == 0
