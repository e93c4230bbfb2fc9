"""Streams equal their batch forms and a restart from the checkpoint adds nothing."""

import os
import shutil
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from remitlake.plans import kyc as kyc_plans
from remitlake.sources.feeds import FACT_COLUMNS, FACT_SCHEMA, FEED_SCHEMA
from remitlake.streaming.kyc_stream import start_kyc_stream
from tests.helpers import bag

SALT = "fixture-salt"


def test_kyc_stream_restart_adds_nothing(spark, sf01):
    out = tempfile.mkdtemp(prefix="kyc-stream-")
    args = (spark, sf01, f"{out}/profiles", f"{out}/cp", SALT)
    start_kyc_stream(*args, file_name="profile_messages.parquet", trigger=None)
    def profiles():
        return spark.read.parquet(f"{out}/profiles").drop("ingestion_timestamp", "batch_id")

    first = bag(profiles().collect())
    start_kyc_stream(*args, file_name="profile_messages.parquet", trigger=None)
    assert first == bag(profiles().collect())
    batch = kyc_plans.kyc_batch_refine(spark, sf01)
    assert first == bag(batch.select(*profiles().columns).collect())
    errors = spark.read.parquet(f"{out}/profiles_errors")
    assert errors.count() + sum(first.values()) == spark.read.parquet(f"{sf01}/profile_messages.parquet").count()


def test_streams_read_tables_of_many_files(spark, sf01, tmp_path):
    from remitlake.plans import streams
    for name in ("profile_messages", "customer_versions"):
        spark.read.parquet(f"{sf01}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got, one = (streams.kyc_stream_ingest(spark, folder).drop("ingestion_timestamp") for folder in (str(tmp_path), sf01))
    assert bag(got.collect()) == bag(one.collect())


def arrival_parts(df, order, cuts):
    """The rows of `df` in parts that follow each other in `order`."""
    bounds = df.select(F.percentile_approx(order, cuts)).first()[0]
    for low, high in zip([None, *bounds], [*bounds, None]):
        part = df if low is None else df.where(F.col(order) >= low)
        yield part if high is None else part.where(F.col(order) < high)


def test_fraud_rate_windows_survive_stops(spark, sf01, tmp_path):
    from remitlake.plans import streams
    from remitlake.streaming.fraud_rate_stream import end_input, read_windows, start_fraud_rate_stream
    source, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    args = (spark, source, out, f"{out}/checkpoint")
    emitted = []
    for part in arrival_parts(spark.read.parquet(f"{sf01}/remit_feed.parquet"), "arrival_time", [0.3, 0.7]):
        part.write.mode("append").parquet(source)
        start_fraud_rate_stream(*args, trigger=None)
        emitted.append(read_windows(spark, out).count())
    end_input(spark, out)
    start_fraud_rate_stream(*args, trigger=None)
    assert 0 < emitted[0] < emitted[1] < emitted[2]
    assert bag(read_windows(spark, out).collect()) == bag(streams.stream_fraud_rate(spark, sf01).collect())


def test_corrections_leave_final_windows_alone(spark, tmp_path):
    """Made-up copies: (transaction, event time, arrival, score); a window is final an hour after its end."""
    from remitlake.sources.feeds import FEED_SCHEMA
    from remitlake.streaming.fraud_rate_stream import end_input, read_windows, start_fraud_rate_stream
    copies = [("moved", (10, 0), (10, 1), 0.9), ("late", (8, 0), (10, 2), 0.9), ("moved", (10, 7), (10, 30), 0.1), ("stays", (10, 6), (10, 40), 0.9),
              ("stays", (12, 0), (12, 1), 0.1), ("new", (12, 2), (12, 3), None), ("moved", (15, 0), (15, 1), 0.9), ("new", (12, 2), (15, 2), 0.9)]
    at = lambda time: datetime(2024, 6, 1, *time, tzinfo=timezone.utc)
    rows = [tuple({"transaction_id": name, "event_time": at(event), "arrival_time": at(arrival), "fraud_score": score}.get(f.name) for f in FEED_SCHEMA)
            for name, event, arrival, score in copies]
    for size in (len(rows), 3):
        source, out = f"{tmp_path}/feed{size}", f"{tmp_path}/out{size}"
        for start in range(0, len(rows), size):
            spark.createDataFrame(rows[start:start + size], FEED_SCHEMA).write.mode("append").parquet(source)
            start_fraud_rate_stream(spark, source, out, f"{out}/checkpoint", trigger=None)
        end_input(spark, out)
        start_fraud_rate_stream(spark, source, out, f"{out}/checkpoint", trigger=None)
        found = read_windows(spark, out).selectExpr("date_format(window_start, 'HH:mm')", "transactions", "alerts").collect()
        assert sorted(map(tuple, found)) == [("10:05", 2, 1), ("12:00", 1, 0)]


def test_late_rows_revise_alerts(spark, sf01, tmp_path):
    """Rows arrive in an order that has nothing to do with their times."""
    from remitlake.plans import streams
    from remitlake.streaming.alert_stream import read_alerts, start_alert_stream
    source, out = f"{tmp_path}/fact", f"{tmp_path}/out"
    fact = spark.read.parquet(f"{sf01}/remit_fact.parquet").where("ingestion_timestamp >= '2024-06-01'")
    fact.write.parquet(f"{tmp_path}/one/remit_fact.parquet")
    customers = spark.read.parquet(f"{sf01}/customer_versions.parquet")
    customers.write.parquet(f"{tmp_path}/one/customer_versions.parquet")
    for i in range(2):
        fact.where(F.abs(F.xxhash64("transaction_id")) % 2 == i).write.mode("append").parquet(source)
        start_alert_stream(spark, source, customers, f"{out}/stored", f"{out}/alerts", f"{out}/checkpoint", trigger=None)
    whole = streams.stream_high_risk_alerts(spark, f"{tmp_path}/one")
    assert bag(read_alerts(spark, f"{out}/alerts").collect()) == bag(whole.collect())


def fact_of(spark, out):
    return bag(spark.read.schema(FACT_SCHEMA).parquet(f"{out}/remit_fact").select(*FACT_COLUMNS).collect())
