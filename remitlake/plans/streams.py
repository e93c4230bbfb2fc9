"""Stream jobs run to completion over a folder of tables (a bounded backfill with `availableNow`).

Each job streams one table of the folder through its Structured Streaming pipeline with a
checkpoint, then returns the table the stream produced.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from remitlake.config import work_dir
from remitlake.plans.kyc import EXAMPLE_SALT
from remitlake.sources.feeds import FACT_COLUMNS, FACT_SCHEMA
from remitlake.sources.tables import FACT, FEED, PROFILE_MESSAGES, REMIT_FILES, Tables
from remitlake.streaming.alert_stream import read_alerts, start_alert_stream
from remitlake.streaming.feed_stream import start_feed_stream, start_file_stream
from remitlake.streaming.fraud_rate_stream import end_input, read_windows, start_fraud_rate_stream
from remitlake.streaming.kyc_stream import start_kyc_stream


def kyc_stream_ingest(spark: SparkSession, base_dir: str, salt: str = EXAMPLE_SALT,
                      out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "kyc-stream")
    start_kyc_stream(spark, base_dir, f"{out}/kyc_profiles", f"{out}/_checkpoint", salt,
                     file_name=f"{PROFILE_MESSAGES}.parquet", trigger=None)
    return spark.read.parquet(f"{out}/kyc_profiles").drop("batch_id")


def remit_feed_stream_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "feed-stream")
    t = Tables(spark, base_dir)
    start_feed_stream(spark, base_dir, t.customers, t.tax_rates, out, f"{out}/_checkpoint",
                      file_name=f"{FEED}.parquet", trigger=None)
    return spark.read.schema(FACT_SCHEMA).parquet(f"{out}/remit_fact").select(*FACT_COLUMNS)


def delivered_files_stream_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fact as loaded from delivered CSV and JSON files, which are read as a stream."""
    out = out_dir or work_dir(spark, "file-stream")
    t = Tables(spark, base_dir)
    start_file_stream(spark, base_dir, t.customers, t.tax_rates, out, f"{out}/_checkpoint",
                      file_name=f"{REMIT_FILES}.parquet", trigger=None)
    return spark.read.schema(FACT_SCHEMA).parquet(f"{out}/remit_fact").select(*FACT_COLUMNS)


def stream_high_risk_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "alert-stream")
    t = Tables(spark, base_dir)
    start_alert_stream(spark, base_dir, t.customers, f"{out}/stored", f"{out}/alerts",
                       f"{out}/_checkpoint", file_name=f"{FACT}.parquet", trigger=None)
    return read_alerts(spark, f"{out}/alerts")


def stream_fraud_rate(spark: SparkSession, base_dir: str, allowed_lateness: timedelta = timedelta(hours=1),
                      out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "fraud-rate-stream")
    def read_available() -> None:
        start_fraud_rate_stream(spark, base_dir, out, f"{out}/_checkpoint", allowed_lateness,
                                file_name=f"{FEED}.parquet", trigger=None)

    read_available()
    end_input(spark, out)
    read_available()
    return read_windows(spark, out)
