"""Alert stream: store each arriving batch of fact rows, then raise and revise its high-risk alerts.

The alert table is partitioned by day. A row counts in the hour after it, so each micro-batch computes
the alerts of the days within an hour of its rows anew from the stored rows and replaces those days.
Late rows thereby revise earlier alerts, and a replayed batch writes the same days again.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.columns import in_day
from remitlake.operators import alerts
from remitlake.sources.feeds import FACT_COLUMNS, FACT_SCHEMA, schema
from remitlake.streaming.common import read_table_stream, run

ALERT_SCHEMA = schema(
    "transaction_id string, customer_sk bigint, cpf_token string, current_residency_cd string, "
    "amount_eur decimal(15,2), fraud_score double, fraud_reason string, tx_count_last_hour bigint, "
    "risk_level string, velocity_flag string, amount_flag string, ingestion_timestamp timestamp")
HOUR = timedelta(hours=1)


def write_batch(batch: DataFrame, batch_id: int, customers: DataFrame, store: str, alert_path: str) -> None:
    spark = batch.sparkSession
    folder = f"{store}/batch_id={batch_id}"
    batch.select(*FACT_COLUMNS).write.mode("overwrite").parquet(folder)
    stored = spark.read.schema(FACT_SCHEMA).parquet(store)
    time = F.col("ingestion_timestamp")
    reach = F.explode(F.array(F.to_date(time), F.to_date(time + F.expr("INTERVAL 1 HOUR"))))
    # One value for each day that the batch touches; undated rows have a day of their own.
    days = {r.day for r in spark.read.schema(FACT_SCHEMA).parquet(folder).select(reach.alias("day")).distinct().collect()}
    dated = sorted(days - {None})
    touched = time.isNull() if None in days else F.lit(False)
    population = stored.where(F.lit(False))
    if dated:
        first, last = (datetime(d.year, d.month, d.day, tzinfo=timezone.utc) for d in (dated[0], dated[-1]))
        end = last + timedelta(days=1)
        touched = touched | (in_day("ingestion_timestamp", first, end) & F.to_date(time).isin(dated))
        population = stored.where(in_day("ingestion_timestamp", first - HOUR, end))
    candidates = alerts.alert_candidates(stored.where(touched), customers)
    population = population.join(candidates.select("customer_sk").distinct(), "customer_sk", "left_semi")
    (alerts.flag_alerts(candidates, population).withColumn("alert_day", F.to_date(time)).repartition("alert_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("alert_day").parquet(alert_path))


def start_alert_stream(spark: SparkSession, source_dir: str, customers: DataFrame, store: str,
                       alert_path: str, checkpoint: str, file_name: str = "*.parquet",
                       trigger: str | None = "1 minute"):
    rows = read_table_stream(spark, source_dir, file_name, FACT_SCHEMA)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_batch(df, bid, customers, store, alert_path)))
    return run(writer, trigger)


def read_alerts(spark: SparkSession, alert_path: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(alert_path).select(*ALERT_SCHEMA.names)
