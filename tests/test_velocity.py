"""Bucketed trailing windows equal the plain per-customer windows, also for a hot customer."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from remitlake.operators.velocity import trailing_hour_count, trailing_row_mean
from tests.helpers import bag


def made_up_rows(spark):
    """Made-up transactions: one hot customer with bursts across hour and day edges, copies, NaN."""
    rnd = random.Random(7)
    rows, sk = [], 0
    start = datetime(2024, 6, 28, 22, 30)
    for cust, n in [(1, 400), (2, 25), (3, 3)]:
        t = start
        for _ in range(n):
            t += timedelta(minutes=rnd.choice([0, 1, 2, 7, 30, 59, 60, 61]))
            sk += 1
            score = rnd.choice([None, float("nan"), 0.1, 0.85, 0.5, 0.95])
            rows.append((sk, f"TX{sk}", cust, t, score))
            if rnd.random() < 0.05:
                rows.append((sk, f"TX{sk}", cust, t, score))
    return spark.createDataFrame(rows, "transaction_sk long, transaction_id string, customer_sk long, "
                                       "ingestion_timestamp timestamp, fraud_score double")


def test_row_mean_matches_plain_window(spark):
    df = made_up_rows(spark)
    got = trailing_row_mean(df, block_rows=40)
    w = Window.partitionBy("customer_sk").orderBy("ingestion_timestamp", "transaction_sk").rowsBetween(-30, -1)
    plain = df.withColumn("avg_fraud_score_30d", F.avg("fraud_score").over(w))
    assert bag(got.collect()) == bag(plain.select(*got.columns).collect())


def test_hour_count_matches_plain_window(spark):
    df = made_up_rows(spark)
    got = trailing_hour_count(df)
    w = (Window.partitionBy("customer_sk").orderBy(F.unix_micros("ingestion_timestamp"))
         .rangeBetween(-3_600_000_000, 0))
    plain = df.withColumn("tx_count_last_hour", F.count(F.lit(1)).over(w))
    assert bag(got.collect()) == bag(plain.select(*got.columns).collect())


def test_a_busy_hour_costs_as_much_as_its_rows(spark):
    """A hundred thousand made-up rows of one customer within fifty minutes; a sliding frame would take minutes."""
    rows = spark.range(100_000).select(F.lit(1).alias("customer_sk"), "id", F.timestamp_millis(1_717_200_000_000 + F.col("id") * 30).alias("ingestion_timestamp"))
    got = trailing_hour_count(rows)
    assert got.where(F.col("tx_count_last_hour") != F.col("id") + 1).count() == 0 and got.count() == 100_000
