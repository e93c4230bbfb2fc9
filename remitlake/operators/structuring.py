"""Structuring: large sums moved in a short time through transactions that each stay below a reporting limit."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.config import checkpointed
from remitlake.operators.velocity import trailing_sum


def structuring_review(fact: DataFrame, customers: DataFrame, limit: Decimal = Decimal(10_000),
                       span: timedelta = timedelta(hours=24)) -> DataFrame:
    """Customers whose transactions of at most `limit` add up to more than that within `span`.

    All versions of a customer count together, and a transaction stored twice counts once. The peak is the
    largest total of the `span` up to any transaction; of several, the earliest.
    """
    micros = span // timedelta(microseconds=1)
    amount, time = F.col("amount_eur"), F.col("ingestion_timestamp")
    single = fact.where((amount > 0) & (amount <= F.lit(limit)) & time.isNotNull()).select(
        "transaction_sk", "customer_sk", "amount_eur", "ingestion_timestamp").dropDuplicates(["transaction_sk"])
    rows = checkpointed(single.join(customers.select("customer_sk", "customer_id"), "customer_sk")
                        .select("customer_id", "amount_eur", "ingestion_timestamp"))
    totals = trailing_sum(rows, None, micros, amount.cast("decimal(25,2)"), "customer_id", "ingestion_timestamp", "total", with_start=False)
    above = F.col("total") > F.lit(limit)
    peaks = totals.where(above).groupBy("customer_id").agg(
        F.max("total").cast("decimal(25,2)").alias("peak_eur"),
        F.max_by("ingestion_timestamp", F.struct("total", -F.unix_micros(time))).alias("peak_end"),
        F.count(F.lit(1)).alias("breaches"))
    inside = (time <= F.col("peak_end")) & (F.unix_micros(time) > F.unix_micros("peak_end") - micros)
    return (rows.join(peaks, "customer_id").where(inside)
            .groupBy("customer_id", "peak_eur", "peak_end", "breaches")
            .agg(F.min("ingestion_timestamp").alias("peak_start"), F.count(F.lit(1)).alias("peak_transactions"))
            .select("customer_id", "peak_eur", "peak_start", "peak_end", "peak_transactions", "breaches"))
