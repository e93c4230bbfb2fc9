"""Investigation timeline: behaviour in each residency period (customer version).

The fact meets the versions through an inner equi-join on customer_sk with the validity range as a
residual (adaptive execution can split a hot customer's partition on an inner join), is reduced to
one row per version, and only then is attached to every version with a one-to-one left join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.config import as_utc
from remitlake.functions.columns import count_alerts, mean_half_up, ratio_half_up, ts_lit

IMMEDIATE = "🚨 Immediate fraud after onboarding"
HIGH_RATE = "⚠️ High fraud rate"
NO_TRANSACTIONS = "❓ Residency change without transactions"
NORMAL = "✅ Normal pattern"

TIMELINE_COLUMNS = ["cpf_token", "residency_cd", "residency_start", "residency_end", "tx_count",
                    "total_volume_eur", "avg_fraud_score", "high_risk_tx_count", "fraud_tx_pct",
                    "first_tx_timestamp", "last_tx_timestamp", "residency_duration_days",
                    "investigation_notes"]


def customer_fraud_timeline(customers: DataFrame, fact: DataFrame, as_of: datetime | None = None,
                            count_matched: bool = False) -> DataFrame:
    """One row per version. By default an empty period reports tx_count 1 (a count of the outer-join
    row); `count_matched=True` counts matched facts only, so empty closed periods are flagged."""
    end_ts = ts_lit(as_utc(as_of))
    versions = customers.select("customer_sk", "cpf_token", "residency_cd", "valid_from", "valid_to")
    bounds = versions.select("customer_sk", "valid_from", F.coalesce("valid_to", end_ts).alias("_end"))
    facts = fact.select("customer_sk", "ingestion_timestamp", "amount_eur", "fraud_score")
    matched = facts.join(bounds, "customer_sk").where(
        F.col("ingestion_timestamp").between(F.col("valid_from"), F.col("_end")))
    per_version = matched.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount_eur").cast("decimal(25,2)").alias("total_volume_eur"),
        mean_half_up("fraud_score", 3).alias("avg_fraud_score"),
        count_alerts().alias("_alerts"),
        F.min("ingestion_timestamp").alias("first_tx_timestamp"),
        F.max("ingestion_timestamp").alias("last_tx_timestamp"),
    )
    joined = versions.join(per_version, "customer_sk", "left")
    empty = F.lit(0) if count_matched else F.lit(1)
    tx_count = F.coalesce(F.col("_n"), empty).cast("long")
    high = F.coalesce(F.col("_alerts"), F.lit(0)).cast("long")
    end = F.coalesce(F.col("valid_to"), end_ts)
    out = joined.select(
        "cpf_token", "residency_cd",
        F.col("valid_from").alias("residency_start"), F.col("valid_to").alias("residency_end"),
        tx_count.alias("tx_count"), "total_volume_eur", "avg_fraud_score",
        high.alias("high_risk_tx_count"),
        ratio_half_up(high, tx_count, 2, 100).alias("fraud_tx_pct"),
        "first_tx_timestamp", "last_tx_timestamp",
        ((F.unix_micros(end) - F.unix_micros(F.col("valid_from"))) / F.lit(86_400_000_000))
        .cast("long").alias("residency_duration_days"),
    )
    note = (F.when((F.col("high_risk_tx_count") > 0) & (F.col("tx_count") <= 5), F.lit(IMMEDIATE))
            .when(F.col("fraud_tx_pct") > 30, F.lit(HIGH_RATE))
            .when(F.col("residency_end").isNotNull() & (F.col("tx_count") == 0), F.lit(NO_TRANSACTIONS))
            .otherwise(F.lit(NORMAL)))
    return out.withColumn("investigation_notes", note).orderBy(F.desc("residency_start"))


def timeline_for_tokens(customers: DataFrame, fact: DataFrame, tokens: DataFrame,
                        as_of: datetime | None = None, count_matched: bool = False) -> DataFrame:
    """Timelines of the versions whose cpf_token is in `tokens` (a one-column DataFrame `cpf_token`)."""
    chosen = customers.join(tokens.where(F.col("cpf_token").isNotNull()).distinct(), "cpf_token", "left_semi")
    return customer_fraud_timeline(chosen, fact, as_of, count_matched)
