"""Jobs for the SLA monitor, data-quality checks, tax reporting and the calendar."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.config import work_dir
from remitlake.operators import dimensions, latency, quality, structuring, summaries, tax
from remitlake.plans.loading import customer_dim_update, fact_write_partitioned
from remitlake.sources.tables import Tables


def latency_sla(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return latency.latency_sla(Tables(spark, base_dir).fact, as_of, exact=False)


def latency_sla_exact(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return latency.latency_sla(Tables(spark, base_dir).fact, as_of, exact=True)


def latency_p99_today(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return latency.latency_p99_today(Tables(spark, base_dir).fact, as_of, exact=False)


def latency_p99_today_exact(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return latency.latency_p99_today(Tables(spark, base_dir).fact, as_of, exact=True)


def volume_completeness(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                        expected: int = 55000) -> DataFrame:
    return quality.volume_completeness(Tables(spark, base_dir).fact, as_of, expected, period="day")


def volume_completeness_month(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                              expected: int = 55000) -> DataFrame:
    return quality.volume_completeness(Tables(spark, base_dir).fact, as_of, expected, period="month")


def dq_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_not_null(Tables(spark, base_dir).fact)


def dq_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_range(Tables(spark, base_dir).fact)


def dq_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_positive(Tables(spark, base_dir).fact)


def dq_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.dq_foreign_key(t.fact, t.customers)


def dq_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.dq_suite(t.fact, t.customers)


def dq_scorecard(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return quality.dq_scorecard(Tables(spark, base_dir).fact, as_of)


def tax_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return tax.tax_leakage(t.fact, t.customers, t.tax_rates)


def tax_leakage_share(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return tax.tax_leakage_share(t.fact, t.tax_rates)


def customer_tax_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return tax.customer_tax_statement(t.fact, t.customers, t.tax_rates)


def date_dimension(spark: SparkSession, base_dir: str, fiscal_start_month: int = 1) -> DataFrame:
    return dimensions.date_dimension(Tables(spark, base_dir).fact, fiscal_start_month)


def residency_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return dimensions.residency_transitions(t.customers, t.fact)


def fact_version_rekey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored transaction's version key against the version valid at its ingestion time."""
    t = Tables(spark, base_dir)
    fact = t.fact.select("transaction_id", "customer_sk", "ingestion_timestamp")
    ids = t.customers.select("customer_sk", "customer_id")
    with_id = fact.join(ids, "customer_sk", "left")
    keyed = dimensions.version_at(with_id, t.customers, "customer_id", "ingestion_timestamp")
    return keyed.select(
        "transaction_id", "customer_sk", "customer_id", "valid_customer_sk",
        (F.col("valid_customer_sk").isNull() | (F.col("valid_customer_sk") != F.col("customer_sk")))
        .alias("key_changed"))


def period_sla_from_daily_summaries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one summary per day of the fact, then report latency and customer reach per period from them alone."""
    out = out_dir or work_dir(spark, "daily-sketches")
    (summaries.daily_sketches(Tables(spark, base_dir).fact).repartition("date_sk").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date_sk").parquet(f"{out}/daily"))
    return summaries.period_report(spark.read.parquet(f"{out}/daily"))


def tax_shortfall_audit(spark: SparkSession, base_dir: str, fiscal_year: int = 2024, quarter: int = 2) -> DataFrame:
    """Transactions of one quarter with too little tax withheld; only that quarter's day folders are read."""
    t = Tables(spark, base_dir)
    days = F.col("date_sk").between(fiscal_year * 10_000 + quarter * 300 - 199, fiscal_year * 10_000 + quarter * 300 + 31)
    return tax.tax_shortfalls(fact_write_partitioned(spark, base_dir).where(days), t.customers, t.tax_rates)


def residency_tax_restatement(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tax per quarter and residency before and after customer profiles revealed earlier or missed moves."""
    t = Tables(spark, base_dir)
    return tax.residency_restatement(t.fact, t.customers, customer_dim_update(spark, base_dir, out_dir=out_dir), t.tax_rates)


def structuring_review(spark: SparkSession, base_dir: str, limit: Decimal = Decimal(10_000),
                       span: timedelta = timedelta(hours=24)) -> DataFrame:
    t = Tables(spark, base_dir)
    return structuring.structuring_review(t.fact, t.customers, limit, span)
