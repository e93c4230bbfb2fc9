"""Data-quality rules over the fact, a one-pass suite, the volume check and the platform scorecard.

Each rule returns (rule, total, failed, pass_rate, threshold, passed). pass_rate is NULL and passed
is true when no row is in scope. The suite computes all four rules from one scan: the fact is first
reduced to counts per customer_sk, which then meet the dimension's keys for the foreign-key rule.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.config import as_utc, day_bounds, day_start, today_of
from remitlake.functions.columns import safe_ratio, ts_lit
from remitlake.functions.days import during

RULE_SCHEMA = "rule string, total bigint, failed bigint, pass_rate double, threshold double, passed boolean"


def _verdict(rule: str, total: Column, failed: Column, threshold: float) -> list[Column]:
    total = F.coalesce(total, F.lit(0)).cast("long")
    failed = F.coalesce(failed, F.lit(0)).cast("long")
    rate = F.when(total > 0, (total - failed).cast("double") / total.cast("double"))
    return [F.lit(rule).alias("rule"), total.alias("total"), failed.alias("failed"),
            rate.alias("pass_rate"), F.lit(float(threshold)).alias("threshold"),
            F.coalesce(rate >= F.lit(float(threshold)), F.lit(True)).alias("passed")]


def dq_not_null(df: DataFrame, col: str = "transaction_id", threshold: float = 1.0) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col(col).isNull()).alias("f")).select(
        *_verdict(f"expect_{col}_not_null", F.col("t"), F.col("f"), threshold))


def _out_of_range(c: Column, lo: float, hi: float) -> Column:
    return F.isnan(c) | (c < F.lit(lo)) | (c > F.lit(hi))


def dq_range(df: DataFrame, col: str = "fraud_score", lo: float = 0.0, hi: float = 1.0,
             threshold: float = 1.0) -> DataFrame:
    c = F.col(col)
    return df.agg(F.count(c).alias("t"), F.count_if(c.isNotNull() & _out_of_range(c, lo, hi)).alias("f")).select(
        *_verdict(f"expect_{col}_range", F.col("t"), F.col("f"), threshold))


def dq_positive(df: DataFrame, col: str = "amount_eur", threshold: float = 0.999) -> DataFrame:
    c = F.col(col)
    return df.agg(F.count(c).alias("t"), F.count_if(c <= 0).alias("f")).select(
        *_verdict(f"expect_{col}_positive", F.col("t"), F.col("f"), threshold))


def dq_foreign_key(df: DataFrame, dim: DataFrame, key: str = "customer_sk",
                   threshold: float = 1.0) -> DataFrame:
    """Rows whose key is missing from the dimension. The fact is reduced to counts per key first."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    keys = dim.select(key).distinct().withColumn("_hit", F.lit(True))
    joined = per_key.join(keys, key, "left")
    return joined.agg(F.sum("n").alias("t"), F.sum(F.when(F.col("_hit").isNull(), F.col("n"))).alias("f")).select(
        *_verdict(f"expect_{key}_foreign_key", F.col("t"), F.col("f"), threshold))


def dq_suite(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """All four fact rules from one scan of the fact."""
    score, amount = F.col("fraud_score"), F.col("amount_eur")
    per_key = fact.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("transaction_id").isNull()).alias("id_null"),
        F.count(score).alias("score_n"),
        F.count_if(score.isNotNull() & _out_of_range(score, 0.0, 1.0)).alias("score_bad"),
        F.count(amount).alias("amount_n"),
        F.count_if(amount <= 0).alias("amount_bad"),
    )
    keys = customers.select("customer_sk").distinct().withColumn("_hit", F.lit(True))
    totals = per_key.join(keys, "customer_sk", "left").agg(
        F.sum("n").alias("n"), F.sum("id_null").alias("id_null"),
        F.sum("score_n").alias("score_n"), F.sum("score_bad").alias("score_bad"),
        F.sum("amount_n").alias("amount_n"), F.sum("amount_bad").alias("amount_bad"),
        F.sum(F.when(F.col("customer_sk").isNotNull(), F.col("n"))).alias("fk_n"),
        F.sum(F.when(F.col("customer_sk").isNotNull() & F.col("_hit").isNull(), F.col("n"))).alias("fk_bad"),
    )
    rules = [
        _verdict("expect_transaction_id_not_null", F.col("n"), F.col("id_null"), 1.0),
        _verdict("expect_fraud_score_range", F.col("score_n"), F.col("score_bad"), 1.0),
        _verdict("expect_amount_eur_positive", F.col("amount_n"), F.col("amount_bad"), 0.999),
        _verdict("expect_customer_sk_foreign_key", F.col("fk_n"), F.col("fk_bad"), 1.0),
    ]
    structs = F.array(*[F.struct(*cols) for cols in rules])
    return totals.select(F.inline(structs))


def volume_completeness(fact: DataFrame, as_of: datetime | None = None, expected: int = 55000,
                        period: str = "day", ratio: float = 0.98) -> DataFrame:
    """One row, passes_check: stored rows with an id in the period over `expected`, above `ratio`."""
    today = today_of(as_of)
    if period == "day":
        start, end = day_bounds(today)
    elif period == "month":
        start = day_start(date(today.year, today.month, 1))
        nxt = date(today.year + (today.month == 12), today.month % 12 + 1, 1)
        end = day_start(nxt)
    else:
        raise ValueError(f"period must be 'day' or 'month', not {period!r}")
    n = F.count_if(F.col("transaction_id").isNotNull())
    return (during(fact, start, end)
            .agg(n.alias("n"))
            .select((F.try_divide(F.col("n").cast("double"), F.lit(float(expected))) > F.lit(ratio))
                    .alias("passes_check")))


def dq_scorecard(fact: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Completeness (>98%), validity (>99.5%) and freshness (<15 minutes), one row each."""
    as_of = as_utc(as_of)
    required = ["transaction_sk", "customer_sk", "date_sk", "tax_period_sk", "transaction_id",
                "amount_eur", "amount_brl", "fx_rate"]
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    score = F.col("fraud_score")
    valid = (score.isNull() | (~F.isnan(score) & score.between(0.0, 1.0))) & (F.col("amount_eur") > 0)
    agg = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(complete).alias("complete"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("valid"),
        F.max(F.when(F.col("ingestion_timestamp") <= ts_lit(as_of), F.col("ingestion_timestamp"))).alias("latest"),
    )
    fresh = (F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("latest"))).cast("double") / 60_000_000.0
    metrics = F.array(
        F.struct(F.lit("completeness").alias("metric"), safe_ratio(F.col("complete"), F.col("n")).alias("value"),
                 F.lit(0.98).alias("threshold"), F.lit(">").alias("op")),
        F.struct(F.lit("validity").alias("metric"), safe_ratio(F.col("valid"), F.col("n")).alias("value"),
                 F.lit(0.995).alias("threshold"), F.lit(">").alias("op")),
        F.struct(F.lit("freshness_minutes").alias("metric"), fresh.alias("value"),
                 F.lit(15.0).alias("threshold"), F.lit("<").alias("op")),
    )
    rows = agg.select(F.inline(metrics))
    passed = F.when(F.col("op") == ">", F.col("value") > F.col("threshold")).otherwise(
        F.col("value") < F.col("threshold"))
    return rows.select("metric", "value", "threshold", F.coalesce(passed, F.lit(False)).alias("passed"))


GROUP = "arrival_date date, source_system string, id_null boolean, score int, amount int, customer int"


def quality_signature(known: Column) -> Column:
    """A row's day, source and outcome per rule as text; `known` tells whether its customer exists.

    Outcomes are 0 for a pass, 1 for a failure and NULL where the rule doesn't apply.
    """
    score, amount = F.col("fraud_score"), F.col("amount_eur")
    return F.to_json(F.struct(
        F.to_date("arrival_time").alias("arrival_date"), "source_system", F.col("transaction_id").isNull().alias("id_null"),
        F.when(score.isNotNull(), _out_of_range(score, 0.0, 1.0).cast("int")).alias("score"), (amount <= 0).cast("int").alias("amount"),
        F.when(F.col("customer_id").isNotNull(), (~known).cast("int")).alias("customer")))


def quality_log(signatures: DataFrame) -> DataFrame:
    """One verdict per day, source and rule from signatures (`item`) and their `count`."""
    n = F.col("count")
    groups = signatures.select(F.from_json("item", GROUP).alias("g"), "count").select("g.*", "count").groupBy(
        "arrival_date", "source_system").agg(
        F.sum(n).alias("rows"), F.sum(F.when(F.col("id_null"), n)).alias("id_bad"),
        *[F.sum(F.when(F.col(c).isNotNull(), n)).alias(f"{c}_n") for c in ("score", "amount", "customer")],
        *[F.sum(F.col(c) * n).alias(f"{c}_bad") for c in ("score", "amount", "customer")])
    rules = [("expect_transaction_id_not_null", "rows", "id_bad", 1.0), ("expect_fraud_score_range", "score_n", "score_bad", 1.0),
             ("expect_amount_eur_positive", "amount_n", "amount_bad", 0.999),
             ("expect_customer_id_known", "customer_n", "customer_bad", 1.0)]
    verdicts = F.array(*[F.struct(*_verdict(rule, F.col(total), F.col(failed), limit)) for rule, total, failed, limit in rules])
    return groups.select("arrival_date", "source_system", F.inline(verdicts))
