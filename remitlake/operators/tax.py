"""Tax leakage: expected against withheld tax per Irish fiscal quarter and customer residency.

The fact is first reduced to sums per (customer_sk, tax_period_sk, date_sk quarter); the rate is
constant within a tax period, so sum(amount) * rate equals the per-row sum of amount * rate exactly in
decimal arithmetic. Only those partial sums meet the dimensions. The rate table has one row per
country and year, so it is broadcast; the customer join is left to adaptive execution.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.functions.columns import safe_ratio
from remitlake.operators.dimensions import version_at


def quarter_of_date_sk(date_sk, fiscal_start_month: int = 1):
    month = (date_sk / 100).cast("long") % 100
    return (((month - fiscal_start_month + 12) % 12) / 3).cast("int") + 1


def fiscal_year_of_date_sk(date_sk, fiscal_start_month: int = 1):
    year = (date_sk / 10000).cast("long").cast("int")
    if fiscal_start_month == 1:
        return year
    month = (date_sk / 100).cast("long") % 100
    return F.when(month >= fiscal_start_month, year + 1).otherwise(year)


def tax_leakage(fact: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Per fiscal year, quarter and residency: withheld tax, expected tax and the share not withheld."""
    partial = (
        fact.groupBy("customer_sk", "tax_period_sk",
                     fiscal_year_of_date_sk(F.col("date_sk")).alias("fiscal_year_ie"),
                     quarter_of_date_sk(F.col("date_sk")).alias("quarter"))
        .agg(F.sum("amount_eur").alias("amount"), F.sum("tax_withheld_eur").alias("withheld"))
    )
    rate = F.broadcast(rates.select("tax_period_sk", "rate_pct"))
    dim = customers.select("customer_sk", F.col("residency_cd").alias("country"))
    joined = partial.join(rate, "tax_period_sk").join(dim, "customer_sk")
    grouped = joined.groupBy("fiscal_year_ie", "quarter", "country").agg(
        F.sum("withheld").cast("decimal(25,2)").alias("total_tax_withheld"),
        F.sum(F.col("amount") * F.col("rate_pct")).cast("decimal(31,6)").alias("expected_tax"),
    )
    leak = F.when((F.col("expected_tax") != 0) & F.col("total_tax_withheld").isNotNull(),
                  safe_ratio(F.col("expected_tax") - F.col("total_tax_withheld"), F.col("expected_tax")))
    return (grouped.withColumn("leakage_pct", leak)
            .orderBy(F.desc_nulls_last("leakage_pct")))


def tax_leakage_share(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Dashboard KPI: (withheld - expected) over all transferred EUR, as a signed fraction."""
    partial = fact.groupBy("tax_period_sk").agg(
        F.sum(F.when(F.col("tax_withheld_eur").isNotNull(), F.col("amount_eur"))).alias("amount_w"),
        F.sum("tax_withheld_eur").alias("withheld"),
        F.sum("amount_eur").alias("amount"),
    )
    rate = F.broadcast(rates.select("tax_period_sk", "rate_pct"))
    out = partial.join(rate, "tax_period_sk").agg(
        F.sum(F.col("withheld") - F.col("amount_w") * F.col("rate_pct")).cast("decimal(32,6)")
        .alias("withheld_minus_expected"),
        F.sum("amount").cast("decimal(25,2)").alias("total_amount_eur"),
    )
    return out.withColumn(
        "leakage_pct",
        F.when(F.col("total_amount_eur") != 0,
               safe_ratio(F.col("withheld_minus_expected"), F.col("total_amount_eur"))))


def customer_tax_statement(fact: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Per customer, fiscal year and taxing country: amounts, tax withheld, tax due and the balance.

    Rows stored twice count once. Sums per customer version and tax period meet the dimensions, so a
    customer with many transactions is one row by then.
    """
    partial = (fact.select("transaction_sk", "customer_sk", "tax_period_sk", "amount_eur", "tax_withheld_eur",
                           fiscal_year_of_date_sk(F.col("date_sk")).alias("fiscal_year"))
               .dropDuplicates(["transaction_sk"])
               .groupBy("customer_sk", "tax_period_sk", "fiscal_year")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_eur").alias("amount"),
                    F.sum("tax_withheld_eur").alias("withheld")))
    rate = F.broadcast(rates.select("tax_period_sk", "rate_pct", F.col("country_cd").alias("tax_country")))
    per_country = (partial.join(rate, "tax_period_sk")
                   .join(customers.select("customer_sk", "customer_id"), "customer_sk")
                   .groupBy("customer_id", "fiscal_year", "tax_country").agg(
                       F.sum("n").alias("transactions"),
                       F.sum("amount").cast("decimal(25,2)").alias("amount_eur"),
                       F.coalesce(F.sum("withheld"), F.lit(0)).cast("decimal(25,2)").alias("tax_withheld_eur"),
                       F.sum(F.col("amount") * F.col("rate_pct")).cast("decimal(31,6)").alias("expected_tax_eur")))
    year = Window.partitionBy("customer_id", "fiscal_year")
    return (per_country
            .withColumn("balance_eur", (F.col("expected_tax_eur") - F.col("tax_withheld_eur")).cast("decimal(32,6)"))
            .withColumn("dual_taxed", F.count(F.lit(1)).over(year) > 1))


def tax_shortfalls(fact: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Every transaction on which at least a cent too little was withheld, the largest shortfall first.

    A transaction stored twice counts once; a missing withholding counts as none.
    """
    rate = F.broadcast(rates.select("tax_period_sk", F.col("country_cd").alias("tax_country"), "rate_pct"))
    expected = F.col("amount_eur") * F.col("rate_pct")
    withheld = F.coalesce("tax_withheld_eur", F.lit(0).cast("decimal(15,2)"))
    return (fact.dropDuplicates(["transaction_sk"]).join(rate, "tax_period_sk")
            .withColumns({"expected_tax_eur": expected, "shortfall_eur": expected - withheld})
            .where(F.col("shortfall_eur") >= F.lit(Decimal("0.01")))
            .join(customers.select("customer_sk", "customer_id"), "customer_sk")
            .select("transaction_sk", "transaction_id", "customer_id", "date_sk", "tax_country", "amount_eur", "rate_pct",
                    "tax_withheld_eur", "expected_tax_eur", "shortfall_eur").orderBy(F.desc("shortfall_eur")))


def residency_restatement(fact: DataFrame, customers: DataFrame, updated: DataFrame, rates: DataFrame) -> DataFrame:
    """Tax per quarter and residency as first reported, and as the `updated` customer versions have it.

    A transaction's restated residency is that of its customer at its time; unknown ones stay as reported.
    """
    rate = F.broadcast(rates.select("tax_period_sk", "rate_pct"))
    versions = customers.select("customer_sk", "customer_id", F.upper("residency_cd").alias("reported"))
    rows = (fact.select("customer_sk", "tax_period_sk", "date_sk", "ingestion_timestamp", "amount_eur", "tax_withheld_eur")
            .join(rate, "tax_period_sk").join(versions, "customer_sk"))
    rows = version_at(rows, updated, "customer_id", "ingestion_timestamp", "restated", value="residency_cd").withColumns({
        "restated": F.coalesce("restated", "reported"), "expected": F.col("amount_eur") * F.col("rate_pct"),
        "withheld": F.coalesce("tax_withheld_eur", F.lit(0).cast("decimal(15,2)"))})
    moved = F.col("reported") != F.col("restated")
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("country")) for side in ("reported", "restated")])

    def total(side: str, column: str, dtype: str):
        of_side = F.sum(F.when(F.col("side") == side, F.col(column)))
        return F.coalesce(of_side, F.lit(0)).cast(dtype)

    return (rows.select(fiscal_year_of_date_sk(F.col("date_sk")).alias("fiscal_year_ie"),
                        quarter_of_date_sk(F.col("date_sk")).alias("quarter"), "expected", "withheld", moved.alias("moved"),
                        F.inline(sides))
            .groupBy("fiscal_year_ie", "quarter", "country").agg(
                total("reported", "expected", "decimal(31,6)").alias("reported_expected_tax"),
                total("restated", "expected", "decimal(31,6)").alias("restated_expected_tax"),
                total("reported", "withheld", "decimal(25,2)").alias("reported_tax_withheld"),
                total("restated", "withheld", "decimal(25,2)").alias("restated_tax_withheld"),
                F.count_if(F.col("moved") & (F.col("side") == "restated")).alias("moved_in"),
                F.count_if(F.col("moved") & (F.col("side") == "reported")).alias("moved_out")))
