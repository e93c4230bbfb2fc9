"""The stored transaction fact: partitioned by day, clustered by customer, with description and labels.

Rows are range-partitioned on (date_sk, customer_sk, transaction_sk) before writing. The third key
lets one customer's day be split over several files when that customer owns a large share of the
data, while each file stays sorted by customer inside its day. A filter on date_sk then reads only
the matching day folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.columns import yyyymmdd
from remitlake.sources.feeds import FACT_COLUMNS

FACT_DESCRIPTION = "One immutable row per cross-border transaction, partitioned by day and clustered by customer"
FACT_LABELS = {"domain": "payments", "layer": "curated", "contains_pii": "tokens_only", "retention_years": "7"}

SORT_KEYS = ["date_sk", "customer_sk", "transaction_sk"]


def date_sk_mismatch(df: DataFrame) -> F.Column:
    """True when date_sk is NULL or differs from the yyyyMMdd of ingestion_timestamp in UTC."""
    return F.coalesce(F.col("date_sk") != yyyymmdd(F.col("ingestion_timestamp")), F.lit(True))


def clustered(df: DataFrame) -> DataFrame:
    return df.repartitionByRange(*SORT_KEYS).sortWithinPartitions(*SORT_KEYS)


def write_fact_files(df: DataFrame, path: str, mode: str = "append") -> None:
    (clustered(df.select(*FACT_COLUMNS)).write.mode(mode).option("compression", "zstd")
     .partitionBy("date_sk").parquet(path))


def save_fact_table(spark: SparkSession, df: DataFrame, name: str, path: str,
                    description: str = FACT_DESCRIPTION, labels: dict[str, str] | None = None) -> DataFrame:
    """Replace the table `name` (stored at `path`) with `df`; store its description and labels."""
    labels = FACT_LABELS if labels is None else labels
    (clustered(df.select(*FACT_COLUMNS)).write.mode("overwrite").format("parquet")
     .option("compression", "zstd").option("path", path).partitionBy("date_sk").saveAsTable(name))
    props = {"comment": description, **{f"label.{k}": v for k, v in labels.items()}}
    assignments = ", ".join(f"'{k}' = '{v.replace(chr(39), '')}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({assignments})")
    return spark.table(name).select(*FACT_COLUMNS)
