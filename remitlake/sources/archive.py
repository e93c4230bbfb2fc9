"""Raw zone: append-only archives of inputs exactly as received, partitioned by arrival date.

Each run writes its batch under its own `batch=<id>` folder inside the arrival-date partitions and
overwrites only that batch's partitions (dynamic partition overwrite), so re-running the same batch
replaces its files instead of duplicating rows, and other batches are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def archive_batch(df: DataFrame, path: str, arrival_ts: str, batch_id: str) -> None:
    out = df.withColumn("arrival_date", F.to_date(F.col(arrival_ts))).withColumn("batch", F.lit(batch_id))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("arrival_date", "batch").parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch")
