"""Continuous load of incoming transactions, with late and corrected resends of any age.

Spark's streaming state holds the latest copy of every transaction, its first and last arrival and the days
on which copies arrived. A micro-batch hands on only the transactions that it changed. Their stored rows can
only lie in the folders of those days, so these days are read, freed of the changed transactions, joined by
the new rows, and replaced: accepted rows in the fact, rejected ones in the quarantine. A day whose last row
is gone stays as an empty folder.

The new content of the days is staged before it replaces the old. A batch that is repeated after a failure
takes what was staged, so a restart at any moment neither loses nor repeats rows, and the fact always equals
a batch load of everything read so far.

Delivered files take one step more: a first stream takes them apart into a folder of records, setting
malformed ones aside, and a second one loads that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.columns import yyyymmdd
from remitlake.operators import loading
from remitlake.sources.deliveries import transaction_records
from remitlake.sources.feeds import FEED_SCHEMA, REMIT_FILE_SCHEMA
from remitlake.streaming.common import path_exists, read_table_stream, run


def revise_days(changed: DataFrame, rows: DataFrame, days: list[int], store: str, staged: str) -> None:
    """Replace the transactions of `changed` in the given days of a store by `rows`."""
    spark = changed.sparkSession
    present = [d for d in days if path_exists(spark, f"{store}/date_sk={d}")]
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        if present:
            kept = spark.read.schema(rows.schema).parquet(store).where(F.col("date_sk").isin(present))
            rows = rows.unionByName(kept.join(changed.select("transaction_id"), "transaction_id", "left_anti"))
        rows.write.mode("overwrite").parquet(staged)
    content = spark.read.schema(rows.schema).parquet(staged)
    (content.repartition("date_sk").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date_sk").parquet(store))
    filled = {r.date_sk for r in content.select("date_sk").distinct().collect()}
    for day in set(present) - filled:
        content.drop("date_sk").limit(0).write.mode("overwrite").parquet(f"{store}/date_sk={day}")


def write_batch(batch: DataFrame, batch_id: int, customers: DataFrame, rates: DataFrame, out: str) -> None:
    changes = f"{out}/_changes/batch_id={batch_id}"
    loading.conform_copies(batch, customers, rates, keep=("days",)).write.mode("overwrite").parquet(changes)
    changed = batch.sparkSession.read.parquet(changes)
    # One value for each day touched; as literals they prune the stores' day folders.
    days = sorted(r.day for r in changed.select(F.explode("days").alias("day")).distinct().collect())
    revise_days(changed, loading.accepted(changed), days, f"{out}/remit_fact", f"{out}/_staged_fact/batch_id={batch_id}")
    revise_days(changed, loading.quarantined(changed).drop("days"), days, f"{out}/_quarantine",
                f"{out}/_staged_quarantine/batch_id={batch_id}")


def start_load(rows: DataFrame, customers: DataFrame, rates: DataFrame, out: str, checkpoint: str, trigger: str | None):
    """Load a stream of feed rows into `<out>/remit_fact` and `<out>/_quarantine`."""
    arrival_days = F.collect_set(yyyymmdd(F.col("arrival_time"))).alias("days")
    latest = loading.latest_copies(rows.select(*FEED_SCHEMA.names), more=[arrival_days])
    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_batch(df, bid, customers, rates, out)))
    return run(writer, trigger)


def start_feed_stream(spark: SparkSession, source_dir: str, customers: DataFrame, rates: DataFrame,
                      out: str, checkpoint: str, file_name: str = "*.parquet",
                      trigger: str | None = "1 minute"):
    return start_load(read_table_stream(spark, source_dir, file_name, FEED_SCHEMA), customers, rates, out, checkpoint, trigger)


def write_records(files: DataFrame, batch_id: int, out: str) -> None:
    """Records of one micro-batch of files: well-formed ones for the load, malformed ones with their text."""
    spark, folder = files.sparkSession, f"{out}/_records/batch_id={batch_id}"
    transaction_records(files).write.mode("overwrite").parquet(folder)
    records = spark.read.parquet(folder)
    records.where("NOT malformed").select(*FEED_SCHEMA.names).write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")
    (records.where("malformed").select("file_id", "fault", "raw")
     .write.mode("overwrite").parquet(f"{out}/malformed/batch_id={batch_id}"))


def start_file_stream(spark: SparkSession, source_dir: str, customers: DataFrame, rates: DataFrame, out: str,
                      checkpoint: str, file_name: str = "*.parquet", trigger: str | None = "1 minute"):
    """Load delivered CSV and JSON files, one row each with its bytes, as they come.

    A file is taken apart once, however often it is delivered under its id.
    """
    files = read_table_stream(spark, source_dir, file_name, REMIT_FILE_SCHEMA).dropDuplicates(["file_id"])
    writer = (files.writeStream.option("checkpointLocation", f"{checkpoint}/files")
              .foreachBatch(lambda df, bid: write_records(df, bid, out)))
    if not path_exists(spark, f"{out}/records"):
        spark.createDataFrame([], FEED_SCHEMA).write.parquet(f"{out}/records/batch_id=-1")
    reading = run(writer, trigger)
    records = spark.readStream.schema(FEED_SCHEMA).parquet(f"{out}/records")
    return reading, start_load(records, customers, rates, out, f"{checkpoint}/load", trigger)
