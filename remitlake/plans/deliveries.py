"""Jobs over raw files as delivered: reading them, accounting for their records, and the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.config import work_dir
from remitlake.operators import dimensions, loading, tax
from remitlake.plans.loading import load_transactions
from remitlake.sources.archive import archive_batch
from remitlake.sources.deliveries import rate_records, transaction_records
from remitlake.sources.feeds import FACT_COLUMNS, FACT_SCHEMA, FEED_SCHEMA, RATE_UPDATE_SCHEMA
from remitlake.sources.snapshots import write_and_read, write_snapshot
from remitlake.sources.tables import Tables


def read_transaction_files(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Take the files apart once: write all records, the malformed ones with their text, and counts per file."""
    records = write_and_read(spark, transaction_records(files), f"{out}/records")
    write_snapshot(records.where("malformed").select("file_id", "fault", "raw"), f"{out}/malformed")
    write_snapshot(records.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"),
                                                  F.count_if("malformed").alias("malformed")), f"{out}/file_counts")
    return records


def read_rate_files(spark: SparkSession, files: DataFrame, out: str, record_tag: str = "rate") -> DataFrame:
    """Take the rate files apart once; return usable updates, and write the others with file and fault."""
    records = write_and_read(spark, rate_records(files, record_tag), f"{out}/rate_records")
    write_snapshot(records.where("fault IS NOT NULL").select("file_id", "source_file", "fault", "raw"),
                   f"{out}/malformed_rates")
    return records.where("fault IS NULL").select(*RATE_UPDATE_SCHEMA.names)


def remit_feed_file_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per delivered transaction record, typed by the declared schema; malformed ones are marked."""
    records = read_transaction_files(spark, Tables(spark, base_dir).remit_files, out_dir or work_dir(spark, "remit-files"))
    return records.select("file_id", "malformed", *FEED_SCHEMA.names)


def regulatory_feed_ingest(spark: SparkSession, base_dir: str, record_tag: str = "rate",
                           out_dir: str | None = None) -> DataFrame:
    """Typed rate updates from the delivered XML and JSON files."""
    return read_rate_files(spark, Tables(spark, base_dir).rate_files, out_dir or work_dir(spark, "rate-files"), record_tag)


def remit_file_reconciliation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per delivered file, how many records were malformed, superseded, rejected or loaded.

    A transaction is decided on its latest copy, which counts for the earliest file that holds it.
    """
    t = Tables(spark, base_dir)
    records = read_transaction_files(spark, t.remit_files, out_dir or work_dir(spark, "reconciliation"))
    good = records.where("NOT malformed").select("file_id", *FEED_SCHEMA.names)
    deciding = loading.latest_copies(good, before=[-F.col("file_id")])
    loaded = F.col("reject_reason").isNull()
    decided = (loading.conform_copies(deciding, t.customers, t.tax_rates, keep=("file_id",))
               .groupBy("file_id").agg(F.count_if(~loaded).alias("rejected"), F.count_if(loaded).alias("loaded"),
                                       F.sum(F.when(loaded, F.col("amount_eur"))).alias("loaded_eur")))
    counts = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"), F.count_if("malformed").alias("malformed"))
    both = t.remit_files.select("file_id").join(counts, "file_id", "left").join(decided, "file_id", "left").na.fill(
        0, ["records", "malformed", "rejected", "loaded"])
    return both.select("file_id", "records", "malformed",
                       (F.col("records") - F.col("malformed") - F.col("rejected") - F.col("loaded")).alias("superseded"),
                       "rejected", "loaded", F.coalesce("loaded_eur", F.lit(0)).cast("decimal(25,2)").alias("loaded_eur"))


def delivered_files_to_tax_leakage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily run: archive the delivered files, refresh the rates, load the transactions, report tax leakage."""
    out = out_dir or work_dir(spark, "daily-run")
    t = Tables(spark, base_dir)
    archive_batch(t.remit_files, f"{out}/raw/remit_files", "received_at", "remit_files")
    archive_batch(t.rate_files, f"{out}/raw/rate_files", "received_at", "rate_files")
    refreshed, dropped = dimensions.refresh_tax_rates(t.tax_rates, read_rate_files(spark, t.rate_files, out))
    write_snapshot(dropped, f"{out}/dropped_updates")
    rates = write_and_read(spark, refreshed, f"{out}/tax_rates")
    feed = read_transaction_files(spark, t.remit_files, out).where("NOT malformed").select(*FEED_SCHEMA.names)
    load_transactions(spark, feed, t.fact, t.customers, rates, out)
    loaded = spark.read.schema(FACT_SCHEMA).parquet(f"{out}/remit_fact")
    return tax.tax_leakage(t.fact.select(*FACT_COLUMNS).unionByName(loaded.select(*FACT_COLUMNS)), t.customers, rates)
