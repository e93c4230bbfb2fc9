"""Five-minute fraud rate in event time over the incoming feed, with a lateness bound.

A row belongs to the 5-minute window of its event_time (aligned to midnight UTC) and is late when it
arrives after that window's end plus `allowed_lateness`; late rows are ignored. Per transaction the
non-late copy with the latest arrival counts, in its own window. A copy that arrives when the window in
which its transaction counts is already final is ignored too.

The watermark follows arrival_time, the order in which the feed is read. Spark's streaming state holds the
few copies of every transaction, so that a copy of any age finds the earlier ones. Transactions of windows that
are still open are also kept as a table. Each micro-batch brings this table up to date, counts and emits the
windows that the watermark has passed, and keeps the rest for the next one.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.config import prepare
from remitlake.functions.columns import is_alert, ts_lit
from remitlake.sources.feeds import FEED_SCHEMA, schema
from remitlake.streaming.common import path_exists, read_table_stream, run

WINDOW_MICROS = 300_000_000
WINDOWS_SCHEMA = schema("window_start timestamp, window_end timestamp, transactions bigint, alerts bigint, fraud_rate double")

# Arrival time of the row that marks the end of the input: it moves the watermark past every window.
END_OF_INPUT = datetime(9000, 1, 1, tzinfo=timezone.utc)


def transaction_copies(rows: DataFrame, lateness: timedelta) -> DataFrame:
    """Per transaction the latest arrival of all its copies, and those that arrived in time, in that order."""
    arrival = F.unix_micros("arrival_time")
    start = (F.floor(F.unix_micros("event_time") / WINDOW_MICROS) * WINDOW_MICROS).cast("long")
    due = start + WINDOW_MICROS + lateness // timedelta(microseconds=1)
    copy = F.struct(arrival.alias("arrival"), start.alias("window"), due.alias("due"), is_alert("fraud_score").alias("alert"))
    on_time = (arrival <= due) & (F.col("arrival_time") < ts_lit(END_OF_INPUT))
    return (rows.groupBy("transaction_id")
            .agg(F.max(arrival).alias("read"), F.sort_array(F.collect_set(F.when(on_time, copy))).alias("copies")))


def counted_copy(copies: Column) -> Column:
    """The copy that counts: each replaces the one before, unless that one's window was final by then."""
    return F.aggregate(copies, F.get(copies, F.lit(0)), lambda counted, copy: F.when(copy["arrival"] > counted["due"], counted).otherwise(copy))


def window_counts(transactions: DataFrame) -> DataFrame:
    """Counts and fraud rate per window of rows that hold one transaction each."""
    start = F.timestamp_micros("window")
    return (transactions.groupBy("window")
            .agg(F.count(F.lit(1)).alias("transactions"), F.count_if("alert").alias("alerts"))
            .select(start.alias("window_start"), (start + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
                    "transactions", "alerts", (F.col("alerts") / F.col("transactions")).alias("fraud_rate")))


def emit_windows(changed: DataFrame, batch_id: int, out: str, disorder: int) -> None:
    """Emit the windows that are final after a micro-batch, and keep the transactions of the others.

    What is kept is written beside what the batch before kept, so a repeated batch starts from the same.
    """
    spark = changed.sparkSession
    before, after = (f"{out}/open_windows/{n % 2}" for n in (batch_id - 1, batch_id))
    changed = changed.select("transaction_id", "read", counted_copy(F.col("copies")).alias("copy"), F.lit(batch_id).alias("batch")).persist()
    watermark = (changed.agg(F.max("read")).first()[0] or 0) - disorder
    latest, passed = changed.select("transaction_id", "copy", "batch"), 0
    if batch_id:
        passed = spark.read.parquet(f"{before}/watermark").first()[0]
        latest = latest.union(spark.read.schema(latest.schema).parquet(f"{before}/transactions"))
    watermark = max(watermark, passed)
    latest = (latest.groupBy("transaction_id").agg(F.max_by("copy", "batch").alias("copy"), F.max("batch").cast("int").alias("batch"))
              .where(F.col("copy.due") >= passed).persist())
    final = F.col("copy.due") < watermark
    window_counts(latest.where(final).select("copy.*")).write.mode("overwrite").parquet(f"{out}/windows/batch_id={batch_id}")
    latest.where(~final).write.mode("overwrite").parquet(f"{after}/transactions")
    spark.range(1).select(F.lit(watermark).cast("long").alias("watermark")).write.mode("overwrite").parquet(f"{after}/watermark")
    latest.unpersist()
    changed.unpersist()


def start_fraud_rate_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                            allowed_lateness: timedelta = timedelta(hours=1),
                            file_name: str = "*.parquet", trigger: str | None = "1 minute",
                            arrival_disorder: str = "1 minute"):
    """Emit finished windows to `<out>/windows`. Rows may be read up to `arrival_disorder` after newer ones."""
    prepare(spark)
    ends = f"{out}/end_of_input"
    if not path_exists(spark, ends):
        spark.createDataFrame([], FEED_SCHEMA).write.parquet(ends)
    rows = read_table_stream(spark, source_dir, file_name, FEED_SCHEMA).union(spark.readStream.schema(FEED_SCHEMA).parquet(ends))
    disorder = spark.sql(f"SELECT unix_micros(timestamp '1970-01-01 00:00:00' + INTERVAL {arrival_disorder})").first()[0]
    writer = (transaction_copies(rows, allowed_lateness).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch: emit_windows(df, batch, out, disorder)))
    return run(writer, trigger)


def end_input(spark: SparkSession, out: str) -> None:
    """Mark the input as complete: the stream's next run emits all windows still open, and takes no more rows."""
    end = [tuple(END_OF_INPUT if f.name in ("event_time", "arrival_time") else None for f in FEED_SCHEMA)]
    spark.createDataFrame(end, FEED_SCHEMA).write.mode("append").parquet(f"{out}/end_of_input")


def read_windows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(WINDOWS_SCHEMA).parquet(f"{out}/windows").select(*WINDOWS_SCHEMA.names)
