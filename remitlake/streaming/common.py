"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from remitlake.config import prepare


def read_table_stream(spark: SparkSession, folder: str, file_name: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table with a fixed schema: `file_name` under `folder` is a folder of part files, or names
    one or more files (a glob)."""
    prepare(spark)
    # State of streams that never end lies on disk, not in the executors' heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, f"{folder}/{file_name}"):
        return reader.parquet(f"{folder}/{file_name}")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run(writer, trigger: str | None) -> None:
    """Start a stream; `trigger=None` processes what is available and stops (tests, backfills)."""
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=trigger).start()
    query.awaitTermination() if trigger is None else None
    return query
