"""Snapshot writes: a table is replaced by writing a new folder, never edited in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as Parquet at `path`, replacing what a previous run of the same job wrote there."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write a snapshot and return it read back, which also cuts the lineage of `df`."""
    write_snapshot(df, path, partition_by)
    return spark.read.parquet(path)
