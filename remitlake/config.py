"""Session settings, the default evaluation instant and the working folder of a run."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

# The instant every relative-date query is evaluated at unless told otherwise. Wall-clock reads are
# replaced by this parameter so that results are reproducible.
DEFAULT_AS_OF = datetime(2024, 6, 30, 23, 59, 59, 999999, tzinfo=timezone.utc)

# An alert is a fraud score above this value; some reports use it inclusively.
ALERT_THRESHOLD = 0.8


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Split a hot customer's join partition even where the aggregation after it then needs a shuffle.
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # JSON objects with a repeated key keep the last value, as common JSON readers do.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Batches for Python hold up to 10,000 rows; where these are long texts, both sides would keep large buffers.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return spark


def as_utc(as_of: datetime | None) -> datetime:
    """Normalise an `as_of` argument to an aware UTC datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def today_of(as_of: datetime | None) -> date:
    return as_utc(as_of).date()


def day_start(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def day_bounds(d: date) -> tuple[datetime, datetime]:
    """Half-open UTC interval [start, end) of a calendar day."""
    start = day_start(d)
    return start, start + timedelta(days=1)


def checkpointed(df):
    """`df.checkpoint()` into the session's checkpoint folder (registered first when only set as a conf)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        work_dir(spark, "checkpoint")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return df.checkpoint(eager=True)


@contextmanager
def passing_table(df):
    """`df` as a written table that exists only inside the `with` block."""
    spark = df.sparkSession
    path = work_dir(spark, "passing")
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written tables, under the session's checkpoint folder.

    On a cluster `spark.checkpoint.dir` names shared storage, and that setting is used as given.
    Only when the session has none (a local run or a test) is a private folder created and registered.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="remitlake-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    path = os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path
