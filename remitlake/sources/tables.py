"""Scans of the stored tables.

Each table is one Parquet dataset named after the table under a base folder. Reads never infer
anything beyond Parquet's own schema; projections and filters applied later reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from remitlake.config import prepare
from remitlake.functions.days import stored_by_day

FACT = "remit_fact"
CUSTOMERS = "customer_versions"
TAX_RATES = "tax_rates"
RATE_UPDATES = "rate_updates"
PROFILE_MESSAGES = "profile_messages"
FEED = "remit_feed"
ERASURE_REQUESTS = "erasure_requests"
ACCESS_GRANTS = "access_grants"
REMIT_FILES = "remit_files"
RATE_FILES = "rate_files"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: `Tables(spark, dir).fact`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = prepare(spark)
        self.base_dir = base_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def fact(self) -> DataFrame:
        """The transaction fact, one Parquet dataset or folders by day as `save_fact_table` writes them."""
        fact = self[FACT]
        # Days read from folder names are int; stored in the files they are bigint.
        by_day = fact.schema["date_sk"].dataType == IntegerType()
        return stored_by_day(fact.withColumn("date_sk", F.col("date_sk").cast("long"))) if by_day else fact

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def tax_rates(self) -> DataFrame:
        return self[TAX_RATES]

    @property
    def rate_updates(self) -> DataFrame:
        return self[RATE_UPDATES]

    @property
    def messages(self) -> DataFrame:
        return self[PROFILE_MESSAGES]

    @property
    def feed(self) -> DataFrame:
        return self[FEED]

    @property
    def erasure_requests(self) -> DataFrame:
        return self[ERASURE_REQUESTS]

    @property
    def access_grants(self) -> DataFrame:
        return self[ACCESS_GRANTS]

    @property
    def remit_files(self) -> DataFrame:
        return self[REMIT_FILES]

    @property
    def rate_files(self) -> DataFrame:
        return self[RATE_FILES]
