"""Declared schemas for incoming feeds, and readers that never infer a schema.

Feeds arrive as CSV, JSON, XML or Parquet; every reader is given the schema below, so a malformed
file cannot change column types. The same schemas drive the streaming readers.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from remitlake.config import prepare

_SIMPLE = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
           "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
           "date": T.DateType(), "binary": T.BinaryType()}


def schema(ddl: str) -> T.StructType:
    """A StructType from 'name type, ...' with simple types and decimal(p,s); no session needed."""
    fields = []
    for part in re.split(r",\s*(?![0-9])", ddl.strip()):
        name, type_text = part.split()
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", type_text)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[type_text]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


FEED_SCHEMA = schema(
    "transaction_id string, customer_id string, event_time timestamp, arrival_time timestamp, "
    "amount_eur decimal(15,2), amount_brl decimal(15,2), fx_rate decimal(10,6), "
    "tax_withheld_eur decimal(15,2), tax_withheld_brl decimal(15,2), origin_country string, "
    "destination_country string, transaction_type string, channel string, fraud_score double, "
    "fraud_reason string, processing_latency_ms bigint, kyc_verified boolean, pci_compliant boolean, "
    "memo string, source_system string")

RATE_UPDATE_SCHEMA = schema(
    "update_id bigint, country_cd string, tax_year int, rate_pct decimal(5,4), effective_date date, "
    "published_at timestamp, source_format string, source_file string")

PROFILE_MESSAGE_SCHEMA = schema(
    "msg_id bigint, publish_time timestamp, channel string, payload binary")

REMIT_FILE_SCHEMA = schema(
    "file_id bigint, file_name string, file_format string, received_at timestamp, content binary")

FACT_SCHEMA = schema(
    "transaction_sk bigint, customer_sk bigint, date_sk bigint, tax_period_sk bigint, residency_sk bigint, "
    "transaction_id string, remit_reference string, amount_eur decimal(15,2), amount_brl decimal(15,2), "
    "fx_rate decimal(10,6), tax_withheld_eur decimal(15,2), tax_withheld_brl decimal(15,2), "
    "expected_tax_rate decimal(5,4), fraud_score double, fraud_flag boolean, fraud_reason string, "
    "processing_latency_ms bigint, transaction_type string, channel string, origin_country string, "
    "destination_country string, compliance_status string, kyc_verified boolean, pci_compliant boolean, "
    "ingestion_timestamp timestamp, last_updated_timestamp timestamp, data_quality_score double, "
    "source_system string")

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]


def read_feed(spark: SparkSession, path: str, feed_schema: T.StructType, fmt: str = "parquet",
              row_tag: str | None = None) -> DataFrame:
    """Read a feed in `fmt` (parquet, json, csv or xml) with a declared schema."""
    prepare(spark)
    reader = spark.read.schema(feed_schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "PERMISSIVE")
    elif fmt == "xml":
        reader = reader.option("rowTag", row_tag or "row")
    elif fmt not in ("parquet", "json"):
        raise ValueError(f"unsupported feed format {fmt!r}")
    return reader.format(fmt).load(path)
