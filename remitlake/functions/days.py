"""Rows of a stretch of time, read from only those days' folders where a table is stored by day."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.functions.columns import in_day, ts_lit, yyyymmdd

DAY_OF = "day_of"


def stored_by_day(table: DataFrame, day_col: str = "date_sk", ts_col: str = "ingestion_timestamp") -> DataFrame:
    """Note on `day_col`, the yyyyMMdd by which the table's folders are named, whose day it is."""
    return table.withMetadata(day_col, {DAY_OF: ts_col})


def during(table: DataFrame, start: datetime, end: datetime | None = None, ts_col: str = "ingestion_timestamp") -> DataFrame:
    """Rows from `start` on and, if given, before `end`.

    Catalyst can't tell which days a range of timestamps covers, so for a table noted as stored by day the
    range of days is stated too, and Spark lists and reads no other folder.
    """
    rows = table.where(F.col(ts_col) >= ts_lit(start) if end is None else in_day(ts_col, start, end))
    for column in table.schema:
        if column.metadata.get(DAY_OF) == ts_col:
            rows = rows.where(F.col(column.name) >= yyyymmdd(ts_lit(start)))
            if end is not None:
                rows = rows.where(F.col(column.name) <= yyyymmdd(ts_lit(end - timedelta(microseconds=1))))
    return rows
