"""Helpers for functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.types import StructType

SLICE = 256


def sliced(batches: Iterator[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what is made for one batch of texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def extended(schema: StructType, more: str) -> StructType:
    """The fields of a schema, then those of a DDL string."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])
