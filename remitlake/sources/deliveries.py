"""Raw files as partners deliver them: transactions in CSV or JSON, tax rates in XML or JSON.

The input has one row per file, with the file's bytes in `content`. A small Python function takes each
file apart into records of text, since quoted line breaks in CSV and the well-formedness of a whole XML
file are beyond SQL functions. Types, required values and reasons for setting a record aside are Spark
expressions over those texts, driven by the declared schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.sources.feeds import FEED_SCHEMA, RATE_UPDATE_SCHEMA

REQUIRED = ["transaction_id", "event_time", "arrival_time"]

# Fields of a delivered rate record, by the column that each one fills.
RATE_FIELDS = {"update_id": "updateId", "country_cd": "country", "tax_year": "taxYear", "rate_pct": "ratePct",
               "effective_date": "effectiveDate", "published_at": "publishedAt"}

NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INSTANT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\s*$"
FORMS = {"timestamp": INSTANT, "date": r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$", "boolean": r"(?i)^\s*(true|false)\s*$"}


def typed(text: Column, dtype: T.DataType) -> Column:
    """The text read as a value of the type, NULL when it can't be; strings stay as they are."""
    if isinstance(dtype, T.StringType):
        return text
    return F.when(text.rlike(FORMS.get(dtype.typeName(), NUMBER)), text.try_cast(dtype))


def _records(files: DataFrame, split, keep: list[str]) -> DataFrame:
    """One row per record: the `keep` columns of its file, `fields` (texts by name), `raw` and `fault`.

    Records leave a task in batches while the file is still being read.
    """
    def take_apart(batches):
        from itertools import batched

        import pyarrow as pa
        texts = pa.map_(pa.string(), pa.string())
        for batch in batches:
            for i in range(batch.num_rows):
                file = {c: batch[c][i].as_py() for c in batch.schema.names}
                for records in batched(split(file["file_format"], file["content"]), 10_000):
                    fields, raw, fault = zip(*records)
                    yield pa.RecordBatch.from_arrays(
                        [*[pa.array([file[c]] * len(records), batch.schema.field(c).type) for c in keep],
                         pa.array([None if f is None else list(f.items()) for f in fields], texts),
                         pa.array(raw, pa.string()), pa.array(fault, pa.string())], [*keep, "fields", "raw", "fault"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in files.select(*keep).schema)
    return files.select(*dict.fromkeys([*keep, "file_format", "content"])).mapInArrow(
        take_apart, f"{kept}, fields map<string,string>, raw string, fault string")


def _transaction_splitter():
    def split(file_format, content):
        import csv
        import io
        import json

        def no_constant(name):
            raise ValueError(name)

        def text_of(value):
            if value is None or isinstance(value, str):
                return value
            return json.dumps(value, ensure_ascii=False)

        class Number(float):
            """A number that prints as it was delivered."""
            def __new__(cls, text):
                number = super().__new__(cls, text)
                number.text = text
                return number

        text = (content or b"").decode("utf-8-sig", errors="replace")
        if file_format == "json":
            for line in text.split("\n"):
                if not line.strip():
                    continue
                try:
                    record = json.loads(line, parse_float=Number, parse_constant=no_constant)
                except (ValueError, RecursionError):
                    yield None, line, "not a JSON value"
                    continue
                if isinstance(record, dict):
                    yield {k: v.text if isinstance(v, Number) else text_of(v) for k, v in record.items()}, line, None
                else:
                    yield None, line, "not a JSON object"
            return

        csv.field_size_limit(2**31 - 1)
        taken = []

        def lines():
            for line in io.StringIO(text, newline=""):
                taken.append(line)
                yield line

        header = None
        for values in csv.reader(lines()):
            raw = "".join(taken)
            taken.clear()
            if not raw.strip():
                continue
            if header is None:
                header = values
            elif len(values) != len(header):
                yield None, raw, "number of fields"
            else:
                yield {k: v or None for k, v in zip(header, values)}, raw, None
    return split


def transaction_records(files: DataFrame) -> DataFrame:
    """Every record of the files: `file_id`, `malformed`, the columns of the transaction feed, and for
    malformed records their `raw` text and the `fault`; their other columns are NULL.

    Header and blank lines are no records. Empty CSV fields, JSON nulls and absent keys are NULL. A record
    is malformed when it can't be taken apart, when a value doesn't fit its column's type, or when its id
    or one of its times is missing.
    """
    records = _records(files, _transaction_splitter(), ["file_id"])
    texts = {f.name: F.col("fields")[f.name] for f in FEED_SCHEMA}
    values = {f.name: typed(texts[f.name], f.dataType) for f in FEED_SCHEMA}
    fault = F.coalesce(
        "fault",
        *[F.when(texts[c].isNotNull() & v.isNull(), F.lit(f"unreadable {c}")) for c, v in values.items()
          if v is not texts[c]],
        *[F.when(F.coalesce(texts[c], F.lit("")) == "", F.lit(f"missing {c}")) for c in REQUIRED])
    # Unpacked from an array, the values are computed once and not again wherever the fault is looked at.
    read = F.inline(F.array(F.struct(fault.alias("fault"), *[v.alias(c) for c, v in values.items()])))
    checked = records.select("file_id", "raw", read)
    good = F.col("fault").isNull()
    return checked.select("file_id", (~good).alias("malformed"), *[F.when(good, F.col(c)).alias(c) for c in values],
                          F.when(~good, F.col("raw")).alias("raw"), "fault")


def _rate_splitter(record_tag: str):
    def split(file_format, content):
        import json
        import xml.etree.ElementTree as ET

        def no_constant(name):
            raise ValueError(name)

        def text_of(value):
            return value if value is None or isinstance(value, str) else json.dumps(value)

        try:
            if file_format == "xml":
                root = ET.fromstring(content or b"")
                return [({field.tag: "".join(field.itertext()) for field in record},
                         ET.tostring(record, encoding="unicode"), None) for record in root if record.tag == record_tag]
            feed = json.loads((content or b"").decode("utf-8-sig"), parse_float=str, parse_constant=no_constant)
        except (ET.ParseError, ValueError, LookupError, RecursionError) as error:
            return [(None, None, f"malformed file: {error}")]
        rates = feed.get("rates") if isinstance(feed, dict) else None
        if not isinstance(rates, list):
            return [(None, None, "malformed file: no array of rates")]
        return [({k: text_of(v) for k, v in r.items()}, json.dumps(r), None) if isinstance(r, dict)
                else (None, json.dumps(r), "not an object") for r in rates]
    return split


def rate_records(files: DataFrame, record_tag: str = "rate") -> DataFrame:
    """Every record of the rate files, in the columns of the rate feed, with `fault` and `raw` text.

    `fault` is NULL for usable records. A file that isn't well-formed as a whole gives one row with a fault
    and no record. White space around values is dropped. Only the rate itself may be missing.
    """
    records = _records(files, _rate_splitter(record_tag), ["file_id", "file_format", "file_name"])
    types = {f.name: f.dataType for f in RATE_UPDATE_SCHEMA}

    def text(column: str) -> Column:
        bare = F.regexp_replace(F.col("fields")[RATE_FIELDS[column]], r"^\s+|\s+$", "")
        return F.when(bare != "", bare)

    texts = records.select("*", *[text(c).alias(c) for c in RATE_FIELDS])
    fault = F.col("fault")
    for c in RATE_FIELDS:
        if c != "rate_pct":
            fault = F.coalesce(fault, F.when(F.col(c).isNull(), F.lit(f"missing {c}")))
        fault = F.coalesce(fault, F.when(F.col(c).isNotNull() & typed(F.col(c), types[c]).isNull(), F.lit(f"unreadable {c}")))
    return texts.select(*[typed(F.col(c), types[c]).alias(c) for c in RATE_FIELDS],
                        F.col("file_format").alias("source_format"), F.col("file_name").alias("source_file"),
                        "file_id", fault.alias("fault"), "raw")
