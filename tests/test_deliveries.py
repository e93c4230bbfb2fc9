"""Delivered files: hand-made ones with known outcomes, and whole tables against a plain reading."""

import csv
import io
import json
from datetime import date, datetime
from decimal import Decimal

from remitlake.plans import deliveries, operations
from remitlake.sources.deliveries import rate_records, transaction_records
from remitlake.sources.tables import Tables
from tests.helpers import bag

FILE = "file_id long, file_name string, file_format string, received_at timestamp, content binary"
NOW = datetime(2024, 6, 1)
T = "2024-06-02T05:18:32.421310Z"


def files(spark, *contents):
    """Files made up for the test: (format, text) each."""
    return spark.createDataFrame([(i, f"f{i}", fmt, NOW, bytearray(text.encode())) for i, (fmt, text) in enumerate(contents)], FILE)


def test_transaction_records(spark, sf01):
    Tables(spark, sf01)
    head = "transaction_id,event_time,arrival_time,amount_eur,memo\n"
    table = files(
        spark,
        ("csv", head + f'T1,{T},{T},1.50,"a, ""b""\nc"\n\nT2,{T},{T},x,\nT3,{T},{T},1\n,{T},{T},1,m\nT4,{T},{T},, keep \n'),
        ("json", json.dumps({"transaction_id": "T5", "event_time": T, "arrival_time": T, "amount_eur": 2, "new": [1], "memo": ""})
         + '\n\n[1]\n{"transaction_id": "T6"\n' + json.dumps({"transaction_id": "T7", "event_time": T, "arrival_time": None})),
        ("csv", ""), ("json", ""), ("csv", head))
    rows = transaction_records(table)
    good = {r.transaction_id: (r.file_id, r.amount_eur, r.memo) for r in rows.where("NOT malformed").collect()}
    assert good == {"T1": (0, Decimal("1.50"), 'a, "b"\nc'), "T4": (0, None, " keep "), "T5": (1, Decimal("2.00"), "")}
    faults = sorted(r.fault for r in rows.where("malformed").collect())
    assert faults == ["missing arrival_time", "missing transaction_id", "not a JSON object", "not a JSON value",
                      "number of fields", "unreadable amount_eur"]
    assert rows.where("malformed AND (transaction_id IS NOT NULL OR memo IS NOT NULL)").count() == 0


def test_rate_records(spark, sf01):
    Tables(spark, sf01)

    def xml(rate, day="2024-01-01"):
        return (f"<rate><updateId> 7 </updateId><country><![CDATA[ie]]></country><taxYear>2024</taxYear>{rate}"
                f"<effectiveDate>{day}</effectiveDate><publishedAt>2024-01-02T00:00:00Z</publishedAt></rate>")
    feed = "".join([xml("<ratePct>\n0.2<!-- draft -->1 </ratePct>"), xml(""), xml("<ratePct>21,5</ratePct>"),
                    xml("<ratePct/>", "2024-02-30"), "<!--" + xml("") + "-->", "<old>" + xml("") + "</old>"])
    update = {"updateId": 8, "country": "BR", "taxYear": 2024, "ratePct": 0.1, "effectiveDate": "2024-01-01",
              "publishedAt": "2024-01-02T00:00:00Z"}
    table = files(spark, ("xml", f"<rateFeed>{feed}</rateFeed>"), ("xml", f"<rateFeed>{feed}"), ("xml", ""),
                  ("json", json.dumps({"rates": [update, 3, update | {"taxYear": None}]})), ("json", '{"rates": ['))
    rows = rate_records(table)
    good = bag(rows.where("fault IS NULL").select("update_id", "country_cd", "rate_pct", "effective_date").collect())
    day = date(2024, 1, 1)
    assert good == bag([(7, "ie", Decimal("0.21"), day), (7, "ie", None, day), (8, "BR", Decimal("0.1"), day)])
    assert rows.where("fault LIKE 'malformed file%'").count() == 3
    assert rows.where("fault IS NOT NULL").count() == 7


def test_whole_table_of_transaction_files(spark, sf01):
    got = deliveries.remit_feed_file_ingest(spark, sf01)
    expected = 0
    for f in spark.read.parquet(f"{sf01}/remit_files.parquet").collect():
        text = f.content.decode()
        if f.file_format == "csv":
            expected += sum(1 for r in csv.reader(io.StringIO(text, newline="")) if r) - 1
        else:
            expected += sum(1 for line in text.split("\n") if line.strip())
    assert got.count() == expected
    assert 0 < got.where("malformed").count() < expected / 10


def test_daily_run_adds_the_delivered_transactions(spark, sf01):
    got = deliveries.delivered_files_to_tax_leakage(spark, sf01)
    before = operations.tax_leakage(spark, sf01)
    changed = got.exceptAll(before).select("fiscal_year_ie", "quarter").distinct().collect()
    assert (2024, 2) in [tuple(r) for r in changed]
    assert got.count() >= before.count()
