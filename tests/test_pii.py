"""PII counting and redaction against Python's regular expressions."""

import re

import pyarrow.parquet as pq

from remitlake.functions.pii import CPF_PATTERN, EMAIL_PATTERN, PPS_PATTERN
from remitlake.operators.privacy import pii_scan


def expected(memo):
    if memo is None:
        return 0, 0, 0, None
    counts = tuple(len(re.findall(p, memo)) for p in (CPF_PATTERN, PPS_PATTERN, EMAIL_PATTERN))
    out = re.sub(EMAIL_PATTERN, "[EMAIL]", memo)
    out = re.sub(CPF_PATTERN, "[CPF]", out)
    out = re.sub(PPS_PATTERN, "[PPS]", out)
    return (*counts, out)


# Made-up memo texts for the test.
MEMOS = ["pay 123.456.789-09 and 12345678901", "id 123456789012 too long", "1234567AB ok, 1234567ab no",
         "x1234567A no", "mail a.b+c@mail.example.ie, b@x.c", "ção 1234567W€ 😀 98765432100", None, ""]


def test_made_up_memos(spark):
    df = spark.createDataFrame([(str(i), None, m) for i, m in enumerate(MEMOS)],
                               "transaction_id string, arrival_time timestamp, memo string")
    got = {r["transaction_id"]: tuple(r)[2:] for r in pii_scan(df).collect()}
    for i, memo in enumerate(MEMOS):
        assert got[str(i)] == expected(memo), memo


def test_whole_feed(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/remit_feed.parquet")
    got = sorted((r[0], *r[2:]) for r in pii_scan(feed).collect())
    rows = pq.read_table(f"{sf01}/remit_feed.parquet", columns=["transaction_id", "memo"]).to_pylist()
    want = sorted((r["transaction_id"], *expected(r["memo"])) for r in rows)
    assert got == want
