"""Values of the profile jobs: tokens, completeness, validity and channels, against plain Python."""

import json
from collections import Counter
from datetime import datetime
from hashlib import sha256

import pytest

from remitlake.plans import kyc
from remitlake.sources.tables import Tables

SALT = "fixture-salt"


def test_numbers_are_hashed_as_written(spark, tmp_path):
    """Made-up messages whose identifier values are numbers in every notation, beside texts that look like them."""
    values = ["1234.50", "1e3", "12345678901234567890123", "-0.10", "7", '"8.50"', '"a \\\\\\" : 1.50, "', "0", "null", "true"]
    message = ('{"customerId": "C1", "note": "value: 2.50, [3.10]", "residency": [{"country": "IE"}], "onboardingDate": 20240101, '
               '"identifiers": [' + ", ".join('{"type": "CPF", "value": %s}' % v for v in values) + "]}")
    parsed = json.loads(message, parse_float=str, parse_int=str)
    spark.createDataFrame([(1, datetime(2024, 1, 1), "app", bytearray(message.encode()))],
                          "msg_id long, publish_time timestamp, channel string, payload binary").write.parquet(f"{tmp_path}/profile_messages.parquet")

    def token(v):
        return None if v in (None, "0") else sha256((SALT + (v if isinstance(v, str) else json.dumps(v))).encode()).hexdigest()

    got = {r.position: r.value_token for r in kyc.pii_tokenize(spark, str(tmp_path)).collect()}
    assert got == {i: token(x["value"]) for i, x in enumerate(parsed["identifiers"])}


@pytest.fixture(scope="module")
def messages(spark, sf01):
    """Every message with its outcome and, where it parses, its document."""
    errors = {}
    for r in kyc.kyc_validate(spark, sf01).collect():
        errors[r.msg_id] = r.error
    out = []
    for m in Tables(spark, sf01).messages.collect():
        doc = json.loads(m.payload.decode()) if errors[m.msg_id] is None else None
        out.append((m, doc if doc and doc["customerId"] is not None else None))
    return out


def test_tokens_and_completeness(spark, sf01, messages):
    kept = [(m.msg_id, d) for m, d in messages if d]
    tokens = Counter((i, d["customerId"], p, x["type"], sha256((SALT + x["value"]).encode()).hexdigest())
                     for i, d in kept for p, x in enumerate(d["identifiers"]) if isinstance(x.get("value"), str) and x["value"])
    got = Counter(tuple(r) for r in kyc.pii_tokenize(spark, sf01).collect())
    assert tokens and not tokens - got
    assert got.total() == sum(len(d["identifiers"]) for _, d in kept)
    fields = ["customerId", "identifiers", "residency", "onboardingDate"]
    scores = Counter((i, d["customerId"], round(sum(bool(d[f]) for f in fields) / 6 + (bool(d.get("status", 1)) + bool(d.get("verificationLevel", 1))) / 6, 3))
                     for i, d in kept)
    assert Counter(tuple(r) for r in kyc.kyc_completeness_six(spark, sf01).collect()) == scores


def test_validity_and_channels(spark, sf01, messages):
    days, valid = Counter(m.publish_time.date() for m, _ in messages), Counter(m.publish_time.date() for m, d in messages if d)
    for r in kyc.kyc_validity_daily(spark, sf01).collect():
        assert (r.messages, r.valid_messages) == (days.pop(r.publish_date), valid[r.publish_date])
        assert r.validity == r.valid_messages / r.messages and r.meets_target == (r.validity > 0.995)
    assert not days
    known = {r.customer_id for r in Tables(spark, sf01).customers.select("customer_id").collect()}
    first = {}
    for m, d in sorted(((m, d) for m, d in messages if d), key=lambda x: (x[0].publish_time, x[0].msg_id)):
        first.setdefault(str(d["customerId"]), m.channel)
    expected = Counter(channel for customer, channel in first.items() if customer not in known)
    assert {r.channel: r.new_kyc_count for r in kyc.new_profiles_by_channel(spark, sf01).collect()} == expected
