"""Profile validation and refinement against outcomes worked out by hand."""

import hashlib
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from remitlake.operators import kyc

SALT = "fixture-salt"


def fixed_part(error):
    if error and error.startswith(("Invalid JSON: ", "Processing error: ")):
        return error.split(": ")[0]
    return error


def messages_frame(spark, payloads):
    rows = [(i, f"2024-06-30 10:00:{i % 60:02d}", "app", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_id long, publish_time string, channel string, payload binary") \
        .withColumn("publish_time", F.to_timestamp("publish_time"))


# Made-up profile messages for the test, one per rule and several odd shapes.
CASES = [
    b'{"customerId": "C1", "identifiers": [{"type": "CPF", "value": "12345678901"}], "residency": [{"country": "IE", "startDate": "2024-01-01"}], "onboardingDate": "2024-01-01"}',
    b'{"customerId": "C1", "identifiers": [], "residency": [{"country": "BR"}], "onboardingDate": "x"} }x',
    b'\xff\xfe{"customerId": "C1"}',
    b'{"customerId": "C1", "identifiers": [{"type": "CPF"}], "residency": [{"country": "IE"}], "onboardingDate": "d", "customerId": null}',
    b'{"identifiers": [], "residency": [], "onboardingDate": "d"}',
    b'{"customerId": "C1", "identifiers": null, "residency": [], "onboardingDate": "d"}',
    b'{"customerId": "C1", "identifiers": [3, {"type": "bad"}], "residency": [], "onboardingDate": "d"}',
    b'{"customerId": "C1", "identifiers": [{"type": "cpf"}, 3], "residency": [], "onboardingDate": "d"}',
    b'{"customerId": "C1", "identifiers": [{"type": 7}], "residency": [], "onboardingDate": "d"}',
    b'{"customerId": "C1", "identifiers": [{"value": "1"}], "residency": [], "onboardingDate": "d"}',
    b'{"customerId": "C1", "identifiers": [], "residency": [], "onboardingDate": "d"}',
    b'{"customerId": "C1", "identifiers": [], "residency": {"country": "IE"}, "onboardingDate": "d"}',
    b'{"customerId": "C1", "identifiers": [], "residency": [{"country": "ie"}], "onboardingDate": "d"}',
    b'{"customerId": "C1", "identifiers": [], "residency": [null], "onboardingDate": "d"}',
    b'null', b'12', b'true', b'[1, 2]', b'"customerId identifiers"', b'', b'{"customerId": "C1",',
    b'["customerId", "identifiers", "residency", "onboardingDate"]',
    b'"customerId identifiers residency onboardingDate"',
    b'{"customerId": "C2", "identifiers": [{"type": "PPS", "value": 0}, {"type": "PASSPORT", "value": 1234}, {"type": "CPF", "value": ""}], "residency": [{"country": "BR", "startDate": "2023-05-01"}], "onboardingDate": "", "status": null}',
]


# What each of these messages fails on, worked out by hand; None for the valid ones.
EXPECTED = [
    None, "Invalid JSON", "Processing error", None, "Missing required field: customerId", "Identifiers must be a list",
    "Processing error", "Invalid identifier type: cpf", "Invalid identifier type: 7", "Invalid identifier type: None",
    "At least one residency record required", "At least one residency record required", "Invalid country: ie", "Processing error",
    "Processing error", "Processing error", "Processing error", "Missing required field: customerId",
    "Missing required field: residency", "Invalid JSON", "Invalid JSON", "Missing required field: customerId", "Processing error", None,
]


def test_rules_on_made_up_messages(spark):
    got = {r["msg_id"]: r["error"] for r in kyc.validate(kyc.parse_payload(messages_frame(spark, CASES))).collect()}
    for i, payload in enumerate(CASES):
        assert fixed_part(got[i]) == EXPECTED[i], payload


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_laws_on_whole_table(spark, request, folder):
    """Equal payloads get equal errors, valid messages hold what refinement needs, and each text that
    isn't JSON is reported as such."""
    base = request.getfixturevalue(folder)
    rows = kyc.validate(kyc.parse_payload(spark.read.parquet(f"{base}/profile_messages.parquet"))).select("payload", "error").collect()
    assert len(rows) == pq.read_table(f"{base}/profile_messages.parquet").num_rows
    assert len({(bytes(r["payload"]), r["error"]) for r in rows}) == len({bytes(r["payload"]) for r in rows})
    for payload, error in rows:
        try:
            doc = json.loads(payload)
        except ValueError:
            assert error.startswith(("Invalid JSON", "Processing error"))
            continue
        assert not (error or "").startswith("Invalid JSON")
        if error is None:
            assert {i["type"] for i in doc["identifiers"]} <= {"CPF", "PPS", "PASSPORT"}
            assert {r["country"] for r in doc["residency"]} in ({"IE"}, {"BR"}, {"IE", "BR"})
            assert "customerId" in doc and "onboardingDate" in doc


def test_refined_values_and_routing_law(spark):
    routed = kyc.routed(messages_frame(spark, CASES))
    refined = kyc.refine(routed, SALT, keep=("msg_id",)).collect()
    dead = kyc.dead_letters(routed).collect()
    assert len(refined) + len(dead) == len(CASES)
    by_id = {r["msg_id"]: r for r in refined}
    first = by_id[0]
    assert first["identifiers"][0]["value_token"] == hashlib.sha256(f"{SALT}12345678901".encode()).hexdigest()
    assert first["kyc_status"] == "PENDING" and first["verification_level"] == "BASIC"
    assert first["dq_completeness_score"] == round(6 / 7, 3)
    second = by_id[len(CASES) - 1]
    tokens = [i["value_token"] for i in second["identifiers"]]
    assert tokens[0] is None and tokens[2] is None
    assert tokens[1] == hashlib.sha256(f"{SALT}1234".encode()).hexdigest()
    assert second["kyc_status"] is None and second["verification_level"] == "BASIC"
    assert second["dq_completeness_score"] == 0.571
    codes = {r["error_code"] for r in dead}
    assert codes <= kyc.ERROR_CODES
    null_id = [r for r in dead if r["error_code"] == "null_customer_id"]
    assert len(null_id) == 1 and null_id[0]["error"] == "Null customerId"


def test_no_raw_identifier_in_refined_output(spark, sf01):
    messages = spark.read.parquet(f"{sf01}/profile_messages.parquet")
    refined = kyc.refine(kyc.routed(messages), SALT)
    values = set()
    for r in pq.read_table(f"{sf01}/profile_messages.parquet").to_pylist():
        try:
            doc = json.loads(r["payload"].decode("utf-8"))
            for ident in doc.get("identifiers") or []:
                if isinstance(ident, dict) and isinstance(ident.get("value"), str) and ident["value"]:
                    values.add(ident["value"])
        except Exception:
            pass
    text = "\n".join(r[0] for r in refined.select(F.to_json(F.struct("*"))).collect())
    assert values and not any(v in text for v in values)


def test_redacted_dead_letters_hold_no_pii(spark, sf01):
    from remitlake.functions.pii import CPF_PATTERN, EMAIL_PATTERN, PPS_PATTERN
    import re
    dead = kyc.dead_letters(kyc.routed(spark.read.parquet(f"{sf01}/profile_messages.parquet")), redact_pii=True)
    for (raw,) in dead.select("raw_data").collect():
        if raw is not None:
            assert not any(re.search(p, raw) for p in (CPF_PATTERN, PPS_PATTERN, EMAIL_PATTERN))
