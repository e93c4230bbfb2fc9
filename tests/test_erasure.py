"""Profile stores after erasure: made-up messages with known owners, and laws over the whole tables."""

import hashlib
import json
from datetime import datetime

from pyspark.sql import functions as F

from remitlake.operators import kyc, privacy
from remitlake.plans.privacy import erasure_store_purge
from remitlake.sources.tables import Tables


def test_messages_of_erased_customers(spark, sf01):
    Tables(spark, sf01)
    token = hashlib.sha256(b"salt111").hexdigest()
    cpf = [{"type": "CPF", "value": "111"}]
    # All ids and numbers are made up for the test.
    payloads = {
        1: json.dumps({"customerId": " c1 "}), 2: '{"customerId": "C1", "identifiers": [', 3: json.dumps({"customerId": "C2"}),
        4: json.dumps({"customerId": None, "identifiers": cpf}), 5: json.dumps({"identifiers": cpf}),
        6: json.dumps({"customerId": "C2", "identifiers": cpf}), 7: "", 8: "[1]", 9: '{"customerId": "C'}
    rows = [(i, datetime(2024, 1, 1), bytearray(p.encode())) for i, p in payloads.items()]
    rows.append((10, datetime(2024, 1, 1), bytearray(b'\xff{"customerId":"C1"}')))
    parsed = kyc.parse_payload(spark.createDataFrame(rows, "msg_id long, publish_time timestamp, payload binary"))
    customers = spark.createDataFrame([("C1", token, None), ("C2", None, None)], "customer_id string, cpf_token string, pps_token string")
    ids = customers.where("customer_id = 'C1'").select("customer_id")
    assert {r.msg_id for r in privacy.messages_of(parsed, ids, customers, "salt").collect()} == {1, 2, 4, 5, 10}


def test_stores_after_purge(spark, sf01):
    t = Tables(spark, sf01)
    left = erasure_store_purge(spark, sf01)
    rows = {r.store: r["count"] for r in left.groupBy("store").count().collect()}
    assert rows["refined_profiles"] + rows["dead_letters"] == rows["raw_archive"] < t.messages.count()
    named = [r[0] for r in privacy.named_ids(t.erasure_requests, t.customers).collect()]
    assert left.where(F.upper(F.trim("customer_id")).isin(named)).count() == 0
    text = left.select(F.regexp_extract(F.col("payload").cast("string"), '"customerId": *"([^"]+)"', 1).alias("id"))
    assert text.where(F.upper(F.trim("id")).isin(named)).count() == 0


def test_returned_ciphertext_decrypts_to_the_tokens(spark, sf01):
    from remitlake.operators.privacy import decrypt_columns
    from remitlake.plans import privacy
    key = "0123456789abcdef0123456789abcdef"  # made up for the test
    got = privacy.encrypt_pii_columns(spark, sf01, key)
    columns = ["customer_sk", *privacy.TOKEN_COLUMNS]
    assert got.where("NOT round_trip_ok").count() == 0
    assert got.join(Tables(spark, sf01).customers.select(*columns), columns).count() < got.count() / 2
    back = decrypt_columns(got, privacy.TOKEN_COLUMNS, key).select(*columns)
    assert back.exceptAll(Tables(spark, sf01).customers.select(*columns)).count() == 0
