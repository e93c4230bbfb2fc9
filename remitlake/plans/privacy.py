"""Jobs for erasure, retention, entitlements, masking, encryption and PII scanning."""

from __future__ import annotations

import base64
import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.config import passing_table, work_dir
from remitlake.operators import kyc, privacy
from remitlake.plans.kyc import EXAMPLE_SALT
from remitlake.sources.sealed_archive import delete_keys, read_sealed, write_sealed
from remitlake.sources.snapshots import write_and_read, write_snapshot
from remitlake.sources.tables import Tables

TOKEN_COLUMNS = ["cpf_token", "pps_token"]


def mask_pii_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return privacy.mask_columns(Tables(spark, base_dir).customers, TOKEN_COLUMNS)


def encrypt_pii_columns(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Encrypt the token columns and show that decryption restores them.

    Without a supplied key a random 256-bit key is made for this run only; it is never stored.
    """
    key = key or base64.b64encode(os.urandom(24)).decode()[:32]
    customers = Tables(spark, base_dir).customers
    # Each encryption gives another text, so the one that is checked and returned is written first.
    encrypted = privacy.encrypt_columns(customers, TOKEN_COLUMNS, key)
    enc = write_and_read(spark, encrypted, f"{work_dir(spark, 'encrypted')}/customer_versions")
    back = privacy.decrypt_columns(enc.select("customer_sk", *TOKEN_COLUMNS), TOKEN_COLUMNS, key)
    back = back.select("customer_sk", *[F.col(c).alias(f"_{c}") for c in TOKEN_COLUMNS])
    ok = F.lit(True)
    for c in TOKEN_COLUMNS:
        ok = ok & F.col(c).eqNullSafe(F.col(f"_{c}"))
    original = customers.select("customer_sk", *TOKEN_COLUMNS)
    check = original.join(back, "customer_sk").select("customer_sk", ok.alias("round_trip_ok"))
    return enc.join(check, "customer_sk")


def entitled_rows(spark: SparkSession, base_dir: str, principal: str = "analyst-ie-01",
                  as_of: datetime | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return privacy.entitled_rows(t.customers, t.access_grants, principal, "residency_cd", as_of)


def purge_profile_stores(spark: SparkSession, t: Tables, salt: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write refined profiles, dead letters and the raw message archive without the messages of erased
    customers, and the number of rows removed from each; return the three stores."""
    parsed = kyc.routed(t.messages).select("msg_id", "publish_time", "payload", "_doc", "_text", "error", "error_code")
    with passing_table(parsed) as routed:  # nothing of an erased message is left when this returns
        ids = privacy.named_ids(t.erasure_requests, t.customers)
        erased = write_and_read(spark, privacy.messages_of(routed, ids, t.customers, salt), f"{out}/erased_messages")
        kept = routed.join(erased, "msg_id", "left_anti")
        archive = t.messages.join(erased, "msg_id", "left_anti").withColumn("arrival_date", F.to_date("publish_time"))
        store = F.when(F.col("error").isNull(), "refined_profiles").otherwise("dead_letters")
        removed = routed.join(erased, "msg_id", "left_semi").groupBy(store.alias("store")).agg(F.count(F.lit(1)).alias("removed"))
        total = removed.agg(F.lit("raw_archive").alias("store"), F.coalesce(F.sum("removed"), F.lit(0)).alias("removed"))
        write_snapshot(removed.union(total), f"{out}/removed_rows")
        return (write_and_read(spark, kyc.refine(kept, salt, keep=("msg_id",)), f"{out}/kyc_profiles"),
                write_and_read(spark, kyc.dead_letters(kept, keep=("msg_id",)), f"{out}/kyc_profiles_errors"),
                write_and_read(spark, archive, f"{out}/raw_messages", partition_by=["arrival_date"]))


def subject_erasure(spark: SparkSession, base_dir: str, salt: str = EXAMPLE_SALT,
                    out_dir: str | None = None) -> DataFrame:
    """Erase the named customers from every store and return the new customer dimension.

    Writes new snapshots of the customer dimension, the refined profiles, the dead letters and the
    raw message archive without the named customers, plus the requests that matched nobody.
    """
    t = Tables(spark, base_dir)
    out = out_dir or work_dir(spark, "erasure")
    write_snapshot(privacy.unmatched_requests(t.erasure_requests, t.customers), f"{out}/unmatched_requests")
    purge_profile_stores(spark, t, salt, out)
    kept = privacy.erase_subjects(t.customers, t.erasure_requests)
    return write_and_read(spark, kept, f"{out}/customer_versions")


def erasure_store_purge(spark: SparkSession, base_dir: str, salt: str = EXAMPLE_SALT,
                        out_dir: str | None = None) -> DataFrame:
    """What remains in the profile, dead-letter and raw message stores after erasure, one row per stored row."""
    profiles, dead, archive = purge_profile_stores(spark, Tables(spark, base_dir), salt, out_dir or work_dir(spark, "purge"))
    rows = (profiles.select(F.lit("refined_profiles").alias("store"), "msg_id", "customer_id")
            .unionByName(dead.select(F.lit("dead_letters").alias("store"), "msg_id", "error_code"), allowMissingColumns=True)
            .unionByName(archive.select(F.lit("raw_archive").alias("store"), "msg_id", "payload"), allowMissingColumns=True))
    return rows.select("store", "msg_id", "customer_id", "error_code", "payload")


def raw_archive_key_erasure(spark: SparkSession, base_dir: str, salt: str = EXAMPLE_SALT,
                            out_dir: str | None = None) -> DataFrame:
    """Archive the raw messages encrypted, erase the named customers by deleting their keys, and read the archive.

    No archive file changes. The report counts the customers erased and the messages made unreadable.
    """
    out = out_dir or work_dir(spark, "sealed-archive")
    archive, keys = f"{out}/archive", f"{out}/keys"
    t = Tables(spark, base_dir)
    messages = t.messages.select("msg_id", "publish_time", "channel", "payload")
    write_sealed(messages, privacy.message_owners(kyc.parse_payload(messages), t.customers, salt), archive, keys)
    erased = privacy.named_ids(t.erasure_requests, t.customers).withColumnRenamed("customer_id", "owner")
    delete_keys(spark, erased, keys, f"{out}/keys_remaining")
    left = read_sealed(spark, archive, keys)
    write_snapshot(erased.agg(F.count(F.lit(1)).alias("erased_customers")).join(
        left.agg(F.count_if(~F.col("readable")).alias("unreadable_messages")), how="cross"), f"{out}/report")
    return left


def retention_purge(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Write retention-purged snapshots of the dimension, the fact and the rates; return the dimension."""
    t = Tables(spark, base_dir)
    out = out_dir or work_dir(spark, "retention")
    customers = privacy.apply_retention(t.customers, "valid_to", 2, as_of, closed_only_col="valid_to")
    fact = privacy.apply_retention(t.fact, "ingestion_timestamp", 7, as_of)
    rates = privacy.apply_retention(t.tax_rates, "effective_date", 7, as_of)
    write_snapshot(fact, f"{out}/remit_fact", partition_by=["date_sk"])
    write_snapshot(rates, f"{out}/tax_rates")
    return write_and_read(spark, customers, f"{out}/customer_versions")


def pii_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return privacy.pii_scan(Tables(spark, base_dir).feed, "memo")
