"""Privacy operators: erasure, retention, entitlement filtering, masking, encryption, PII scanning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.config import as_utc
from remitlake.functions.columns import ts_lit
from remitlake.functions.pii import mask_keep_last, pii_counts, redact
from remitlake.operators import kyc


def normalise_id(c):
    return F.upper(F.trim(c))


def erase_subjects(customers: DataFrame, requests: DataFrame, key: str = "customer_id") -> DataFrame:
    """Customer versions of customers named by no request (trimmed, upper-cased id), unchanged."""
    named = requests.select(normalise_id(F.col(key)).alias(key)).where(F.col(key).isNotNull())
    return customers.join(named, key, "left_anti").select(*customers.columns)


def named_ids(requests: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct customer ids named by a request and known to the dimension."""
    known = customers.select(key).distinct()
    asked = requests.select(normalise_id(F.col(key)).alias(key)).where(F.col(key).isNotNull()).distinct()
    return asked.join(known, key, "left_semi")


def messages_of(parsed: DataFrame, ids: DataFrame, customers: DataFrame, salt: str) -> DataFrame:
    """msg_id of the parsed profile messages that belong to the customers in `ids`.

    A message belongs to the customer it states, readable JSON or not. One that states none belongs to the
    customer whose CPF or PPS token one of its identifiers has.
    """
    stated = parsed.select("msg_id", kyc.stated_customer_id(F.col("payload")).alias("customer_id"),
                           kyc.identifier_tokens(salt).alias("tokens"))
    by_id = stated.join(ids, "customer_id", "left_semi").select("msg_id")
    tokens = (customers.join(ids, "customer_id", "left_semi")
              .select(F.explode(F.array("cpf_token", "pps_token")).alias("token")).where("token IS NOT NULL"))
    by_token = (stated.where("customer_id IS NULL").select("msg_id", F.explode("tokens").alias("token"))
                .join(tokens, "token", "left_semi").select("msg_id"))
    return by_id.union(by_token).distinct()


def message_owners(parsed: DataFrame, customers: DataFrame, salt: str) -> DataFrame:
    """(msg_id, owner) for the customers that each parsed profile message belongs to, by the same rule."""
    stated = parsed.select("msg_id", kyc.stated_customer_id(F.col("payload")).alias("owner"),
                           kyc.identifier_tokens(salt).alias("tokens"))
    tokens = (customers.select(F.col("customer_id").alias("owner"), F.explode(F.array("cpf_token", "pps_token")).alias("token"))
              .where("token IS NOT NULL").distinct())
    by_token = (stated.where("owner IS NULL").select("msg_id", F.explode("tokens").alias("token"))
                .join(tokens, "token").select("msg_id", "owner"))
    return stated.where("owner IS NOT NULL").select("msg_id", "owner").union(by_token).distinct()


def unmatched_requests(requests: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Requests that name no known customer, for the erasure report."""
    known = customers.select(F.col(key).alias("_k")).distinct()
    return requests.join(known, normalise_id(requests[key]) == F.col("_k"), "left_anti")


def _years_before(ts: datetime, years: int) -> datetime:
    try:
        return ts.replace(year=ts.year - years)
    except ValueError:  # 29 February maps to 28 February
        return ts.replace(year=ts.year - years, day=28)


def retention_limits(as_of: datetime | None, years: int) -> datetime:
    return _years_before(as_utc(as_of), years)


def apply_retention(df: DataFrame, ts_col: str, years: int, as_of: datetime | None = None,
                    closed_only_col: str | None = None) -> DataFrame:
    """Drop rows whose `ts_col` is earlier than as_of minus `years` calendar years.

    With `closed_only_col`, rows where that column is NULL (current versions) never expire.
    A row exactly at the limit is kept.
    """
    limit = retention_limits(as_of, years)
    c = F.col(ts_col)
    dtype = dict(df.dtypes)[ts_col]
    bound = F.lit(limit.date()) if dtype == "date" else ts_lit(limit)
    keep = c >= bound
    if closed_only_col:
        keep = F.col(closed_only_col).isNull() | keep
    return df.where(F.coalesce(keep, F.lit(False)) | c.isNull())


def active_grant_countries(grants: DataFrame, principal: str, as_of: datetime | None = None) -> DataFrame:
    """Distinct normalised countries of the principal's grants active at as_of."""
    t = ts_lit(as_utc(as_of))
    active = grants.where((F.col("principal") == F.lit(principal)) & (F.col("granted_at") <= t)
                          & (F.col("revoked_at").isNull() | (F.col("revoked_at") > t)))
    return active.select(normalise_id(F.col("country_cd")).alias("_country")).distinct()


def entitled_rows(df: DataFrame, grants: DataFrame, principal: str, key: str = "residency_cd",
                  as_of: datetime | None = None) -> DataFrame:
    """Rows whose normalised `key` country is granted to the principal at as_of (a semi-join)."""
    countries = active_grant_countries(grants, principal, as_of)
    return df.join(countries, normalise_id(df[key]) == F.col("_country"), "left_semi")


def mask_columns(df: DataFrame, cols: list[str], keep: int = 4) -> DataFrame:
    return df.withColumns({c: mask_keep_last(F.col(c), keep) for c in cols})


def encrypt_columns(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """AES-GCM ciphertext of each column, base64 text. The ciphertext is random per call."""
    return df.withColumns({c: F.base64(F.aes_encrypt(F.col(c), F.lit(key), F.lit("GCM"))) for c in cols})


def decrypt_columns(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    return df.withColumns({
        c: F.aes_decrypt(F.unbase64(F.col(c)), F.lit(key), F.lit("GCM")).cast("string") for c in cols})


def pii_scan(df: DataFrame, text_col: str = "memo", keep: tuple[str, ...] = ("transaction_id", "arrival_time"),
             out_col: str | None = None) -> DataFrame:
    """Counts of CPF, PPS and e-mail matches, and the text with each match replaced by a marker."""
    text = F.col(text_col)
    counts = pii_counts(text)
    return df.select(*keep, *[v.alias(k) for k, v in counts.items()],
                     redact(text).alias(out_col or f"{text_col}_redacted"))
