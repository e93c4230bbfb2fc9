"""Profile (KYC) jobs over the raw message table: refinement, dead letters, validity and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.config import checkpointed, work_dir
from remitlake.functions.columns import safe_ratio
from remitlake.operators import kyc
from remitlake.sources.archive import archive_batch, read_archive
from remitlake.sources.snapshots import write_and_read, write_snapshot
from remitlake.sources.tables import Tables

# Salt of the bundled example tables. Production callers pass their own secret salt.
EXAMPLE_SALT = "fixture-salt"


def _routed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed messages with the lineage cut: each message is parsed and validated once, however many
    filters and projections read the result."""
    return checkpointed(kyc.routed(Tables(spark, base_dir).messages))


def kept_profiles(spark: SparkSession, base_dir: str, salt: str = EXAMPLE_SALT,
                  keep: tuple[str, ...] = ("msg_id", "publish_time", "channel")) -> DataFrame:
    """Refined profiles with their message id, publish time and channel."""
    return kyc.refine(_routed(spark, base_dir), salt, keep=keep)


def write_profile_outputs(spark: SparkSession, routed: DataFrame, salt: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write refined profiles and dead letters from one pass; return both tables read back."""
    write_snapshot(kyc.split_outputs(routed, salt), f"{out}/_split", partition_by=["output"])
    split = spark.read.parquet(f"{out}/_split")
    profiles = split.where(F.col("output") == "profile").select("profile.*")
    dead = split.where(F.col("output") == "dead_letter").select("dead_letter.*")
    return profiles, dead


def kyc_batch_refine(spark: SparkSession, base_dir: str, salt: str = EXAMPLE_SALT,
                     out_dir: str | None = None) -> DataFrame:
    """Refine the whole message table at once; write profile and dead-letter snapshots.

    Each message is parsed once; both outputs are written from the same projection, so every
    message lands in exactly one of them.
    """
    out = out_dir or work_dir(spark, "kyc-batch")
    profiles, dead = write_profile_outputs(spark, _routed(spark, base_dir), salt, out)
    write_snapshot(dead, f"{out}/kyc_profiles_errors")
    return write_and_read(spark, profiles, f"{out}/kyc_profiles")


def kyc_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    return kyc.dead_letters(_routed(spark, base_dir))


def kyc_dead_letters_redacted(spark: SparkSession, base_dir: str) -> DataFrame:
    return kyc.dead_letters(_routed(spark, base_dir), redact_pii=True)


def kyc_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    return kyc.validate(kyc.parse_payload(Tables(spark, base_dir).messages)).select("msg_id", "error")


def kyc_completeness_six(spark: SparkSession, base_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    refined = kyc.refine(_routed(spark, base_dir), salt, keep=("msg_id",), denominator=6)
    return refined.select("msg_id", "customer_id", "dq_completeness_score")


def pii_tokenize(spark: SparkSession, base_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """One row per identifier of each kept profile: position, type and salted token."""
    refined = kyc.refine(_routed(spark, base_dir), salt, keep=("msg_id",))
    return refined.select("msg_id", "customer_id", F.posexplode("identifiers").alias("position", "_id")).select(
        "msg_id", "customer_id", F.col("position").cast("int"), F.col("_id.type").alias("type"),
        F.col("_id.value_token").alias("value_token"))


def kyc_validity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of messages per UTC publish date that become profiles, against the 99.5% target."""
    routed = _routed(spark, base_dir)
    daily = routed.groupBy(F.to_date("publish_time").alias("publish_date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("error").isNull()).alias("valid_messages"))
    return daily.withColumn("validity", safe_ratio(F.col("valid_messages"), F.col("messages"))) \
        .withColumn("meets_target", F.col("validity") > F.lit(0.995))


def new_profiles_by_channel(spark: SparkSession, base_dir: str, salt: str = EXAMPLE_SALT) -> DataFrame:
    """New customers (absent from the dimension) counted once, in the channel of their first profile."""
    t = Tables(spark, base_dir)
    kept = kept_profiles(spark, base_dir, salt).select("customer_id", "publish_time", "msg_id", "channel")
    known = t.customers.select("customer_id").distinct()
    new = kept.join(known, "customer_id", "left_anti")
    first = new.groupBy("customer_id").agg(
        F.min_by(F.col("channel"), F.struct("publish_time", "msg_id")).alias("channel"))
    return first.groupBy("channel").agg(F.count(F.lit(1)).alias("new_kyc_count"))


def raw_message_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        batch_id: str = "profile_messages") -> DataFrame:
    """Archive every raw message unchanged, partitioned by the UTC date of publish_time."""
    out = out_dir or work_dir(spark, "raw-messages")
    messages = Tables(spark, base_dir).messages.select("msg_id", "publish_time", "channel", "payload")
    archive_batch(messages, out, "publish_time", batch_id)
    return read_archive(spark, out).select("msg_id", "publish_time", "channel", "payload", "arrival_date")


def erasure_impact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per erasure request: the customer it names and the stored rows holding that customer's data.

    Each store is reduced to counts per customer before it meets the requests.
    """
    t = Tables(spark, base_dir)
    requests = t.erasure_requests.select("request_id", "customer_id",
                                         F.upper(F.trim("customer_id")).alias("_norm"))
    versions = t.customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
    sk_to_id = t.customers.select("customer_sk", F.col("customer_id").alias("_cid"))
    fact_rows = (t.fact.groupBy("customer_sk").agg(F.count(F.lit(1)).alias("n"))
                 .join(sk_to_id, "customer_sk").groupBy("_cid").agg(F.sum("n").alias("fact_rows")))
    messages = (t.messages.select(kyc.customer_id_of(F.col("payload")).alias("_cid"))
                .where(F.col("_cid").isNotNull()).groupBy("_cid").agg(F.count(F.lit(1)).alias("messages")))
    matched = requests.join(versions, requests["_norm"] == versions["customer_id"], "left").select(
        "request_id", requests["customer_id"],
        F.when(versions["customer_id"].isNotNull(), F.col("_norm")).alias("matched_id"),
        F.coalesce("versions", F.lit(0)).cast("long").alias("versions"))
    out = (matched.join(fact_rows, matched["matched_id"] == fact_rows["_cid"], "left").drop("_cid")
           .join(messages, matched["matched_id"] == messages["_cid"], "left").drop("_cid"))
    return out.select("request_id", "customer_id", "matched_id", "versions",
                      F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
                      F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))
