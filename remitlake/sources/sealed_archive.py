"""An immutable archive of encrypted messages whose owners can be erased by deleting their keys.

Every message is encrypted with a key of its own before it leaves the task that read it, so no payload is
shuffled or stored in the clear. The message's key is locked with the keys of all its owners together and
kept beside the archive; the owners' keys are kept apart. Without one of them the message can't be read.

    <archive>/messages   msg_id, publish_time, channel, encrypted payload
    <archive>/locks      msg_id, hashed owner ids, locked message key
    <keys>               hashed owner id, key
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOBODY = ""  # owner of the messages that belong to no customer


def owner_key_id(owner: Column) -> Column:
    return F.sha2(F.concat(F.lit("owner:"), owner), 256)


def _derived(secret: str, text: Column) -> Column:
    """A 256-bit key. The same in every attempt of a task, and lost with the secret when the run ends."""
    return F.unhex(F.sha2(F.concat(F.lit(secret), text.cast("string")), 256))


def _lock(owner_keys: Column) -> Column:
    return F.unhex(F.sha2(F.array_join(F.array_sort(F.transform(owner_keys, F.hex)), ""), 256))


def write_sealed(messages: DataFrame, owners: DataFrame, archive: str, keys: str) -> None:
    """Encrypt and store `messages`; `owners` has one row (msg_id, owner) for each owner of a message."""
    spark = messages.sparkSession
    message_secret, owner_secret = secrets.token_hex(32), secrets.token_hex(32)
    sealed = F.aes_encrypt("payload", _derived(message_secret, F.col("msg_id")), F.lit("GCM"))
    (messages.withColumns({"payload": sealed, "arrival_date": F.to_date("publish_time")})
     .write.mode("overwrite").partitionBy("arrival_date").parquet(f"{archive}/messages"))
    every = messages.select("msg_id").distinct().join(owners, "msg_id", "left").select(
        "msg_id", F.coalesce("owner", F.lit(NOBODY)).alias("owner"))
    keyed = every.withColumns({"key_id": owner_key_id(F.col("owner")), "key": _derived(owner_secret, F.col("owner"))})
    keyed.select("key_id", "key").distinct().write.mode("overwrite").parquet(keys)
    locks = keyed.groupBy("msg_id").agg(F.collect_set("key_id").alias("key_ids"), F.collect_set("key").alias("keys"))
    (locks.select("msg_id", "key_ids", F.aes_encrypt(_derived(message_secret, F.col("msg_id")), _lock(F.col("keys")), F.lit("GCM"))
                  .alias("locked")).write.mode("overwrite").parquet(f"{archive}/locks"))


def delete_keys(spark: SparkSession, owners: DataFrame, keys: str, remaining: str) -> None:
    """Delete the keys of the given owners. The others are first copied to `remaining`, as a table can't be
    replaced while it is read."""
    gone = owners.select(owner_key_id(F.col("owner")).alias("key_id"))
    spark.read.parquet(keys).join(gone, "key_id", "left_anti").write.mode("overwrite").parquet(remaining)
    spark.read.parquet(remaining).write.mode("overwrite").parquet(keys)


def read_sealed(spark: SparkSession, archive: str, keys: str) -> DataFrame:
    """All messages with `readable`, and their payload where every owner's key is left."""
    locks = spark.read.parquet(f"{archive}/locks")
    opened = (locks.select("msg_id", "locked", F.size("key_ids").alias("owners"), F.explode("key_ids").alias("key_id"))
              .join(spark.read.parquet(keys), "key_id")
              .groupBy("msg_id", "locked", "owners").agg(F.collect_list("key").alias("keys")).where(F.size("keys") == F.col("owners"))
              .select("msg_id", F.aes_decrypt("locked", _lock(F.col("keys")), F.lit("GCM")).alias("key")))
    readable = F.col("key").isNotNull()
    return spark.read.parquet(f"{archive}/messages").join(opened, "msg_id", "left").select(
        "msg_id", "publish_time", "channel", F.when(readable, F.aes_decrypt("payload", "key", F.lit("GCM"))).alias("payload"),
        readable.alias("readable"))
