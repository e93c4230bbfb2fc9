"""Profile stream: validate and pseudonymise each micro-batch, append profiles and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitlake.operators import kyc
from remitlake.sources.feeds import PROFILE_MESSAGE_SCHEMA
from remitlake.streaming.common import read_table_stream, run


def write_batch(batch: DataFrame, batch_id: int, profiles_path: str, salt: str) -> None:
    """Both sinks of one micro-batch; each message is parsed once (the split is persisted)."""
    split = kyc.split_outputs(kyc.routed(batch), salt).persist()
    try:
        folder = f"batch_id={batch_id}"
        (split.where("output = 'profile'").select("profile.*")
         .write.mode("overwrite").parquet(f"{profiles_path}/{folder}"))
        (split.where("output = 'dead_letter'").select("dead_letter.*")
         .write.mode("overwrite").parquet(f"{profiles_path}_errors/{folder}"))
    finally:
        split.unpersist()


def start_kyc_stream(spark: SparkSession, source_dir: str, profiles_path: str, checkpoint: str, salt: str,
                     file_name: str = "*.parquet", trigger: str | None = "5 minutes"):
    """Launch the profile stream: `profiles_path` receives profiles, `<profiles_path>_errors` dead
    letters. With `trigger=None` it processes what is available and returns when done."""
    if not salt:
        raise ValueError("a salt is required")
    messages = read_table_stream(spark, source_dir, file_name, PROFILE_MESSAGE_SCHEMA)
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_batch(df, bid, profiles_path, salt)))
    return run(writer, trigger)
