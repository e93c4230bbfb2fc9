"""Jobs that train, save and evaluate the fraud model on point-in-time features."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.config import as_utc, day_start, work_dir
from remitlake.functions.columns import in_day
from remitlake.operators import features, model
from remitlake.sources.snapshots import write_and_read
from remitlake.sources.tables import Tables


def train_and_score(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Fit on rows before the hold-out window, save the model, score the hold-out rows."""
    out = out_dir or work_dir(spark, "fraud-model")
    t = Tables(spark, base_dir)
    rows = features.fraud_features(t.fact, t.customers, as_of, point_in_time=True, keep_time=True)
    rows = write_and_read(spark, rows, f"{out}/features")
    training, holdout = model.split_by_time(rows, as_of)
    fitted = model.train(training)
    fitted.write().overwrite().save(f"{out}/model")
    reloaded = PipelineModel.load(f"{out}/model")
    return write_and_read(spark, model.score(reloaded, holdout), f"{out}/scored")


def fraud_model_train(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return train_and_score(spark, base_dir, as_of)


def fraud_model_metrics(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return model.metrics(train_and_score(spark, base_dir, as_of))


def month_starts(last: date, months: int) -> list[date]:
    """First days of the given number of months up to that of `last`, and of the month after."""
    at = last.year * 12 + last.month - months
    return [date((at + i) // 12, (at + i) % 12 + 1, 1) for i in range(months + 1)]


def fraud_model_monthly_retrain(spark: SparkSession, base_dir: str, as_of: datetime | None = None, months: int = 9,
                                days_back: int = 90, out_dir: str | None = None) -> DataFrame:
    """A fraud model for each of the last months, trained on the rows before that month and measured on it.

    A month's rows reach `days_back` days back from its last day. Their history doesn't depend on the month, so
    the features are computed once. Each month's model is saved; a month whose training rows lack a class gets
    none, and no figures.
    """
    out = out_dir or work_dir(spark, "monthly-models")
    t = Tables(spark, base_dir)
    starts = month_starts(as_utc(as_of).date(), months)
    bounds = {start: (day_start(end - timedelta(days=days_back + 1)), day_start(start), day_start(end))
              for start, end in zip(starts, starts[1:])}
    last = day_start(starts[-1]) - timedelta(microseconds=1)
    rows = features.fraud_features(t.fact, t.customers, last, point_in_time=True, keep_time=True,
                                   days_back=(last - bounds[starts[0]][0]).days)
    rows = write_and_read(spark, rows, f"{out}/features")

    def dated(start: datetime, end: datetime) -> DataFrame:
        return rows.where(in_day("ingestion_timestamp", start, end))

    def one_month(month: date) -> tuple[DataFrame, DataFrame | None]:
        first, start, end = bounds[month]
        training, evaluation = dated(first, start), dated(start, end)
        known = training.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("fraud_label").alias("classes")).first()
        counts = evaluation.agg(F.lit(month).alias("month"), F.lit(known.n).cast("long").alias("training_rows"),
                                F.count(F.lit(1)).alias("rows"), F.count_if(F.col("fraud_label") == 1).alias("positives"))
        if known.classes < 2:
            return counts, None
        path = f"{out}/models/{month:%Y-%m}"
        model.train(training).write().overwrite().save(path)
        # A model read back no longer holds on to its training run, which can't be sent to tasks.
        return counts, model.score(PipelineModel.load(path), evaluation).withColumn("month", F.lit(month))

    with ThreadPoolExecutor(4) as pool:  # models don't depend on each other, so their jobs share the cluster
        counts, scored = zip(*pool.map(one_month, bounds))
    counts, scored = reduce(DataFrame.union, counts), [s for s in scored if s is not None]
    figures = ["auc", "precision", "recall"]
    if not scored:
        return counts.select("*", *[F.lit(None).cast("double").alias(c) for c in figures], F.lit(False).alias("auc_ok"))
    measured = model.metrics(reduce(DataFrame.union, scored), by=("month",)).select("month", *figures, "auc_ok")
    return counts.join(measured, "month", "left").na.fill(False, ["auc_ok"])
