"""Fraud model: logistic regression on amount, residency, hour and prior fraud history.

Training and scoring are MLlib pipelines: executors compute gradient partial sums and the driver
only combines them. Metrics are computed exactly from the scored rows with Spark aggregates: the
ROC area uses the rank-sum identity with average ranks for tied probabilities, computed from counts
per distinct probability, so no row-level sort spans the whole data.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.config import day_start, today_of
from remitlake.functions.running import running_totals

MODEL_FEATURES = ["amount_eur", "current_residency_cd", "hour_of_day", "customer_prior_fraud_count"]


def _pipeline() -> Pipeline:
    indexer = StringIndexer(inputCol="_residency", outputCol="_res_idx", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["_res_idx", "_hour"], outputCols=["_res_vec", "_hour_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["_amount", "_log_amount", "_prior", "_has_prior", "_res_vec",
                                           "_hour_vec"], outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="fraud_label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, lr])


def _inputs(df: DataFrame) -> DataFrame:
    amount = F.coalesce(F.col("amount_eur").cast("double"), F.lit(0.0))
    prior = F.coalesce(F.col("customer_prior_fraud_count").cast("double"), F.lit(0.0))
    return df.withColumns({
        "_amount": amount,
        "_log_amount": F.log1p(F.greatest(amount, F.lit(0.0))),
        "_prior": F.log1p(prior),
        "_has_prior": (prior > 0).cast("double"),
        "_residency": F.coalesce(F.upper(F.col("current_residency_cd")), F.lit("UNKNOWN")),
        "_hour": F.coalesce(F.col("hour_of_day"), F.lit(0)).cast("double"),
    })


def split_by_time(rows: DataFrame, as_of: datetime | None = None, holdout_days: int = 14) -> tuple[DataFrame, DataFrame]:
    """Training rows dated before today minus `holdout_days`; evaluation rows the rest."""
    cut = day_start(today_of(as_of) - timedelta(days=holdout_days))
    before = F.col("ingestion_timestamp") < F.lit(cut)
    return rows.where(before), rows.where(~before)


def train(training: DataFrame) -> PipelineModel:
    return _pipeline().fit(_inputs(training))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(_inputs(rows))
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1]).select(
        F.to_date("ingestion_timestamp").alias("ingestion_date"), *MODEL_FEATURES, "fraud_label",
        "probability")


def metrics(scored: DataFrame, min_auc: float = 0.85, threshold: float = 0.5, by: tuple[str, ...] = ()) -> DataFrame:
    """rows, positives, exact ROC AUC (ties count one half), precision and recall at `threshold`, per `by`."""
    per_p = scored.groupBy(*by, "probability").agg(
        F.count_if(F.col("fraud_label") == 1).alias("pos"), F.count_if(F.col("fraud_label") != 1).alias("neg"))
    p, n, predicted = F.sum("pos"), F.sum("neg"), F.col("probability") >= threshold
    hits, flagged = F.sum(F.when(predicted, F.col("pos"))), F.sum(F.when(predicted, F.col("pos") + F.col("neg")))
    wins = F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0))
    auc = F.when((p > 0) & (n > 0), wins / (p * n))
    return running_totals(per_p, "probability", {"neg": "neg_below"}, by).groupBy(*by).agg(
        F.coalesce(p + n, F.lit(0)).alias("rows"), F.coalesce(p, F.lit(0)).alias("positives"), auc.alias("auc"),
        F.when(flagged > 0, hits / flagged).alias("precision"),
        F.when(p > 0, F.coalesce(hits, F.lit(0)) / p).alias("recall"), F.coalesce(auc >= min_auc, F.lit(False)).alias("auc_ok"))
