"""The fraud model reaches the AUC target on its hold-out window; metrics equal a direct count."""

from datetime import datetime

from pyspark.sql import functions as F

from remitlake.operators import features, model
from remitlake.plans.model import fraud_model_monthly_retrain, train_and_score
from remitlake.sources.tables import Tables
from tests.helpers import bag


def test_auc_and_metrics(spark, sf01):
    scored = train_and_score(spark, sf01)
    rows = [(r["probability"], r["fraud_label"]) for r in scored.collect()]
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y != 1]
    wins = sum((1.0 if p > q else 0.5 if p == q else 0.0) for p in pos for q in neg)
    auc = wins / (len(pos) * len(neg))
    m = model.metrics(scored).first()
    assert abs(m["auc"] - auc) < 1e-9
    assert m["rows"] == len(rows) and m["positives"] == len(pos)
    assert m["auc_ok"] and auc >= 0.85
    assert all(0.0 <= p <= 1.0 for p, _ in rows)


def test_running_totals_equal_one_window(spark):
    from pyspark.sql import Window

    from remitlake.functions.running import running_totals
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("at"), (F.col("id") % 3).alias("kind"), (F.col("id") % 11).alias("n"))
    whole = Window.partitionBy("kind").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    plain = rows.withColumn("before", F.coalesce(F.sum("n").over(whole), F.lit(0)))
    assert bag(running_totals(rows, "at", {"n": "before"}, ("kind",)).collect()) == bag(plain.collect())


def test_monthly_models(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    got = fraud_model_monthly_retrain(spark, folder, out_dir=str(tmp_path)).collect()
    assert [f"{r.month:%Y-%m}" for r in sorted(got)] == [
        "2023-10", "2023-11", "2023-12", "2024-01", "2024-02", "2024-03", "2024-04", "2024-05", "2024-06"]
    plain = features.fraud_features(Tables(spark, folder).fact, Tables(spark, folder).customers,
                                    datetime(2024, 3, 31, 23, 59, 59, 999999), point_in_time=True, keep_time=True)
    march = F.to_date("ingestion_timestamp") >= "2024-03-01"
    training, rows, positives = plain.where("ingestion_timestamp < '2024-04-01'").agg(
        F.count_if(~march), F.count_if(march), F.count_if(march & (F.col("fraud_label") == 1))).first()
    assert [(r.training_rows, r.rows, r.positives) for r in got if r.month.month == 3] == [(training, rows, positives)]
    assert all(r.auc_ok for r in got if r.positives >= 100) and any(r.positives >= 100 for r in got)
    assert len(list((tmp_path / "models").iterdir())) == sum(r.auc is not None for r in got)
