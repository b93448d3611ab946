"""Holdout metrics of logged runs, one row per run and split.

Holdout predictions are logged once per (run, example); retried writes can log a
row twice, so repeats count once.  Rows without a prediction are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import evaluate
from modelyard.operators.ordering import add_running_sums
from modelyard.session import read_table

BY = ["run_id", "split"]


def holdout(spark: SparkSession, data_dir: str, tasks, need: str = "prediction") -> DataFrame:
    df = read_table(spark, data_dir, "eval_predictions").filter(F.col("task").isin(list(tasks)))
    df = df.filter(F.col(need).isNotNull())
    return df.dropDuplicates(["run_id", "example_id"])


CLASSIFICATION = ("binary", "multiclass")


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct holdout predictions per classification run and split."""
    return evaluate.accuracy(holdout(spark, data_dir, CLASSIFICATION), "label", "prediction", BY)


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """True-by-predicted class counts per run and split, empty cells included."""
    return evaluate.confusion_matrix(holdout(spark, data_dir, CLASSIFICATION), "label", "prediction", BY)


def classification_report_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages."""
    return evaluate.classification_report(holdout(spark, data_dir, CLASSIFICATION), "label", "prediction", BY)


def binary_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of class 1 per binary run and split."""
    return evaluate.binary_metrics(holdout(spark, data_dir, ("binary",)), "label", "prediction", BY)


def weighted_f1_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 per classification run and split."""
    return evaluate.weighted_f1(holdout(spark, data_dir, CLASSIFICATION), "label", "prediction", BY)


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of positive-class scores per binary run and split."""
    return evaluate.roc_auc(holdout(spark, data_dir, ("binary",), need="score"), "label", "score", BY)


def regression_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R-squared per regression run and split."""
    return evaluate.regression_metrics(holdout(spark, data_dir, ("regression",)), "label", "prediction", BY)


def choose_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score with the best F1 on each run's validation rows, and what alerts from it on bring on test rows.

    Candidates are the distinct validation scores; of equal F1 the highest wins.
    """
    rows = holdout(spark, data_dir, ("binary",), need="score").where(~F.isnan("score"))
    hit = (F.col("label") == 1).cast("long")
    by_score = rows.where("split = 'val'").groupBy("run_id", "score").agg(F.count("*").alias("n"), F.sum(hit).alias("hits"))
    by_score = by_score.withColumn("below", -F.col("score"))  # sums run from the highest score down
    sums = add_running_sums(by_score, ["n", "hits"], "below", by=["run_id"], bounded_groups=False)
    all_hits = by_score.groupBy("run_id").agg(F.sum("hits").alias("all_hits")).where("all_hits > 0")
    f1 = 2 * F.col("hits_cum") / (F.col("n_cum") + F.col("all_hits"))
    chosen = sums.join(all_hits, "run_id").groupBy("run_id").agg(F.max(F.struct(f1.alias("f1"), "score")).alias("best"))
    chosen = chosen.select("run_id", F.col("best.score").alias("threshold"), F.col("best.f1").alias("val_f1"))
    alert = F.col("score") >= F.col("threshold")
    test = rows.where("split = 'test'").join(chosen, "run_id").groupBy("run_id").agg(
        F.count_if(alert).alias("alerts"), F.count_if(alert & (hit == 1)).alias("right"), F.sum(hit).alias("hits"))

    def share(part, whole):
        return F.when(whole > 0, part / whole).when(whole == 0, 0.0)

    alerts, right, hits = F.col("alerts"), F.col("right"), F.col("hits")
    return chosen.join(test, "run_id", "left").select(
        "run_id", "threshold", "val_f1", F.coalesce("alerts", F.lit(0)).alias("test_alerts"),
        share(right, alerts).alias("test_precision"), share(right, hits).alias("test_recall"),
        share(2 * right, alerts + hits).alias("test_f1"))
