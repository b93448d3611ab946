"""Readmission models fitted on the clean layer of the encounter extract."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import features, impute, train
from modelyard.plans.readmission_layers import clean_records, encounters
from modelyard.plans.readmission_profile import COUNT_COLUMNS
from modelyard.session import job_store

CLEAN_SCHEMA_COUNTS = ", ".join(f"{c} INT" for c in COUNT_COLUMNS)


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records with their clinical counts read back from the features JSON."""
    clean = clean_records(encounters(spark, data_dir))
    parsed = F.from_json("features", CLEAN_SCHEMA_COUNTS)
    return clean.select("line_no", "target", *[parsed[c].alias(c) for c in COUNT_COLUMNS])


def fit_logistic_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of an L2 logistic model of 30-day readmission on standardised clinical counts.

    NULL counts take the column median; each count is centred and divided by its
    population deviation; the model is saved with those medians and scales.
    """
    rows = clean_counts(spark, data_dir).persist()
    stages = train.preprocessing_stages(rows, COUNT_COLUMNS, [], impute_numeric=True, scale=True)
    n = rows.count()
    model = train.fit(rows.withColumn("target", F.col("target").cast("double")), stages,
                      train.logistic("target", n, C=1.0, family="binomial", max_iter=5000, tol=1e-12))
    model.write().overwrite().save(f"{job_store(spark, 'fit_logistic_readmission')}/readmission_logistic")
    lr = model.stages[-1]
    coefs = [(c, float(w)) for c, w in zip(COUNT_COLUMNS, lr.coefficients.toArray())]
    coefs.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(coefs, "feature STRING, coefficient DOUBLE")
