"""Profiling jobs over the hospital-encounter extract (readmission dataset).

They describe the raw extract before cleaning: size and column roles, missing
values (``?`` is the extract's missing token), numeric summaries, category
counts, histograms, readmission rates and correlations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.text import strip_ws
from modelyard.operators import impute, profile
from modelyard.session import read_table

ID_COLUMNS = ["line_no", "encounter_id", "patient_nbr"]
# Integer codes and counts of an encounter.
CLINICAL_INT_COLUMNS = ["admission_type_id", "discharge_disposition_id", "admission_source_id", "time_in_hospital",
                        "num_lab_procedures", "num_procedures", "num_medications", "number_outpatient",
                        "number_emergency", "number_inpatient", "number_diagnoses"]
# Counts used for correlations.
COUNT_COLUMNS = ["time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
                 "number_outpatient", "number_emergency", "number_inpatient", "number_diagnoses"]
HISTOGRAM_COLUMNS = ["time_in_hospital", "num_lab_procedures", "num_medications", "number_inpatient"]
MISSING_TOKEN = "?"
EARLY_READMISSION = "<30"


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encounters")


def readmitted_target(c="readmitted"):
    """1 when the trimmed label is '<30', else 0 (NULL included)."""
    return F.when(strip_ws(c) == EARLY_READMISSION, 1).otherwise(0)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, and columns per type and role of the extract."""
    return profile.table_overview(encounters(spark, data_dir), ID_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, '?' counted as missing, highest first."""
    return profile.null_profile(encounters(spark, data_dir), [MISSING_TOKEN])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each clinical integer column."""
    df = encounters(spark, data_dir)
    cols = [f.name for f in df.schema.fields
            if f.dataType.typeName() == "integer" and f.name not in ID_COLUMNS]
    return profile.describe_numeric(df, cols)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each medical specialty value as stored, NULL included."""
    return profile.value_counts(encounters(spark, data_dir).select("medical_specialty"), "medical_specialty")


def cardinality_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-missing values of each text column, the top 20 columns."""
    return profile.cardinality(encounters(spark, data_dir), tokens=[MISSING_TOKEN], top=20)


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins per clinical measure."""
    return profile.histogram(encounters(spark, data_dir), HISTOGRAM_COLUMNS, bins=30)


def readmission_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share readmitted within 30 days per age bracket and per race."""
    df = encounters(spark, data_dir).filter(F.col("readmitted").isNotNull())
    df = df.withColumn("_target", readmitted_target())
    return profile.target_rate(df, "_target", ["age", "race"], tokens=[MISSING_TOKEN])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between the clinical counts."""
    return profile.correlation_matrix(encounters(spark, data_dir), COUNT_COLUMNS)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each clinical count with 30-day readmission, strongest first."""
    df = encounters(spark, data_dir).filter(F.col("readmitted").isNotNull())
    return profile.target_correlations(df.withColumn("_target", readmitted_target()), COUNT_COLUMNS, "_target")


def preview_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five lines of the extract in file order."""
    df = encounters(spark, data_dir).select("line_no", "encounter_id", "patient_nbr", "readmitted")
    return profile.preview(df, 5, ["line_no"])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing lab-procedure counts filled with the median of the known values."""
    df = encounters(spark, data_dir).select("line_no", "num_lab_procedures")
    return impute.impute_median(df, ["num_lab_procedures"])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or '?') medical specialties filled with the most frequent one."""
    df = encounters(spark, data_dir).select(
        "line_no", F.when(strip_ws("medical_specialty") != MISSING_TOKEN, strip_ws("medical_specialty"))
        .alias("medical_specialty"))
    return impute.impute_mode(df, ["medical_specialty"])


def approx_distinct_patients(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct patients per age bracket (NULL its own group).

    A HyperLogLog sketch per group keeps memory fixed however many patients
    there are; small groups stay in the sketch's exact list mode.
    """
    df = encounters(spark, data_dir)
    return (df.groupBy("age")
            .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("patient_nbr", lg_k))).cast("long").alias("patients")))
