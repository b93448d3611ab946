"""All-text tables made usable: number columns found and converted, and labels turned into class codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import text_columns
from modelyard.plans.forest_cover import valid_rows
from modelyard.session import job_store, read_table
from modelyard.sources.cover_bodies import NARROW_FIELDS


def infer_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the forest-cover and penguin tables are numbers; both are stored with these as doubles."""
    store = job_store(spark, "infer_numeric")
    penguins = read_table(spark, data_dir, "penguin_obs")
    tables = {"cover": (valid_rows(spark, data_dir), [name for _, name in NARROW_FIELDS]),
              "penguins": (penguins, [c for c in penguins.columns if c != "obs_id"])}
    found = []
    for name, (rows, columns) in tables.items():
        inferred = text_columns.infer_numeric(rows, columns).persist()
        text_columns.convert_numeric(rows, inferred).write.parquet(f"{store}/{name}")
        found.append(inferred.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


def normalize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class codes of three label columns; every row is stored with its own code."""
    store = job_store(spark, "normalize_target")
    encounters, penguins = (read_table(spark, data_dir, name) for name in ("encounters", "penguin_obs"))
    found = []
    for rows, label, order in ((encounters, "readmitted", "line_no"), (encounters, "diabetesmed", "line_no"),
                               (penguins, "species", "obs_id")):
        codes = text_columns.class_codes(rows, label, order)
        text_columns.with_codes(rows.select(order, label), label, codes).write.parquet(f"{store}/{label}")
        found.append(codes.select(F.lit(label).alias("column_name"), "value", "code", "rows"))
    return reduce(DataFrame.unionByName, found)
