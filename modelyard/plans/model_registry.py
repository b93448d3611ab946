"""Jobs over the run registry and model versions: best runs, the version serving
should load, registration of new versions, the promotion replay and the
retraining decision history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.operators import registry
from modelyard.operators.ordering import add_position, range_bucket
from modelyard.session import job_store, read_table
from modelyard.sources.io import write_table

# Selection metric of each experiment and whether higher is better.
EXPERIMENT_METRICS = {
    "penguins_multimodel": ("accuracy", False),
    "covertype_batches": ("accuracy", False),
    "diabetes_readmission": ("val_f1", False),
    "house_prices": ("mae", True),
}
READMISSION_MODEL = "diabetes-readmission-model"
HOUSE_MODEL = "house-price-model"


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions").dropDuplicates(["model_name", "version"])


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top finished run of each experiment by its selection metric."""
    r = runs(spark, data_dir).filter(F.col("status") == "FINISHED")
    metric_name = F.create_map(*[e for k, (m, _) in EXPERIMENT_METRICS.items() for e in (F.lit(k), F.lit(m))])
    lower_better = F.create_map(*[e for k, (_, asc) in EXPERIMENT_METRICS.items() for e in (F.lit(k), F.lit(asc))])
    r = r.withColumn("metric", F.try_element_at(metric_name, F.col("experiment")))
    r = r.withColumn("value", registry.metric(F.col("metric"))).filter(F.col("value").isNotNull())
    sort_key = F.when(F.try_element_at(lower_better, F.col("experiment")), F.col("value")).otherwise(-F.col("value"))
    top = registry.top_per_group(r, ["experiment"], [sort_key, F.col("started_at"), F.col("run_id")])
    return top.select("experiment", "run_id", "metric", "value")


def best_run_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most accurate finished penguin run per model type, with its registered version."""
    r = runs(spark, data_dir).filter((F.col("experiment") == "penguins_multimodel") & (F.col("status") == "FINISHED"))
    r = r.withColumn("accuracy", registry.metric("accuracy")).filter(F.col("accuracy").isNotNull())
    top = registry.top_per_group(r, ["model_type"], [F.col("accuracy").desc(), F.col("started_at"), F.col("run_id")])
    v = versions(spark, data_dir).groupBy("run_id").agg(F.max("version").alias("version"))
    return top.join(v, "run_id", "left").select("model_type", "run_id", "accuracy", F.col("version").cast("int"))


def resolve_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every registered model, the version serving should load and the rule that chose it."""
    return registry.resolve_versions(versions(spark, data_dir))


def register_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register finished, unregistered readmission runs as the next versions of the model."""
    v = versions(spark, data_dir)
    cands = (runs(spark, data_dir)
             .filter((F.col("experiment") == "diabetes_readmission") & (F.col("status") == "FINISHED"))
             .join(v.select("run_id").distinct(), "run_id", "left_anti")
             .select("run_id", "started_at"))
    new = registry.next_versions(cands, v, READMISSION_MODEL, ["started_at", "run_id"])
    store = job_store(spark, "register_versions")
    write_table(v.select("model_name", "version", "run_id", "alias", "stage", "created_at"), f"{store}/model_versions",
                "replace")
    appended = new.select("model_name", "version", "run_id", "alias", "stage",
                          F.col("started_at").alias("created_at"))
    write_table(appended, f"{store}/model_versions", "append")
    return new.select("model_name", "version", "run_id", "stage")


def promotion_gate(spark: SparkSession, data_dir: str, margin: float = 0.98) -> DataFrame:
    """Replay house-price runs in time order, promoting a run only when it beats the champion by 2%."""
    v = versions(spark, data_dir)
    r = runs(spark, data_dir)
    champ = registry.resolve_versions(v.filter(F.col("model_name") == HOUSE_MODEL)).first()
    champ_mae = None
    if champ is not None:
        row = r.filter(F.col("run_id") == champ["run_id"]).select(registry.metric("mae").alias("m")).first()
        champ_mae = row["m"] if row else None
    cands = (r.filter((F.col("experiment") == "house_prices") & (F.col("status") == "FINISHED"))
             .withColumn("candidate_mae", registry.metric("mae")).filter(F.col("candidate_mae").isNotNull())
             .join(v.select("run_id").distinct(), "run_id", "left_anti"))
    cands = add_position(cands, ["started_at", "run_id"], name="_order")
    out = registry.replay_promotions(cands, "_order", "candidate_mae", champ_mae, margin)
    # promoted runs become new versions holding the champion alias in turn
    store = job_store(spark, "promotion_gate")
    promoted = out.filter(F.col("decision") == "PROMOTED").select("run_id", "_order")
    new = registry.next_versions(promoted, v, HOUSE_MODEL, ["_order", "run_id"])
    last = F.row_number().over(Window.orderBy(F.col("version").desc())) == 1
    moved = new.limit(1).count() > 0
    kept_alias = (F.when(F.col("model_name") == HOUSE_MODEL, F.lit(None).cast("string")).otherwise(F.col("alias"))
                  if moved else F.col("alias"))
    write_table(v.select("model_name", "version", "run_id", kept_alias.alias("alias"), "stage"),
                f"{store}/model_versions", "replace")
    write_table(new.select("model_name", "version", "run_id",
                           F.when(last, F.lit("champion")).alias("alias"), "stage"),
                f"{store}/model_versions", "append")
    return out.select("run_id", "candidate_mae", F.col("champion_value").alias("champion_mae"), "decision")


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision history newest first with the total runs and the runs per outcome."""
    h = read_table(spark, data_dir, "decision_history")
    newest_first = F.lit(1023) - range_bucket(h, "execution_date", 1024)
    h = add_position(h, [F.col("execution_date").desc(), F.col("batch_id").asc()], name="_pos", bucket=newest_first)
    # one row per outcome: a bounded broadcast
    per_status = h.groupBy("status").agg(F.count(F.lit(1)).alias("status_runs"))
    total = h.agg(F.count(F.lit(1)).alias("n")).first()["n"]

    def skipped_zero(c):
        return F.when((F.col("status") == "SKIPPED") & (F.col(c) == 0), None).otherwise(F.col(c))

    return (h.join(F.broadcast(per_status), "status")
            .select((F.col("_pos") + 1).cast("int").alias("row_number"), "batch_id", "execution_date",
                    "status", skipped_zero("candidate_mae").alias("candidate_mae"),
                    skipped_zero("champion_mae").alias("champion_mae"),
                    F.lit(total).cast("long").alias("total_runs"), "status_runs"))


def settle_outcomes(landed: DataFrame, history: DataFrame, margin: float = 0.98) -> DataFrame:
    """One outcome for each batch that landed or was decided on, and whether it follows the promotion rule.

    The latest attempt of a batch is its outcome; an error stored as 0 or NaN means none.  The
    rule looks at the last promotion of any batch before the outcome.  Windows run over
    one row for each attempt, not over listings.
    """
    def known(c: str):
        return F.when((F.col(c) != 0) & ~F.isnan(c), F.col(c)).alias(c)

    attempts = history.select("batch_id", "execution_date", "status", known("candidate_mae"), known("champion_mae"))
    before = Window.orderBy("execution_date", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    promoted = F.when(F.col("status") == "PROMOTED", F.struct("candidate_mae"))
    outcomes = (attempts.withColumn("expected_champion_mae", F.last(promoted, ignorenulls=True).over(before)["candidate_mae"])
                .groupBy("batch_id").agg(F.count(F.lit(1)).alias("attempts"), F.max_by(
                    F.struct("status", "candidate_mae", "champion_mae", "expected_champion_mae"), "execution_date").alias("o"))
                .select("batch_id", "attempts", "o.*"))
    candidate, expected = F.col("candidate_mae"), F.col("expected_champion_mae")
    ruled = (F.when(F.isnull("status"), None).when(candidate.isNull(), "SKIPPED")
             .when(expected.isNull() | (candidate < margin * expected), "PROMOTED").otherwise("REJECTED"))
    fits = (F.col("status") == "SKIPPED") | F.col("champion_mae").eqNullSafe(expected)
    batches = landed.select("batch_id").distinct().withColumn("landed", F.lit(True))
    return (batches.join(outcomes, "batch_id", "full_outer").withColumn("ruled_status", ruled)
            .select("batch_id", F.coalesce("landed", F.lit(False)).alias("landed"),
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    F.coalesce("status", F.lit("MISSING")).alias("status"), "candidate_mae", "champion_mae",
                    "expected_champion_mae", "ruled_status",
                    F.when(F.isnotnull("status"), (F.col("status") == F.col("ruled_status")) & fits).alias("sound")))


def audit_retraining_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the retraining history to one outcome for each listing batch; the settled table replaces an older one."""
    path = f"{job_store(spark, 'audit_retraining_outcomes')}/outcomes"
    settled = settle_outcomes(read_table(spark, data_dir, "listing_raw"), read_table(spark, data_dir, "decision_history"))
    write_table(settled, path, "replace")
    return spark.read.parquet(path)
