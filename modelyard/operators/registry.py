"""Run and model-version registry operations as queries over ordinary tables.

Runs carry ``params`` and ``metrics`` maps; versions carry an alias or a stage.
Every operation is grouped by experiment or model name, so one call serves all
models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.ordering import add_position

CHAMPION = "champion"
PRODUCTION = "Production"


def metric(name: str | Column) -> Column:
    """A metric of a run, NULL when absent or NaN."""
    key = F.lit(name) if isinstance(name, str) else name
    v = F.try_element_at(F.col("metrics"), key)
    return F.when(~F.isnan(v), v)


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group in ``order`` (limited per partition before the shuffle)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k")


def resolve_versions(versions: DataFrame, alias: str = CHAMPION) -> DataFrame:
    """Per model: the aliased version (highest if several), else the highest Production
    version, else the highest version; versions compare as integers."""
    priority = (F.when(F.col("alias") == alias, 2).when(F.col("stage") == PRODUCTION, 1).otherwise(0))
    best = versions.groupBy("model_name").agg(
        F.max(F.struct(priority.alias("p"), F.col("version").cast("int").alias("v"), F.col("run_id").alias("r")))
        .alias("_b"))
    rule = F.when(F.col("_b.p") == 2, "alias").when(F.col("_b.p") == 1, "stage").otherwise("latest")
    return best.select("model_name", F.col("_b.v").alias("version"), F.col("_b.r").alias("run_id"), rule.alias("rule"))


def next_versions(candidates: DataFrame, versions: DataFrame, model_name: str, order: Sequence[str]) -> DataFrame:
    """Number candidate runs after the model's highest version, in ``order``."""
    base = (versions.filter(F.col("model_name") == model_name).agg(F.max("version")).first()[0]) or 0
    ranked = add_position(candidates, order, name="_pos")
    return ranked.select(F.lit(model_name).alias("model_name"),
                         (F.lit(base) + F.col("_pos") + 1).cast("int").alias("version"),
                         "run_id", F.lit(None).cast("string").alias("alias"), F.lit("None").alias("stage"),
                         *[c for c in candidates.columns if c not in ("run_id",)])


def replay_promotions(candidates: DataFrame, order_col: str, value_col: str, champion_value: float | None,
                      margin: float = 0.98) -> DataFrame:
    """Replay candidates in order: promote when there is no champion or value < margin·champion.

    The champion changes only on a promotion, and each promotion lowers the bar by
    at least ``1 - margin``, so the chain of promotions is short.  Each step finds
    the next promoted candidate with one distributed aggregate; every candidate is
    then compared with the champion in force before it.
    """
    cands = candidates.select("run_id", order_col, value_col).cache()
    chain: list[tuple] = []  # (position, value) of each promotion
    pos, champ = None, champion_value
    while True:
        cond = F.lit(True) if pos is None else (F.col(order_col) > F.lit(pos))
        if champ is not None:
            cond = cond & (F.col(value_col) < F.lit(margin * champ))
        nxt = cands.filter(cond).agg(F.min_by(F.struct(order_col, value_col), F.col(order_col)).alias("n")).first()["n"]
        if nxt is None:
            break
        pos, champ = nxt[0], nxt[1]
        chain.append((pos, champ))
    # champion in force before each candidate: the last promotion strictly before it
    before = F.lit(champion_value).cast("double")
    for p, v in chain:
        before = F.when(F.col(order_col) > F.lit(p), F.lit(v)).otherwise(before)
    promoted = F.lit(False)
    for p, _ in chain:
        promoted = promoted | (F.col(order_col) == F.lit(p))
    out = cands.select("run_id", order_col, value_col, before.alias("champion_value"),
                       F.when(promoted, "PROMOTED").otherwise("REJECTED").alias("decision"))
    return out
