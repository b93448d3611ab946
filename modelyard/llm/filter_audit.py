"""What each of several document filters removes, in every order in which they can be applied.

Which filters a document fails is one small number, its mask.  Documents are counted once
by part of the corpus and mask; all orders are then worked out on these counts alone.  A
recursive query extends sequences of filters by each filter not used yet, carries the bits
applied so far, and tells for every mask what the newest filter does to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.session import job_store, materialize, read_table

#: Filters by letter and when a text fails them.  ``REPEATED`` comes on top: an equal text has a smaller doc_id.
TEXT_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "text RLIKE '[#$%&*|]'",
}
REPEATED = "E"
LETTERS = "".join(TEXT_FILTERS) + REPEATED
#: Sequences of more filters than this would outgrow the rows that Spark allows a recursive query.
MOST_FILTERS = 6

#: One row for each sequence of filters and mask: what its last filter does to documents with this mask.
SEQUENCES = """
WITH RECURSIVE sequences (filter_order, bit, before, applied, mask) AS (
  SELECT CAST('' AS STRING), 0, 0, 0, CAST(id AS INT) FROM range(shiftleft(1, length('{letters}')))
  UNION ALL
  SELECT concat(filter_order, substr('{letters}', i + 1, 1)), shiftleft(1, i), applied, applied | shiftleft(1, i), mask
  FROM sequences
  LATERAL VIEW explode(filter(sequence(0, length('{letters}') - 1), i -> applied & shiftleft(1, i) = 0)) AS i
)
SELECT filter_order, right(filter_order, 1) AS letter, mask,
       mask & applied = 0 AS kept,
       mask & bit <> 0 AND mask & before = 0 AS removed,
       mask & bit <> 0 AND mask & before <> 0 AS redundant,
       mask = bit AS fails_only
FROM sequences WHERE bit > 0
"""


def _measures(text: Column) -> list[Column]:
    """The measurements that the conditions in ``TEXT_FILTERS`` name."""
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [text.alias("text"), words.alias("words"), capitals.alias("n_capitals"), F.length(text).alias("n_chars")]


def mask_cells(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents by part and mask: (part, mask, n_docs, n_good, n_toxic), without empty cells.

    ``docs`` needs doc_id, text and the column named ``part``; a null part counts as an empty
    one, a null text as an empty text.  Words stand between ASCII white space.  ``n_good``
    and ``n_toxic`` count documents with quality 1 and toxic 1 in ``labels``; of repeated
    labels the highest counts.  Of several rows with one doc_id and text, one is the first
    and the others repeat it; a row without doc_id is later than all others.

    Copies are never brought together: every row counts as a repeated one at first, and the
    first row of each distinct text is then moved to the cell without that bit.
    """
    repeated = 1 << LETTERS.index(REPEATED)
    mask = sum((F.when(F.expr(fails), 1 << LETTERS.index(letter)).otherwise(0) for letter, fails in TEXT_FILTERS.items()),
               F.lit(0))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            *_measures(text))
                .select("doc_id", "part", "text", "n_capitals", "n_chars", F.size("words").alias("n_words"),
                        F.size(F.array_distinct("words")).alias("n_distinct"))
                .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("content"), mask.alias("mask")))
    known = labels.where("quality = 1 OR toxic = 1").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality").eqNullSafe(1).cast("long")).alias("n_good"),
        F.max(F.col("toxic").eqNullSafe(1).cast("long")).alias("n_toxic"))
    rows = measured.join(known, "doc_id", "left").fillna(0, ["n_good", "n_toxic"]).withColumn("n_docs", F.lit(1).cast("long"))
    rows = materialize(rows, f"{job_store(docs.sparkSession, 'filter_audit')}/masks")

    counts = ["n_docs", "n_good", "n_toxic"]
    first = rows.groupBy("content").agg(F.min(F.struct(F.isnull("doc_id").alias("late"), "doc_id", "part", "mask", *counts))
                                        .alias("row")).select("row.*")
    moved = first.select("part", F.inline(F.array(
        F.struct("mask", *counts),
        F.struct((F.col("mask") + repeated).alias("mask"), *((-F.col(c)).alias(c) for c in counts)))))
    every = rows.select("part", (F.col("mask") + repeated).alias("mask"), *counts)
    return (every.unionByName(moved).groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in counts))
            .where(F.col("n_docs") > 0))


def audit(cells: DataFrame, letters: str = LETTERS) -> DataFrame:
    """For each part, order of all filters and step: what that step's filter does.

    ``cells`` is as from :func:`mask_cells`; bit ``i`` of a mask belongs to the filter
    ``letters[i]``.  Counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (they fail its filter but went earlier), ``unique_fails`` (they fail no other filter),
    ``good_lost`` and ``toxic_lost`` of the removed, and ``shapley``, what the filter removes summed over
    all orders.  Without cells there are no rows.
    """
    if not 0 < len(set(letters)) == len(letters) <= MOST_FILTERS or not letters.isalnum():
        raise ValueError(f"expected 1 to {MOST_FILTERS} different letters, got {letters!r}")
    spark = cells.sparkSession
    # At most 2**6 masks times 1,956 sequences, whatever the corpus.
    sequences = F.broadcast(spark.sql(SEQUENCES.format(letters=letters)))

    def total(condition: str, count: str = "n_docs") -> Column:
        return F.sum(F.when(F.col(condition), F.col(count)).otherwise(0))

    steps = cells.join(sequences, "mask").groupBy("part", "filter_order", "letter").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("fails_only").alias("unique_fails"), total("removed", "n_good").alias("good_lost"),
        total("removed", "n_toxic").alias("toxic_lost"))
    # A sequence of s filters is step s of every order that begins with it.
    orders = (spark.sql(SEQUENCES.format(letters=letters)).where((F.length("filter_order") == len(letters)) & (F.col("mask") == 0))
              .select(F.col("filter_order").alias("full"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
              .withColumn("filter_order", F.expr("substr(full, 1, step)")))
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))  # one row for each order
    return steps.join(F.broadcast(orders), "filter_order").select(
        "part", F.col("full").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        "toxic_lost", shapley.alias("shapley"))


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all filters for each source of the documents."""
    return audit(mask_cells(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
