"""Text columns that hold something else: numbers to convert, and labels to turn into class codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.text import NUMBER_PATTERN

#: White space of any kind at either end, no-break spaces and the ASCII separators included.
OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def stripped(c: str | Column) -> Column:
    return F.regexp_replace(F.col(c).cast("string") if isinstance(c, str) else c, OUTER_SPACE, "")


def infer_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column whether it is really numeric, and what keeps it text.

    Null, empty texts and 'NaN' are missing.  A column is numeric when all its other values are
    decimal numbers, so also when it has none.  Returns column_name, present, unparsed,
    numeric and blocker, the most frequent value that is no number (of equally frequent
    ones the smallest).  All columns are judged in one pass; only values that are no numbers
    are told apart.
    """
    fields = [F.struct(F.lit(c).alias("column_name"), stripped(c).alias("value")) for c in columns]
    value = F.col("value")
    present = value.isNotNull() & (value != "") & (F.lower(value) != "nan")
    bad = present & ~value.rlike(NUMBER_PATTERN)
    counts = rows.select(F.inline(F.array(*fields))).groupBy("column_name", F.when(bad, value).alias("blocker")).agg(
        F.count_if(present).alias("n"))
    unparsed = F.sum(F.when(F.isnotnull("blocker"), F.col("n")).otherwise(0))
    most = F.min(F.when(F.isnotnull("blocker"), F.struct(-F.col("n"), "blocker")))["blocker"]
    found = counts.groupBy("column_name").agg(F.sum("n").alias("present"), unparsed.alias("unparsed"),
                                              (unparsed == 0).alias("numeric"), most.alias("blocker"))
    # a table without rows has columns all the same
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name STRING")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("present", F.lit(0)).alias("present"), F.coalesce("unparsed", F.lit(0)).alias("unparsed"),
        F.coalesce("numeric", F.lit(True)).alias("numeric"), "blocker")


def convert_numeric(rows: DataFrame, inferred: DataFrame) -> DataFrame:
    """``rows`` with the numeric columns as doubles; missing values become null and all other columns stay."""
    numeric = {r["column_name"] for r in inferred.filter("numeric").collect()}  # one row for each column
    return rows.select(*[F.when(stripped(c).rlike(NUMBER_PATTERN), stripped(c).try_cast("double")).alias(c)
                         if c in numeric else F.col(c) for c in rows.columns])


def class_codes(rows: DataFrame, label: str, order: str) -> DataFrame:
    """(value, code, rows): a class code for every distinct stripped label, null being one of them.

    Of at most two values that of the first row, by ``order``, gets 1 and the other 0.  Where '<30', '>30'
    and 'NO' all occur, '<30' gets 1 and everything else 0.  Otherwise codes count up from 0 in the
    order of first appearance.  The physical order of the rows does not matter.
    """
    counts = rows.groupBy(stripped(label).alias("value")).agg(F.count(F.lit(1)).alias("rows"), F.min(order).alias("first"))
    counts = counts.checkpoint()  # one row for each class
    known = {r["value"] for r in counts.filter(F.col("value").isin("<30", ">30", "NO")).collect()}
    if counts.limit(3).count() <= 2:
        code = (F.col("first") == F.lit(counts.agg(F.min("first")).first()[0])).cast("int")
    elif len(known) == 3:
        code = F.coalesce(F.col("value") == "<30", F.lit(False)).cast("int")
    else:
        from modelyard.operators.ordering import add_position

        counts, code = add_position(counts, ["first"], name="code"), F.col("code").cast("int")
    return counts.select("value", code.alias("code"), "rows")


def with_codes(rows: DataFrame, label: str, codes: DataFrame, output: str = "code") -> DataFrame:
    """``rows`` with the code of their label.

    The codes are sent to the rows: dealt out by label, all rows of a class would meet in one task.
    """
    known = codes.select(F.col("value").alias("__value"), F.col("code").alias(output))
    return rows.drop(output).join(F.broadcast(known), stripped(label).eqNullSafe(F.col("__value"))).drop("__value")
