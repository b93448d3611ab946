"""Document quality rules as a ledger of measurements and failure bits.

Every rule is measured and judged once per document; bit ``i`` of ``failures`` says
that rule ``i`` failed.  A policy names the rules that reject a document, so that a
new policy, or the effect of leaving a rule out, is a bitwise operation on the stored
ledger and reads no text again.  All expressions are Spark's own.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.session import read_table

#: Consecutive words that make a repeated passage.
REPEAT_WORDS = 8
SYMBOLS = "#*$%&|<>"
#: A document passes the base rules from this many words on, with at most this share of repeated words.
LEAST_WORDS, MOST_REPEATED = 20, 30


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; ``fails`` is a SQL condition that never is null."""

    name: str
    fails: str


#: In bit order.  New rules go to the end, so that stored ledgers keep their meaning.
RULES = (
    Rule("few_words", f"n_words < {LEAST_WORDS}"),
    Rule("repeated_passages", f"100 * n_repeat_words > {MOST_REPEATED} * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 12 * n_words"),
)

#: Rules that reject a document, by version of the policy.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def mask(names: Iterable[str]) -> int:
    """The bits of some rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(RULES)}
    return sum(bits[name] for name in set(names))


def _repeated_words(words: Column, n: int) -> Column:
    """How many words lie in windows of ``n`` words that the array holds twice or more."""
    count = F.size(words) - n + 1
    hashes = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, F.lit(n))))

    def repeated(h: Column) -> Column:
        marked = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def places(m: Column) -> Column:
            same = lambda i, j: (j >= 0) & (j < F.size(m)) & (F.get(m, j)["h"] == F.get(m, i)["h"])
            kept = F.filter(m, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) |
                            F.coalesce(same(i, i + 1), F.lit(False)))
            return F.array_sort(F.transform(kept, lambda x: x["i"]))

        def length(p: Column) -> Column:  # each window adds the words up to the next one, at most its own
            return F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(n), F.coalesce(F.get(p, i + 1) - x, F.lit(n)))),
                               F.lit(0), lambda a, x: a + x)

        return _let(_let(marked, places), length)

    return F.when(count < 2, 0).otherwise(
        _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeated(h))))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements that the rules need.

    Words are runs of characters other than ASCII white space.  Null and empty texts
    have no words and no lines.  Columns of ``docs`` with the name of a measurement are
    replaced; all others stay, and repeated rows are each measured.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    bare = F.translate(text, " \t\n\u000b\f\r", "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\n\u000b\f\r", "")) > 0)
    measured = docs.drop(*names).select(
        "*", F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "").alias("__words"), lines.alias("__lines"),
        F.length(bare).cast("long").alias("word_chars"),
        (F.length(bare) - F.length(F.translate(bare, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    return measured.select(
        *docs.drop(*names).columns, F.size("__words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("__words"), REPEAT_WORDS).cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and the ``failures`` bits of every rule, for each document."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures.cast("long"))


def apply_policy(records: DataFrame, version: int) -> DataFrame:
    """A ledger with ``kept``: true where no rule of the policy failed."""
    return records.withColumn("kept", F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0)


def ablation(records: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only this rule rejects.

    One pass over the ledger.  An empty ledger gives zeros.
    """
    chosen = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version])))
    totals = records.agg(*(F.count_if(F.expr(f"failures & {mask([name])} != 0")).alias(f"{name}_fails")
                           for name in POLICIES[version]),
                         *(F.count_if(chosen == mask([name])).alias(f"{name}_alone") for name in POLICIES[version]))
    rows = F.array(*(F.struct(F.lit(name).alias("rule"), F.col(f"{name}_fails").alias("n_fail"),
                              F.col(f"{name}_alone").alias("n_only")) for name in POLICIES[version]))
    return totals.select(F.inline(rows))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and the verdict of the current policy for every document."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    base = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[1]))) != 0
    return apply_policy(ledger(docs), 2).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        "kept", "failures")
