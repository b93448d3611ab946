"""Toxicity scores from a weighted pattern grammar over clauses.

Small transducers read the words of a clause one by one and pass them on with marks:
one marks insults that a negation denies, one those in reported speech, one those
aimed at somebody, and one turns a violent verb followed by a person into a threat.
Their composition is a single table.  A clause scores the weights of the insults and
threats that come out of it, each changed by its marks, so that a word alone decides
nothing.  The insults and their weights are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.blocks import NOT_SPACE, span_hashes, text_blocks, window_starts, word_hashes, word_spans
from modelyard.session import job_store, materialize, read_table

#: Labelled documents that the insults are learned from, at most.
MAX_LABELLED = 20_000
#: A word or stem is an insult from so many toxic documents and this log-odds on.
LEAST_DOCUMENTS, LEAST_WEIGHT = 8, 3.0
#: Features that a task counts before it hands the counts on; bounds its memory only.
MAX_COUNTED = 50_000
#: Lengths of stems; a longer word also counts as a whole.
STEMS = range(4, 9)
THRESHOLD = 0.3

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")
#: Words that play a part around an insult, in English, German, French and Spanish.
NEGATIONS = frozenset("not no never isn aren wasn don doesn nicht kein keine nie pas jamais aucun nunca ningún".split())
REPORTS = frozenset("said says wrote writes called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
PERSONS = frozenset("you your he she they him her them du dich dir ihr euch tu te toi vous tú ti usted ustedes".split())
VIOLENCE = frozenset("kill hurt stab shoot strangle töten erschießen tuer tuerai matar mataré".split())

OTHER, INSULT, THREAT, PERSON, NEGATION, REPORT, VIOLENT = range(7)
KINDS = 8  # a symbol is its kind plus marks
DENIED, REPORTED, AIMED = 8, 16, 32
#: What a mark does to the weight.
FACTORS = {DENIED: 0.5, REPORTED: 0.6, AIMED: 1.2}
#: A threat counts as this many average insults.
THREAT_WEIGHT = 6.0


class Transducer:
    """States 0.. and a table: state and symbol to next state and output symbol."""

    def __init__(self, states: int, step):
        self.table = {(s, x): step(s, x) for s in range(states) for x in range(8 * KINDS)}

    def then(self, other: Transducer) -> Transducer:
        """The transducer that feeds this one's output to ``other``."""
        numbers, table, queue = {(0, 0): 0}, {}, [(0, 0)]
        for a, b in queue:
            for x in range(8 * KINDS):
                next_a, y = self.table[a, x]
                next_b, z = other.table[b, y]
                if (next_a, next_b) not in numbers:
                    numbers[next_a, next_b] = len(numbers)
                    queue.append((next_a, next_b))
                table[numbers[a, b], x] = numbers[next_a, next_b], z
        out = Transducer(0, None)
        out.table = table
        return out


def after(trigger: int, kinds: tuple[int, ...], reach: int, mark: int = 0, becomes: int | None = None) -> Transducer:
    """Marks or changes symbols of ``kinds`` that follow a ``trigger`` within ``reach`` words."""

    def step(state: int, symbol: int) -> tuple[int, int]:
        kind = symbol % KINDS
        left = reach if kind == trigger else max(0, state - 1)
        if state and kind in kinds:
            symbol = (becomes if becomes is not None else kind) + symbol - kind | mark
        return left, symbol

    return Transducer(reach + 1, step)


GRAMMAR = (after(VIOLENT, (PERSON,), 3, becomes=THREAT)
           .then(after(NEGATION, (INSULT, THREAT), 3, DENIED))
           .then(after(REPORT, (INSULT, THREAT), 12, REPORTED))
           .then(after(PERSON, (INSULT,), 4, AIMED)))


@dataclass
class Model:
    """Insults with their weights, and the curve from a document's total to a probability."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    base: float = -3.0

    def __post_init__(self):
        own = sorted({*self.words, *self.stems, *VIOLENCE}, key=len, reverse=True)
        ends = {w: "" if w in self.stems else r"(?![^\W\d_])" for w in own}
        self.finder = re.compile(r"(?<![^\W\d_])(?:" + "|".join(re.escape(w) + ends[w] for w in own) + ")")

    def weight(self, word: str) -> float:
        """The weight of an insult; 0 for all other words."""
        return self.words.get(word) or max((self.stems.get(word[:n], 0.0) for n in STEMS), default=0.0)

    def clause(self, text: str) -> float:
        """The weights that the grammar gives the insults and threats of a clause in lower case."""
        state, total = 0, 0.0
        for word in WORD.findall(text):
            weight = self.weight(word)
            kind = (INSULT if weight else NEGATION if word in NEGATIONS else REPORT if word in REPORTS else
                    PERSON if word in PERSONS else VIOLENT if word in VIOLENCE else OTHER)
            state, out = GRAMMAR.table[state, kind]
            if out % KINDS in (INSULT, THREAT):
                weight = weight or THREAT_WEIGHT
                for mark, factor in FACTORS.items():
                    weight *= factor if out & mark else 1
                total += weight
        return total

    def total(self, text: str | None) -> float:
        """The sum over all clauses of a text; null counts as empty."""
        text = (text or "").lower()
        if not self.finder.search(text):
            return 0.0
        return sum(self.clause(c) for c in CLAUSE.split(text) if self.finder.search(c))

    def score(self, text: str | None) -> float:
        """The probability from 0 to 1 that a text is toxic."""
        return self.probability(self.total(text))

    def probability(self, total: float) -> float:
        """The curve that :func:`fit` has found."""
        return 1 / (1 + math.exp(-self.base - self.slope * math.log1p(total)))


def _sketched(docs: DataFrame) -> DataFrame:
    """``docs`` (text, toxic) with the smallest hash of five successive words, which near copies mostly share."""

    def run(batches):
        for rows, data, offsets in text_blocks(batches):
            starts, ends, first = word_spans(data, offsets, NOT_SPACE)
            hashes = word_hashes(data, starts, ends)
            at = window_starts(first, 5)
            windows = span_hashes(hashes, at, at + 5)
            bounds = np.searchsorted(at, first)
            whole = span_hashes(hashes, first[:-1], first[1:])
            least = [windows[a:b].min() if b > a else w for a, b, w in zip(bounds, bounds[1:], whole)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.array(least, np.uint64).view(np.int64))],
                                             [*rows.schema.names, "sketch"])

    return docs.mapInArrow(run, "text string, toxic int, sketch long")


def _features(text: str) -> set[str]:
    words = {w for w in WORD.findall(text.lower()) if len(w) >= 4}
    return {w + "." for w in words} | {w[:n] for n in STEMS for w in words if len(w) >= n}


def fit(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Learns insults and the probability curve from rows of ``text`` and ``toxic`` (0 or 1).

    Uses a repeatable sample of about ``max_labelled`` rows; near copies count once.
    Rows without text or label are passed over.  Without toxic rows nothing is an insult.
    """
    spark = labelled.sparkSession
    rows = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", F.col("toxic").cast("int"))
    share = min(1.0, max_labelled / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = materialize(_sketched(rows).dropDuplicates(["sketch"]), f"{job_store(spark, 'toxicity')}/labelled")
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)

    def count(batches):
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def counts():
            names = list(seen[0] | seen[1])
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([seen[1][n] for n in names], pa.int64()),
                 pa.array([seen[0][n] for n in names], pa.int64())], ["feature", "bad", "good"])

        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic")):
                seen[int(label.as_py() == 1)].update(_features(text.as_py()))
                if len(seen[0]) + len(seen[1]) > MAX_COUNTED:  # Spark adds up what a task gives out in parts
                    yield counts()
                    seen[0].clear()
                    seen[1].clear()
        yield counts()

    weight = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    found = (rows.select("text", "toxic").mapInArrow(count, "feature string, bad long, good long")
             .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where(F.col("bad") >= LEAST_DOCUMENTS).withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT)
             .select("feature", "bad", "weight").collect())  # at most the words of the bounded sample
    model = Model(*_lexicon({r["feature"]: (r["bad"], r["weight"]) for r in found}))
    shared = spark.sparkContext.broadcast(model)

    def totals(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([shared.value.total(t) for t in batch.column("text").to_pylist()], pa.float64()),
                 batch.column("toxic")], ["total", "toxic"])

    pairs = rows.select("text", "toxic").mapInArrow(totals, "total double, toxic int").collect()  # bounded as above
    x = np.log1p([p["total"] for p in pairs])
    model.base, model.slope = _curve(x, np.array([p["toxic"] for p in pairs], float))
    return model


def _lexicon(found: dict[str, tuple[int, float]]) -> tuple[dict[str, float], dict[str, float]]:
    """Whole words and stems; of stems that occur in the same documents only the longest is kept."""
    longer: dict[str, int] = {}
    for feature, (documents, _) in found.items():
        longer[feature[:-1]] = max(documents, longer.get(feature[:-1], 0))
    words, stems = {}, {}
    for feature in sorted(found, key=len):
        documents, weight = found[feature]
        if any(feature[:n] in stems for n in STEMS):
            continue
        if feature.endswith("."):
            words[feature[:-1]] = weight
        elif longer.get(feature, 0) < 0.9 * documents:
            stems[feature] = weight
    return words, stems


def _curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Base and slope of a logistic curve, by Newton's method with a small penalty on the slope."""
    if not len(x) or not y.any() or y.all():
        return (3.0 if len(y) and y.all() else -3.0), 1.0
    features, at = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ at, -30, 30)))
        slope = features.T @ (y - p) - [0, ridge * at[1]]
        at = at + np.linalg.solve(features.T @ (features * (p * (1 - p) + 1e-9)[:, None]) + np.diag([1e-9, ridge]), slope)
    return float(at[0]), float(at[1])


def score(docs: DataFrame, model: Model, output: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 added; null and empty texts get the score of a text without insults.

    Texts are scored whole, however long.  Other columns and repeated rows stay; a column
    already named ``output`` is replaced.
    """
    rest = docs.drop(output)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for rows, data, offsets in text_blocks(batches):
            scores = [shared.value.score(data[a:b].tobytes().decode()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64())], [*rows.schema.names, output])

    return rest.mapInArrow(run, rest.withColumn(output, F.lit(0.0)).schema)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and label of the documents that may be learned from; of repeated labels the highest counts."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out(F.col("doc_id")))
    return docs.select("doc_id", "text").join(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")


def remove_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    output = "toxicity"
    while output in docs.columns:
        output += "_"
    return score(docs, model, output).where(F.col(output) < threshold).drop(output)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    model = fit(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
