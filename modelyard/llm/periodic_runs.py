"""Stretches of words that repeat with a period, found on the diagonals of equal word sequences.

A run is a longest stretch of words in which words ``period`` apart are equal, at least
two periods and ``LEAST_RUN`` words long.  Its first ``length - period`` words recur one
period later, which is never less than ``SEED`` words; for periods from ``SEED * 2**t`` on it
is at least that many.  So for each such step all sequences of that many words are indexed,
and pairs of places of one sequence in the same document, at lags that belong to the step,
are the seeds.  All seeds of a stretch lie on one lag; only the one that begins it is
extended, to the first end at or after it in the sorted table of that lag.

A sequence may recur thousands of times in one text ("na na na ...").  Where it overlaps
its next copy by half or more, such copies form a chain.  Two places within chains are no
seed, as the pair one link further lies in the same stretch; only ends of chains are
paired.  That keeps the pairs in proportion to the words, and loses no stretch.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.blocks import covered, per_text, ranges, span_hashes, text_blocks, window_starts, word_hashes, word_spans

#: Words in the shortest run.
LEAST_RUN = 12
#: Words that every run shares with itself one period later: the least of max(LEAST_RUN - period, period).
SEED = LEAST_RUN // 2


def _number(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def _pairs(names: np.ndarray, places: np.ndarray, k: int, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of two places of one name, ``shortest <= lag < longest``; ``names`` and ``places`` are sorted together.

    Of chains (next place at most ``k / 2`` on) only pairs with an end of a chain are given.
    """
    width = int(places.max()) + 2 * longest + 1
    keys = names * width + places
    near = np.diff(keys) <= k // 2
    edge = ~(np.append(near, False) & np.append(False, near))
    found = []
    for left, right in ((edge, keys), (~edge, keys[edge])):
        chosen = keys[left]
        first = np.searchsorted(right, chosen + shortest)
        counts = np.searchsorted(right, chosen + longest) - first
        found.append((np.repeat(places[left], counts), right[ranges(first, counts)] - np.repeat(chosen, counts)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and period.

    ``words`` holds a number for each word of several texts, ``first`` each text's first word
    and, at its end, the number of words.  No run crosses from one text into the next.
    """
    n = int(first[-1])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = [np.zeros((3, 0), np.int64)]
    k, places = SEED, window_starts(first, SEED)
    at = np.full(n + 1, -1, np.int64)  # the name of the sequence that begins at each word
    names = _number(span_hashes(words, places, places + k)) if len(places) else places
    while len(places):
        # Names of one text only, and of these only such as occur there twice.
        names = _number(names * len(first) + text[places])
        again = np.bincount(names)[names] > 1
        names, places = names[again], places[again]
        if not len(places):
            break
        order = np.argsort(names * n + places)
        place, lag = _pairs(names[order], places[order], k, 1 if k == SEED else k, 2 * k)
        # A seed begins a stretch if the words before it differ, and ends one if those behind it do.
        before, behind = place - 1, place + k
        begins = (place == first[text[place]]) | (words[before] != words[before + lag])
        last = behind + lag >= first[text[place] + 1]
        ends = last | (words[behind] != words[np.where(last, behind, behind + lag)])
        opened, closed = np.sort(lag[begins] * n + place[begins]), np.sort(lag[ends] * n + behind[ends] - 1)
        opened, closed = np.unique(opened), np.unique(closed)
        period, start = np.divmod(opened, n)
        end = closed[np.searchsorted(closed, opened)] % n + 1 + period
        long = end - start >= np.maximum(LEAST_RUN, 2 * period)
        starts.append(np.stack([start[long], end[long], period[long]]))
        # Twice as long sequences are named by their two halves.
        at[:] = -1
        at[places] = names
        half = at[np.minimum(places + k, n)]
        whole = half >= 0
        places = places[whole]
        names = _number(names[whole] * (n + 1) + half[whole])
        k *= 2
    start, end, period = np.concatenate(starts, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A stretch also repeats with multiples of its smallest period.
    smallest = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _blocks(batches, column):
    """(rows, bytes, word spans, first word of each text, runs, words to drop) for blocks of texts."""
    for rows, data, offsets in text_blocks(batches, column):
        starts, ends, first = word_spans(data, offsets)
        runs = find_runs(word_hashes(data, starts, ends), first)
        yield rows, data, starts, ends, first, runs, covered(runs[0] + runs[2], runs[1], len(starts))


def add_runs(docs: DataFrame, column: str = "text", output: str = "runs") -> DataFrame:
    """``docs`` with an array of all runs of each text, ``(start, length, period)`` in words, by start and period.

    Words are what stands between ASCII white space, numbered from 0 in each text.  Null
    and empty texts have no runs.  Texts are searched whole, however long; repeated rows
    and all other columns stay, and a column already named ``output`` is replaced.
    """
    rest = docs.drop(output)
    kind = "array<struct<start: long, length: long, period: long>>"
    schema = rest.withColumn(output, F.lit(None).cast(kind)).schema

    def run(batches):
        for rows, _, _, _, first, (start, end, period), _ in _blocks(batches, column):
            bounds = np.searchsorted(start, first)
            shift = np.repeat(first[:-1], np.diff(bounds))
            fields = [pa.array(x, pa.int64()) for x in (start - shift, end - start, period)]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                             pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, output])

    return rest.mapInArrow(run, schema)


def collapse_runs(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with every run cut down to its first period.

    A text without runs stays as it is; in the others the kept words are joined by one blank.
    Null stays null.  All columns and repeated rows stay.
    """
    names = docs.columns

    def run(batches):
        for rows, data, starts, ends, first, _, drop in _blocks(batches, column):
            at = rows.schema.get_field_index(column)
            texts = rows.column(at).to_pylist()
            raw = data.tobytes()
            for i in np.flatnonzero(per_text(drop, first)):
                kept = first[i] + np.flatnonzero(~drop[first[i]: first[i + 1]])
                texts[i] = b" ".join(raw[s:e] for s, e in zip(starts[kept], ends[kept])).decode()
            columns = list(rows.columns)
            columns[at] = pa.array(texts, rows.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, docs.schema)


def summarise(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period; without a
    run its four columns are null.  ``runs_sha256`` digests a line ``start,length,period`` for
    each run, ``collapsed_sha256`` the words that :func:`collapse_runs` keeps, joined by blanks.
    """
    schema = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
              "runs_sha256 string, collapsed_sha256 string")

    def run(batches):
        for rows, data, starts, ends, first, (start, end, period), drop in _blocks(batches, "text"):
            bounds = np.searchsorted(start, first)
            raw, out = data.tobytes(), []
            for i in range(rows.num_rows):
                a, b = first[i], first[i + 1]
                found = [(int(s - a), int(e - s), int(p)) for s, e, p in
                         zip(*(x[bounds[i]: bounds[i + 1]] for x in (start, end, period)))]
                kept = a + np.flatnonzero(~drop[a:b])
                text = b" ".join([raw[s:e] for s, e in zip(starts[kept].tolist(), ends[kept].tolist())])
                longest = min(found, key=lambda r: (-r[1], r[0], r[2])) if found else (None,) * 3
                lines = "".join("%d,%d,%d\n" % r for r in found).encode()
                out.append((len(found), *longest, 1000 * longest[1] // longest[2] if found else None,
                            hashlib.sha256(lines).hexdigest(), hashlib.sha256(text).hexdigest()))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            columns = [pa.array(values, kind) for values, kind in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns],
                                             ["doc_id", "n_runs", "start", "length", "period", "exponent_milli",
                                              "runs_sha256", "collapsed_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
