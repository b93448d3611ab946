import random
import re
from hashlib import sha256

import numpy as np
import pytest

from modelyard.llm import periodic_runs
from tests.llm.texts import frame, rows


def all_runs(words) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing all words at all distances."""
    smallest = {}
    for period in range(len(words) // 2, 0, -1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(12, 2 * period) and end > start:
                smallest[start, end + period - start] = period
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda r: (r[0], r[2]))


def texts(seed: int) -> list[list[int]]:
    """Made-up word numbers: random, periodic, nested repeats, and two sequences famous for their repeats."""
    rng = random.Random(seed)
    out = [[], [1], [0] * 200, [0] * 11, [0] * 12]
    for letters in (1, 2, 3, 5):
        out.append([rng.randrange(letters) for _ in range(rng.randrange(150))])
        part = [rng.randrange(letters) for _ in range(rng.randrange(1, 30))]
        out.append((part * 20)[: rng.randrange(20, 200)])
        nested = part[:4] * rng.randrange(1, 8) + [9] * rng.randrange(2)
        out.append((nested * rng.randrange(1, 4) + [7] * rng.randrange(2)) * 3)
        mixed = []
        for _ in range(12):
            mixed += [rng.randrange(letters) for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 6)
        out.append(mixed)
    a, b = [0], [0, 1]
    for _ in range(9):
        a, b = b, b + a
    thue = [0]
    for _ in range(7):
        thue += [1 - x for x in thue]
    return [*out, b, thue]


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_a_search_at_all_distances(seed):
    numbers = np.random.default_rng(seed).integers(1, 1 << 63, 10).astype(np.uint64)
    data = texts(seed)
    first = np.cumsum([0, *map(len, data)])
    start, end, period = periodic_runs.find_runs(numbers[np.array([w for t in data for w in t])], first)
    found = list(zip(start.tolist(), (end - start).tolist(), period.tolist()))
    assert found == [(int(f) + s, n, p) for t, f in zip(data, first) for s, n, p in all_runs(t)]


def test_pairs_stay_in_proportion_to_the_words():
    names = np.zeros(100_000, np.int64)  # one sequence that begins at every word
    for k in (6, 96, 3072):
        place, _ = periodic_runs._pairs(names, np.arange(len(names)), k, k, 2 * k)
        assert len(place) <= 4 * len(names)


def made_up() -> list[tuple]:
    line = "la la la di da "
    return [*rows(6), (100, line * 30 + "end"), (101, "x " * 5000), (102, "intro\n" + "a b c d e f g\t" * 2), (103, None)]


def test_runs_and_shortened_texts(spark):
    docs = frame(spark, [(i, t, "own") for i, t in made_up()], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.add_runs(docs).collect()}
    short = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(found) == len(short) == len(made_up())
    for i, text in made_up():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        wanted = all_runs(words)
        assert [tuple(r) for r in found[i].runs] == wanted
        drop = {w for s, n, p in wanted for w in range(s + p, s + n)}
        kept = " ".join(w for j, w in enumerate(words) if j not in drop)
        assert short[i].text == (kept if wanted else text) and short[i].runs == "own"
    assert short[101].text == "x"
    assert periodic_runs.add_runs(docs.limit(0)).count() == 0


def test_summary(spark):
    for row in periodic_runs.summarise(frame(spark, made_up())).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", dict(made_up())[row.doc_id] or "")
        runs = all_runs(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest)
        assert row.exponent_milli == (longest[1] * 1000 // longest[2] if runs else None)
        assert row.runs_sha256 == sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        drop = {w for s, n, p in runs for w in range(s + p, s + n)}
        kept = " ".join(w for j, w in enumerate(words) if j not in drop)
        assert row.collapsed_sha256 == sha256(kept.encode()).hexdigest()
