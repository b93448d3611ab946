import random
import re

import numpy as np

from modelyard.llm import jaccard_join as j
from modelyard.llm.components import components
from modelyard.session import job_store
from tests.llm.texts import frame, rows


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i: i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def expected(docs, n, percent):
    sets = [shingles(t, n) for _, t in docs]
    root = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            both, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if union and 100 * both >= percent * union and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    return sorted((d[0], len(s), min(e[0] for e, q in zip(docs, root) if q == r)) for d, s, r in zip(docs, sets, root))


def near_copies(seed, n=60):
    """Made-up texts in chains of copies, each with a few changed words."""
    rng = random.Random(seed)
    out = rows(seed)
    for k in range(n):
        words = (out[rng.randrange(len(out))][1] or "").split() or ["a", "b", "c"]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(["New", "x", "stone"])
        out.append((1000 - k, " ".join(words)))
    return out


def test_groups_match_all_pairs(spark):
    for seed, n, percent in ((1, 3, 90), (2, 5, 80)):
        data = near_copies(seed)
        got = j.near_duplicates(frame(spark, data), n, percent).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected(data, n, percent)


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(j, "GROUP_SETS", 3)
    data = near_copies(5)
    got = j.near_duplicates(frame(spark, data), 3, 90).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected(data, 3, 90)


def test_sets_that_may_link_share_a_key():
    rng = np.random.default_rng(1)
    for n in range(9, 700, 7):
        a = np.unique(rng.integers(0, 2**63, n, np.uint64))
        drop = int(rng.integers(0, n // 10 + 1))
        b = np.unique(np.concatenate([a[drop // 2:], rng.integers(0, 2**63, drop // 2, np.uint64)]))
        both = len(np.intersect1d(a, b))
        if 100 * both >= 90 * (len(a) + len(b) - both) and len(np.setxor1d(a, b)):
            assert set(j.part_keys(a, 90)) & set(j.part_keys(b, 90))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 200), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(edges, job_store(spark, "test")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 200: 100}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(2, "a b c d e f g", "x"), (1, "a b c d e f g", "y"), (3, None, "z"), (4, "", "z"),
                                  (5, "other words here", "z"), (5, "other words here", "z")], "doc_id long, text string, lang string")
    kept = j.keep_one_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert j.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_stay(spark):
    data = [(1, "a b c d e f g"), (2, "a b c d e f g"), (2, "quite another text of seven words"), (3, "one more text that is like no other"),
            (3, "the last text has an id twice"), (3, "the last text has an id twice")]
    kept = j.keep_one_each(frame(spark, data)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted({*data} - {data[1]})


def test_keys_are_sent_once(spark):
    sets = spark.createDataFrame([(5, [1, 2]), (3, [2, 9]), (3, [2, 9]), (4, [7]), (8, [9, 1]), (6, [])], "node long, keys array<long>")
    met = j.sets_that_meet(sets, 2)
    assert sorted(map(tuple, met.collect())) == [(3, 3), (5, 3), (5, 5), (8, 3), (8, 5)]
    assert met._jdf.queryExecution().sparkPlan().toString().count("Generate explode") == 1
