import re

import pytest

from modelyard.llm import decontamination as d
from tests.llm.texts import frame, rows


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item, t in items:
            b = words(t)
            size = min(window, len(b))
            grams = {tuple(b[i: i + size]) for i in range(len(b) - size + 1)} if size else set()
            for i in range(len(w) - size + 1):
                if size and tuple(w[i: i + size]) in grams:
                    hit |= {*range(i, i + size)}
                    found.add(str(item))
        out.append((repr(doc_id), len(w), len(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_finds_every_phrase_of_ten_words(spark, part_bytes):
    docs = rows(5)
    passage = " ".join(words(docs[0][1])[3:40])
    items = [(1, passage), (10, "The River"), (2, "nothing of this occurs here " * 3), (3, None), (4, "?!"),
             (5, " ".join(words(docs[6][1])[:12]).upper()), (5, "a a a"), (1, passage)]
    docs += [(200, "say the RIVER-the river"), (200, "the"), (None, passage)]
    found = d.find_phrases(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"),
                           part_bytes=part_bytes).collect()
    assert sorted((repr(r.doc_id), r.word_count, r.hit_words, r.hit_items) for r in found) == brute(docs, items)
    assert all(sum(s.end - s.start for s in r.hit_spans) == r.hit_words for r in found)


def test_near_matches_allow_words_between(spark):
    docs = spark.createDataFrame([(1, "one two and three four"), (2, "one x y z q two w three v four")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    near = {r.doc_id: r.hit_items for r in d.find_phrases(docs, items, slop=1).collect()}
    assert near == {1: ["7"], 2: []}
    assert all(not r.hit_items for r in d.find_phrases(docs, items).collect())


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "kept", 5)], "doc_id long, text string, lang string, hit_words int")
    none = spark.createDataFrame([], "item_id long, text string")
    row = d.find_phrases(docs, none).first()
    assert (row.lang, row.hit_words, row.word_count, row.hit_items) == ("kept", 0, 2, [])
    assert d.find_phrases(docs.limit(0), none).count() == 0
    assert d.remove_contaminated(docs, none).columns == docs.columns


def test_clean_documents_keep_columns_named_like_those_of_a_search(spark):
    docs = spark.createDataFrame(
        [(1, "a b c", 777, "x"), (2, "one two three", 5, "y"), (3, None, None, None), (1, "a b c", 777, "x")],
        "doc_id long, text string, Word_Count int, hit_items string")
    items = spark.createDataFrame([(7, "two three")], "item_id long, text string")
    kept = d.remove_contaminated(docs, items)
    assert kept.schema == docs.schema
    assert sorted(map(repr, kept.collect())) == sorted(repr(r) for r in docs.collect() if r.doc_id != 2)
