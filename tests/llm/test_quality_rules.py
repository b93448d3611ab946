import re
from collections import Counter

from modelyard.llm import quality_rules as q
from tests.llm.texts import frame, rows


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i: i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i: i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measurements_match_a_plain_count(spark):
    data = rows(3) + [(100, "a|b ## $\n#\n#\n# <x> %&*"), (100, "a|b ## $\n#\n#\n# <x> %&*"), (None, "w " * 50)]
    out = q.ledger(frame(spark, data)).collect()
    got = sorted((repr(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out)
    assert got == sorted((repr(i), *expected(t)) for i, t in data)


def test_policies_and_ablation_are_bit_operations(spark):
    records = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 4)], "doc_id long, failures long")
    assert [r.kept for r in q.apply_policy(records, 1).orderBy("doc_id").collect()] == [True, False, False, True]
    got = {r.rule: (r.n_fail, r.n_only) for r in q.ablation(records, 1).collect()}
    assert got == {"few_words": (2, 1), "repeated_passages": (1, 0)}
    assert [r.n_fail for r in q.ablation(records.limit(0), 1).collect()] == [0, 0]


def test_clashing_columns_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "k")], "doc_id long, text string, n_words int, failures string")
    row = q.ledger(docs).first()
    assert row.n_words == 2 and row.failures & 1
