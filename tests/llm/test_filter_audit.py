import re
from collections import Counter
from itertools import permutations

import pytest

from modelyard.llm import filter_audit
from tests.llm.texts import frame, rows


def made_up() -> list[tuple]:
    """(doc_id, text, source): texts that fail none, some or all filters, with copies in several sources."""
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [plain, plain, plain + " #", "A B C " + plain, "x " * 80, "AB# " * 60, plain, None, "", plain.upper(), "AB# " * 60]
    data = [(500 - i, text, ("a", "b", None, "")[i % 4]) for i, text in enumerate(texts * 2)]
    return data + [(i, text, "c") for i, text in rows(7)]


def failures(data) -> list[tuple]:
    first: dict[str, int] = {}
    for i, text, _ in data:
        first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text, source in data:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < i}
        out.append((source or "", i, {letter for letter, value in failed.items() if value}))
    return out


def test_every_order_equals_filtering_row_by_row(spark):
    data = made_up()
    labels = [(i, i % 2, int(i % 3 == 0)) for i, _, _ in data if i % 5] + [(500, 1, 0), (500, None, 1), (None, 1, 1), (9999, 1, 1)]
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, value in labels if value == 1}
    cells = filter_audit.mask_cells(frame(spark, data, "doc_id long, text string, source string"),
                                    spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(cells).collect()}
    wanted = {}
    for part in {p for p, _, _ in failures(data)}:
        mine = [(i, f) for p, i, f in failures(data) if p == part]
        total: Counter = Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                kept = [(i, f) for i, f in left if letter not in f]
                removed = {i for i, f in left if letter in f}
                total[letter] += len(removed)
                wanted[part, "".join(order), step] = [
                    len(kept), len(removed), sum(letter in f for _, f in mine) - len(removed),
                    sum(f == {letter} for _, f in mine), len(removed & good), len(removed & toxic), letter]
                left = kept
        for key, values in wanted.items():
            if key[0] == part:
                wanted[key] = (*values[:-1], total[values[-1]])
    assert found == wanted


def test_no_documents_and_other_letters(spark):
    none = frame(spark, [], "doc_id long, text string, source string")
    cells = filter_audit.mask_cells(none, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit(cells).count() == 0
    cells = spark.createDataFrame([("p", 3, 10, 4, 0), ("p", 1, 5, 0, 1)], "part string, mask int, n_docs long, n_good long, n_toxic long")
    found = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant) for r in filter_audit.audit(cells, "xy").collect()}
    assert found == {("xy", 1): (0, 15, 0), ("xy", 2): (0, 0, 10), ("yx", 1): (5, 10, 0), ("yx", 2): (0, 5, 10)}
    with pytest.raises(ValueError):
        filter_audit.audit(cells, "ABCDEFG")
