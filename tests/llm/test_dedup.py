import hashlib
import random
import re
from collections import Counter

import numpy as np

from modelyard.llm import byte_dedup, passage_dedup, suffixes
from tests.llm.texts import frame, rows


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(4)
    for _ in range(200):
        letters = rng.choice([1, 2, 3, 250])
        text = bytes(rng.randrange(letters) + 1 for _ in range(rng.randrange(1, 50))) * rng.randrange(1, 4)
        data = np.frombuffer(text, np.uint8)
        order = suffixes.suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffixes.common_prefixes(data, order)
        for a, b in zip(order, order[1:]):
            same = next((k for k in range(len(text)) if text[a: a + k + 1] != text[b: b + k + 1] or max(a, b) + k >= len(text)), 0)
            assert shared[b] == same


def bytes_expected(docs, length):
    texts = [(t or "").encode() for _, t in docs]
    seen = Counter(t[i: i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(docs, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i: i + length]] > 1:
                gone[i: i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((repr(doc_id), len(t), sum(gone), len(re.findall(b"\1+", gone)), digest(kept)))
    return sorted(out)


def test_repeated_byte_strings(spark):
    for length, width in ((60, 12), (25, 8)):
        data = rows(8) + [(300, "z" * 200), (301, "ab" * 40), (3, rows(8)[3][1]), (3, rows(8)[3][1]), (None, "q" * 30)]
        got = byte_dedup.judge(frame(spark, data), length, width).collect()
        assert sorted((repr(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == bytes_expected(data, length)


def test_a_widespread_passage_is_not_sorted_in_one_shard(spark, monkeypatch):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=300))
    data = [(i, "".join(rng.choices("stuvwxyz ", k=80)) + passage + "".join(rng.choices("stuvwxyz ", k=80))) for i in range(300)]
    data += [(i + 300, text[20:]) for i, text in data[:5]] + data[:2]
    sort = byte_dedup._repeated_in_shard

    def bounded(stretches, length):
        assert sum(len(s[2]) for s in stretches) < 7000
        return sort(stretches, length)

    monkeypatch.setattr(byte_dedup, "_repeated_in_shard", bounded)
    monkeypatch.setattr(byte_dedup, "SHARD_BYTES", 4000)
    monkeypatch.setattr(byte_dedup, "ANCHOR_BYTES", 2000, raising=False)
    got = byte_dedup.judge(frame(spark, data), 60, 12).collect()
    assert sorted((repr(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == bytes_expected(data, 60)


def test_stretches_that_share_only_their_anchor_are_not_sorted(monkeypatch):
    rng = random.Random(5)
    made = [bytes(rng.choices(b"stuvwxyz ", k=44)) + b"once upon a time" + bytes(rng.choices(b"stuvwxyz ", k=44)) for _ in range(50)]
    made.append(b"abcdefgh" * 3 + made[7][24:])
    sorted_bytes, search = [], byte_dedup.repeated_starts
    monkeypatch.setattr(byte_dedup, "repeated_starts", lambda text, length: sorted_bytes.append(len(text)) or search(text, length))
    found = byte_dedup._repeated_in_shard([(i, 1, piece, 44) for i, piece in enumerate(made)], 60).to_pylist()
    same = {"first": 24, "count": 104 - 24 - 60 + 1}
    assert {r["content"]: r["spans"] for r in found if r["spans"]} == {7: [same], 50: [same]}
    assert sum(sorted_bytes) <= 2 * 105


def test_stretches_of_a_widespread_anchor_make_few_rows(spark, monkeypatch):
    rng = random.Random(6)
    passage = bytes(rng.choices(b"abcdefgh ", k=120))
    made = [(i, 1, bytes(rng.choices(b"stuvwxyz ", k=100)) + passage, 100) for i in range(400)]
    compared, search = [], byte_dedup.repeated
    monkeypatch.setattr(byte_dedup, "repeated", lambda rows, *kept: compared.append(rows.count()) or search(rows, *kept))
    stretches = spark.createDataFrame(made, "content long, copies long, bytes binary, at int")
    found = byte_dedup._repeated_windows(stretches, 120).collect()
    times = Counter(piece[i: i + 120] for _, _, piece, _ in made for i in range(101))
    expected = {n: [i for i in range(101) if times[piece[i: i + 120]] > 1] for n, _, piece, _ in made}
    assert {r.content: [i for s in r.spans for i in range(s["first"], s["first"] + s["count"])] for r in found} == expected
    assert sum(compared) < 400 * 101 / 2  # a stretch has 101 windows


def passages_expected(docs, window):
    unique = sorted(set(docs), key=lambda d: (-1 if d[0] is None else d[0]))
    seen, out = set(), {}
    for doc_id, text in unique:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i: i + window])
            gone |= {*range(i, i + window)} if passage in seen else set()
            seen.add(passage)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id, text] = (repr(doc_id), len(words), len(gone), digest(kept.encode()))
    return sorted(out[d] for d in docs)


def test_passages_seen_earlier(spark):
    data = rows(9) + [(3, rows(9)[3][1]), (None, "u v w " * 20), (400, "u v w " * 9)]
    got = passage_dedup.judge(frame(spark, data)).collect()
    assert sorted((repr(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == passages_expected(data, 20)


def test_empty_tables(spark):
    none = frame(spark, rows(1)).limit(0)
    assert byte_dedup.judge(none).count() == 0
    assert passage_dedup.judge(none).count() == 0
