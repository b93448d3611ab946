import base64

import numpy as np
import pytest
import tiktoken

from modelyard.llm import piece_bpe
from tests.llm.texts import frame, rows

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", "aaaaaaaaa", " " * 50 + "x", "hello <|endoftext|> world", "\n\n\t x　y ñ é 日本語 'll 123", "ab" * 3000,
         "I'm don't 's ''s \n'll x'dabc 're've 'l", "  a  \n b\t\tc \n", "\x00\x01\x1c é퟿ 😀", "ↂ ՘꟎"]


@pytest.fixture(scope="module")
def ranks():
    return piece_bpe.load_ranks()


def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=piece_bpe.read_ranks(ranks), special_tokens={})


def both(ranks, texts):
    codec, wanted = piece_bpe.Codec(ranks), library(ranks)
    parts = [t.encode() for t in texts]
    ids, first = codec.encode(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    return [(ids[a:b].tolist(), wanted.encode_ordinary(t)) for t, a, b in zip(texts, first, first[1:])]


def test_ids_match_the_tiktoken_library(ranks):
    for got, wanted in both(ranks, TEXTS):
        assert got == wanted


def test_words_of_the_vocabulary_are_one_token_even_if_merges_miss_them():
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"abc", b"abcd"]  # "ab" + "cd" can't be merged
    content = b"\n".join(b"%s %d" % (base64.b64encode(t), i + (i > 256)) for i, t in enumerate(tokens))
    for got, wanted in both(content, ["abcd", "abc", "xabcd abcd", "bcbc"]):
        assert got == wanted
    with pytest.raises(ValueError):
        piece_bpe.serialise({b"a": 0})


def test_columns_are_encoded_and_decoded(spark, ranks):
    data = [(i, t, i) for i, t in rows(4)] + [(1, "same row", 1)] * 2
    docs = frame(spark, data, "doc_id long, text string, token_ids long")
    tokens = piece_bpe.encode(docs, ranks)
    wanted = library(ranks)
    found = piece_bpe.decode(tokens, ranks).collect()
    assert len(found) == len(data)
    for row in found:
        assert row.token_ids == wanted.encode_ordinary(row.text or "")
        assert bytes(row.content).decode() == (row.text or "")
    assert piece_bpe.encode(docs.limit(0), ranks).count() == 0
    nothing = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert [bytes(r.content) for r in piece_bpe.decode(nothing, ranks).collect()] == [b"", b""]


def test_digests_are_those_of_ids_and_text(spark, ranks):
    from hashlib import sha256

    data = rows(5)
    wanted = library(ranks)
    texts = dict(data)
    for row in piece_bpe.fingerprint(frame(spark, data), ranks).collect():
        ids = wanted.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256((texts[row.doc_id] or "").encode()).hexdigest()
