import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from modelyard.llm import bpe
from tests.llm.texts import frame, rows

TEXTS = ["", "aaaaaaaaa", " " * 50 + "x", "hello <|endoftext|> world", "\n\n\t x　y ñ é 日本語 'll 123", "a" * 1001,
         "I'm don't 's ''s \n'll x'dabc 're've 'l", "  a  \n b\t\tc \n", "x  <|endoftext|><|endoftext|> 12a", "\x00\x01é퟿"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_texts_match_the_tokenizers_library(library):
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.load_tokenizer()))
    offsets = np.cumsum([0, *(len(t.encode()) for t in TEXTS)])
    ids, first = encoder(np.frombuffer("".join(TEXTS).encode(), np.uint8), offsets)
    for i, text in enumerate(TEXTS):
        wanted = library.encode(text, add_special_tokens=False).ids
        got = ids[first[i]: first[i + 1]].tolist()
        assert got == wanted
        assert encoder.vocabulary.decode(got) == library.decode(wanted, skip_special_tokens=False)


def test_columns_are_encoded_and_decoded(spark, library):
    data = [(i, t, i) for i, t in rows(2)] + [(1, "same row", 1)] * 2
    docs = frame(spark, data, "doc_id long, text string, token_ids long")
    tokens = bpe.encode(docs, bpe.load_tokenizer())
    back = bpe.decode(tokens.withColumnRenamed("text", "before"), bpe.load_tokenizer())
    for row in back.collect():
        assert row.text == (row.before or "")
        assert row.token_ids == library.encode(row.before or "", add_special_tokens=False).ids
    assert back.count() == len(data)
    assert bpe.encode(docs.limit(0), bpe.load_tokenizer()).count() == 0
