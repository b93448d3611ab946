"""Small made-up documents shared by the tests of text operators."""

import random

WORDS = ["the", "of", "river", "stone", "light", "walks", "ñandú", "über", "a", "is", "Über", "x1", "don't", "end."]


def rows(seed: int = 1, n: int = 40) -> list[tuple]:
    """(doc_id, text) with copies, near copies, repeated passages, odd white space, null and empty texts."""
    rng = random.Random(seed)
    passage = [rng.choice(WORDS) for _ in range(60)]
    out: list[tuple] = []
    for i in range(n):
        words = [rng.choice(WORDS) + (str(rng.randrange(40)) if rng.random() < 0.5 else "") for _ in range(rng.randrange(1, 90))]
        if i % 4 == 0:
            words[len(words) // 2: len(words) // 2] = passage[rng.randrange(20):]
        out.append((i, "".join(w + rng.choice([" ", " ", "\n", "\t", "  ", "\r\n", " "]) for w in words)))
    out += [(n, out[0][1]), (n + 1, out[1][1]), (n + 2, out[0][1] + "tail"), (n + 3, None), (n + 4, ""), (n + 5, " \n ")]
    out += [(n + 6, out[4][1] * 3), (n + 7, "one"), (n + 8, "a a a a a a a a a a a a a a a a a a a a a a a a a")]
    return out


def frame(spark, data, schema="doc_id long, text string"):
    return spark.createDataFrame(data, schema).repartition(3)
