import random

from modelyard.llm import toxicity as t

MODEL = t.Model({"fool": 5.0}, {"scoun": 4.0})


def test_clauses_change_the_weight_of_an_insult():
    plain = MODEL.total("what a fool")
    assert plain == 5.0 and MODEL.total("scoundrels here") == 4.0 and MODEL.total("foolish") == 0
    assert MODEL.total("you fool") > plain > MODEL.total("not a fool") > 0
    assert MODEL.total("she wrote, what a fool") < plain
    assert MODEL.total("I will kill you") == t.THREAT_WEIGHT and MODEL.total("kill the process") == 0
    assert MODEL.total(None) == MODEL.total("") == 0


def test_insults_are_learned_and_found_in_new_texts(spark):
    # Made-up texts; the toxic ones hold one of two invented insults.
    rng = random.Random(2)
    words = ["".join(rng.choice("abdeklmnoprst") for _ in range(6)) for _ in range(300)]

    def text(toxic):
        own = [rng.choice(words) for _ in range(40)]
        if toxic:
            own[rng.randrange(40)] = rng.choice(["zwuggle", "vixnorp"])
        return " ".join(own)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int")
    model = t.fit(docs.where("doc_id % 4 <> 2"))
    scored = t.score(docs.where("doc_id % 4 = 2"), model).collect()
    assert all((r.score >= t.THRESHOLD) == bool(r.toxic) for r in scored)
    kept = t.remove_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 322
    assert t.score(docs, t.fit(docs.limit(0))).count() == 402
    own = docs.selectExpr("*", "doc_id AS score", "doc_id AS toxicity")
    assert all(r.score == r.toxicity == r.doc_id for r in t.remove_toxic(own, model).collect())
