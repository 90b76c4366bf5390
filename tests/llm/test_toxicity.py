"""Learning from labelled texts on tables. All texts and insults are made up for the tests."""

import random

import pytest

from lumbung.llm import toxicity

WORDS = ["ka", "lo", "mire", "tosu", "ando", "wek", "pila", "soru", "hem", "dita", "ven", "bral"]
INSULTS = ["zogwurm", "plexitrot", "quamferkel"]


def text(seed, words, toxic):
    chosen = random.Random(seed)
    found = [chosen.choice(WORDS) + chosen.choice(WORDS) for _ in range(words)]
    if toxic:
        found[chosen.randrange(words)] = chosen.choice(INSULTS)
    return " ".join(found)


@pytest.mark.parametrize("words", [40, 6000])
def test_held_out_texts_of_any_length_are_told_apart(spark, words):
    rows = [(key, text(key, words, key % 2), "x") for key in range(300)]
    documents = spark.createDataFrame([*rows, (None, None, ""), (None, "", ""), rows[0], rows[0]], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(key, key % 2) for key in range(300)] + [(None, 1), (5, None), (6, 7)], "doc_id long, toxic int")
    found = toxicity.score_documents(documents.repartition(4), toxicity.fit(documents, labels)).collect()
    assert len(found) == len(rows) + 4 and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == 0 for r in found if r.doc_id is None)
    held = [(r.predicted, r.doc_id % 2) for r in found if r.doc_id is not None and r.held_out]
    assert len(held) > 30 and sum(a == b for a, b in held) >= 0.95 * len(held)


def test_empty_tables_and_one_label(spark):
    documents = spark.createDataFrame([(1, "ka lo"), (2, "zogwurm")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert {r.predicted for r in toxicity.score_documents(documents, toxicity.fit(documents, known)).collect()} == {0}
    model = toxicity.fit(documents.limit(0), labels)
    assert toxicity.score_documents(documents.limit(0), model).count() == 0 and toxicity.without_toxic(documents, model).count() == 2
