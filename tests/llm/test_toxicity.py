"""Sentence evidence learned from document labels; the insults and prose are made up for the test."""

import random

import pytest

from recurwise.llm import toxicity

CALM = "the river runs past old mills and quiet gardens where people walk on warm evenings with friends".split()


def corpus(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lines = [" ".join(rnd.choices(CALM, k=8)) for _ in range(rnd.randint(1, 12))]
        toxic = i % 5 == 0
        if toxic:
            at = rnd.randrange(len(lines))
            lines[at] = lines[at] + f" you {rnd.choice(['blockhead', 'nitwit', 'blockheaded'])} fool"
        rows.append((i, ". ".join(lines) + ".", int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = corpus(1200, 1)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5000, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    return toxicity.fit(docs, labels)


def test_held_out_accuracy_and_place(spark, model):
    rows = corpus(200, 2)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    wrong = [i for i, _, toxic in rows if (got[i] >= 0.3) != bool(toxic)]
    assert len(wrong) <= 4
    found = toxicity.offending_sentences(docs, model).collect()
    text = {r[0]: r[1] for r in rows}
    assert len({r.doc_id for r in found}) >= 36
    assert all("fool" in text[r.doc_id][r.start : r.end] for r in found)


def test_odd_rows(spark, docs_of, model):
    docs = docs_of([(1, None), (2, ""), (3, "..!\n\n"), (4, "you nitwit fool " * 30_000), (None, "calm river"), (5, "mills"), (5, "mills")])
    got = toxicity.score(docs, model).collect()
    assert len(got) == 7 and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[4] > 0.9 and by_id[1] == by_id[2] == by_id[3] < 0.3
    clean = toxicity.keep_clean(docs, model)
    assert clean.columns == docs.columns and clean.count() == 6
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_no_labels_finds_everything_clean(docs_of, spark):
    docs = docs_of([(1, "anything")])
    nothing = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, nothing).first().score < 0.01
