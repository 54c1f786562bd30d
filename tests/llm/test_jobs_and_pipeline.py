"""The jobs' own columns against plain Python, and every pipeline stage on odd rows."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from recurwise.llm import jobs

SHARED = "This line stands in many of the made-up documents of this test."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with every kind of odd row, beside labels that find none of them toxic but the rude ones."""
    where = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, f"{SHARED}\nStory {i} tells of {i * 7} geese, {i * 3} ducks and {i + 50} foxes by lake {i * 11}.", "ab"[i % 2]) for i in range(60)]
    rows += [(100 + i, f"You are a vile worthless fool number {i}.\nGo away {i * 13}, {i * 17}.", "a") for i in range(30)]
    rows += [(200, None, None), (201, "", "a"), (202, "word " * 30_000, "b"), (None, "No id but a text of its own.", "a")]
    rows += [(203, "A text that comes twice in full.", "a")] * 2 + [(204, "One text of this id.", "b"), (204, "Quite another one, longer and about something else.", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'en' as lang", "length(text) as n_chars")
    docs.write.parquet(f"{where}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 130)) for i in [*range(60), *range(100, 130)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


def texts(spark, folder):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def test_toxicity_columns(spark, folder):
    got = jobs.toxicity_scores(spark, folder).collect()
    assert len(got) == len(texts(spark, folder))
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_kept_text_and_taken_words(spark, folder):
    lines = {r.doc_id: r for r in jobs.repeated_lines(spark, folder).collect()}
    assert sum(lines[i].n_dropped for i in range(60)) == 59 and lines[59].n_dropped == 0
    story = dict(texts(spark, folder))[3].split("\n")[1]
    assert (lines[3].n_lines, lines[3].kept_sha256) == (2, hashlib.sha256(story.encode()).hexdigest())
    for r in jobs.source_mix(spark, folder).collect():
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)


def test_stages_on_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted((r.doc_id for r in df.collect()), key=str)
    clashing = docs.selectExpr("*", "1 as score", "'x' as keep", "2 as component_id", "3 as fingerprint", "4 as size", "5 as copies")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, clashing, folder)
        if name != "piece_encoding":
            assert found.columns == clashing.columns, name
        found.count()
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    stages = dict(corpus_pipeline.STAGES)
    kept = ids(stages["near_duplicates"](spark, docs, folder))
    assert kept.count(203) == 1 and kept.count(204) == 2 and kept.count(None) == 1
    assert set(range(60)) <= set(ids(stages["toxicity"](spark, docs, folder)))


def test_whole_run(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "token_ids"] and found.count() > 30
