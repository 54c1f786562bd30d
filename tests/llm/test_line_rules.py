import random
import re
from collections import Counter

import pytest

from recurwise.llm import line_rules, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "The old mill by the river still grinds corn on every second day of spring. "  # made up


def figures(text):
    """The figures of one text by plain loops."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_figures_against_plain_loops(docs_of):
    rnd = random.Random(5)
    texts = [None, "", " ", "\n\n", "a", "a b c", "a b c a b c", "a a a", "a a a a", "x\x0by\x85z é 😀 😀 #|", "one\r\none\r\none \n", "a b c\n" * 30_000]
    texts += ["".join(rnd.choice(["a", "b", "é ", " ", "\n", "\t", "# ", "c d e "]) for _ in range(rnd.randrange(200))) for _ in range(300)]
    got = line_rules.measure(docs_of(list(enumerate(texts)) + [(None, "a b"), (1, "")])).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        if r.doc_id not in (None, 1):
            n, *rest = figures(texts[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest), texts[r.doc_id][:80]
            assert r.base_failed == (n < 50 or 100 * rest[-1] > 50 * n)
            assert not (r.base_failed and r.kept)


@pytest.mark.parametrize(
    "line, fails",
    [
        (SENTENCE, False),
        ("", False),
        ("Où est la gare ?", False),
        ("これは文です。", False),
        ("Prices rose by 3 - 4 % in May.", False),
        ("Home | News | Sport | Weather | About us.", True),
        ("BUY!! NOW!! TODAY!! FREE!!", True),
        ("a headline without an end", True),
        ("© 2020 Somebody. All rights reserved.", True),
        (SENTENCE * 4 + "They baked cookies.", False),
    ],
)
def test_lines(spark, line, fails):
    assert spark.createDataFrame([(line,)], "x string").select(line_rules.failing_line(line_rules.F.col("x"))).first()[0] is fails


def test_documents_go_when_too_much_is_lost(docs_of):
    story = "\n".join(f"{i} {SENTENCE}{i * 7} geese {i * 3} ducks {i + 50}." for i in range(9)).replace("mill by the river", "mill")
    menu = "\nHome | News | Sport | About us"
    docs = docs_of([(1, story), (2, story + menu * 3), (3, "\n".join(f"{i} | a{i} | b{i} | c{i}" for i in range(40))), (4, None)])
    texts = {r.doc_id: r.text for r in docs.withColumn("text", line_rules.clean_text(docs.text)).collect()}
    assert texts == {1: story, 2: story, 3: "", 4: None}
    strict = line_rules.measure(docs, line_rules.Limits(repeat_percent=100))
    assert {r.doc_id: r.kept for r in strict.collect()} == {1: True, 2: True, 3: False, 4: False}


def test_agrees_with_quality_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = jobs.line_quality(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("not base_failed").collect()
    assert sum(r.kept == (r.quality == 1) for r in judged) >= 0.97 * len(judged)


def test_no_shuffle_and_no_python(docs_of):
    plan = line_rules.measure(docs_of([(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert line_rules.measure(docs_of([])).isEmpty()
