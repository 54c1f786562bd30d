import random
from collections import defaultdict

import pytest

from recurwise.llm import mixing


def plain_targets(sizes, weights, most):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(2)
    sources = ["a", "B", "é", "z", None, "tiny", "none"]
    out = [(i, "w " * rnd.choice([1, 5, 40, 300]), rnd.choice(sources[:5])) for i in range(3000)]
    return out + [(4000, "a few words only", "tiny"), (4001, None, "none"), (4002, "", "a"), (4003, "x y\tz", "a"), (None, "no id", "a"), (5, "w", "a")]


def test_targets_and_words_taken(docs_of, rows):
    got = mixing.plan_mix(docs_of(rows)).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    expected = plain_targets(sizes, (5, 2, 1), 3)
    for s in sizes:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= 300 + 0.01 * target[s]
    assert taken["tiny"] == 12 and taken["none"] == 0
    assert {r.doc_id: r.size for r in got}[4003] == 2


def test_reruns_agree_and_rows_are_repeated(docs_of, rows):
    docs = docs_of(rows)
    plan = {r.doc_id: r.copies for r in mixing.plan_mix(docs.repartition(3)).collect() if r.doc_id not in (5, None)}
    assert plan == {r.doc_id: r.copies for r in mixing.plan_mix(docs.repartition(8)).collect() if r.doc_id not in (5, None)}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(counts.get(i, 0) == n for i, n in plan.items())


def test_empty_table(docs_of):
    assert mixing.mix(docs_of([])).count() == 0
    assert mixing.plan_mix(docs_of([(1, None)])).first().copies == 0
