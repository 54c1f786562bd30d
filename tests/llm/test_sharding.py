import random
import zlib
from collections import Counter, defaultdict

import pytest

from recurwise.llm import sharding


def check(docs_of, rows, shards):
    got = sharding.balanced_shards(docs_of(rows), shards=shards).collect()
    assert len(got) == len(rows)
    counts = Counter(r.shard for r in got)
    sizes = [counts[s] for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and set(counts) <= set(range(shards))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = dict(rows)
    for r in got:
        t = text[r.doc_id]
        assert (r.size, r.text_crc32) == (16 + len((t or "").encode()), None if t is None else zlib.crc32(t.encode()))
    groups = defaultdict(set)
    for r in got:
        groups[text[r.doc_id]].add(r.shard)
    return Counter(text.values()), groups


def test_groups_stay_together(docs_of):
    rows = [(i, f"alone {i}é") for i in range(1500)] + [(2000 + i, f"group {i % 60}") for i in range(300)]
    rows += [(3000 + i, "one very common text") for i in range(900)] + [(5000, None), (5001, None), (5002, "")]
    members, groups = check(docs_of, rows, 7)
    capacity = len(rows) // 7
    assert len(groups["one very common text"]) <= 900 // capacity + 2
    cut = [t for t, s in groups.items() if len(s) > 1 and members[t] < capacity]
    assert len(cut) <= 6


def test_without_free_documents(docs_of):
    rows = [(i, f"pair {i // 2}") for i in range(400)]
    _, groups = check(docs_of, rows, 4)
    assert sum(len(s) > 1 for s in groups.values()) <= 40


@pytest.mark.parametrize("alone", [1, 3])
def test_few_free_documents(docs_of, alone):
    rows = [(i, f"pair {i // 2}") for i in range(1600)] + [(5000 + i, f"alone {i}") for i in range(alone)]
    _, groups = check(docs_of, rows, 8)
    assert sum(len(s) > 1 for s in groups.values()) <= 8


def test_common_text_beside_many_groups(docs_of):
    rows = [(i, "one very common text") for i in range(900)] + [(1000 + i, f"group {i // 3}") for i in range(1500)]
    rows += [(5000 + i, f"alone {i}") for i in range(240)]
    _, groups = check(docs_of, rows, 8)
    assert len(groups.pop("one very common text")) == 3
    assert not [t for t, s in groups.items() if len(s) > 1]


def test_groups_that_do_not_fit_hold_up_no_others(spark, monkeypatch):
    monkeypatch.setattr(sharding, "AT_ONCE", 2)
    # Five pairs are cut between full shards.  One large group lacks a single member, and there is room for it.
    cut = [(f"pair {i}", s, 1) for i in range(5) for s in (0, 1)] + [("large", 1, 1), ("large", 2, 50)]
    state = sharding._unite(spark.createDataFrame(cut, sharding.STATE), [5, 6, 51])
    assert [tuple(r) for r in state.where("link = 'large'").collect()] == [("large", 2, 51)]
    assert sorted(r["sum(n)"] for r in state.groupBy("shard").sum("n").collect())[-1] == 51


def test_quotas_keep_capacity():
    rnd = random.Random(4)
    for _ in range(200):
        n = rnd.randint(1, 7)
        room = [rnd.choice([0, 0, 1, 5]) for _ in range(n)]
        flows = {(a, b): rnd.randint(1, 9) for a in range(n) for b in range(n) if a != b and rnd.random() < 0.4}
        quota = sharding._quotas(flows, room)
        assert all(0 < q <= flows[k] for k, q in quota.items())
        for s in range(n):
            assert sum(q for (_, b), q in quota.items() if b == s) - sum(q for (a, _), q in quota.items() if a == s) <= room[s]
    assert sharding._quotas({(0, 1): 2, (1, 2): 2, (2, 0): 1}, [0, 0, 0]) == {(0, 1): 1, (1, 2): 1, (2, 0): 1}
    assert sharding._quotas({(0, 1): 2, (1, 2): 2}, [0, 0, 1]) == {(0, 1): 1, (1, 2): 1}


@pytest.mark.parametrize("rows", [[], [(1, "a")], [(1, "same")] * 5])
def test_small_tables(docs_of, rows):
    check(docs_of, rows, 3)
