import random

import numpy as np
import xxhash

from recurwise.llm import simhash
from recurwise.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def roots(nodes, links):
    up = {n: n for n in nodes}

    def find(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        up[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_loops(spark):
    rnd = random.Random(5)
    links = [(i, i + 1) for i in range(200, 400)] + [(rnd.randrange(150), rnd.randrange(150)) for _ in range(80)] + [(7, 7)]
    got = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert dict(got.collect()) == roots(nodes, links)
    assert got.count() == len(nodes)


def test_parts_follow_the_number_of_codes():
    even = np.full((64, 64), 0.25) + np.eye(64) * 0.25  # independent bits, each set in half of the codes
    parts = [len(simhash.choose_parts(n, even * n, 3)[0]) for n in (0, 10**3, 10**6, 10**10)]
    assert parts[0] == 4 and parts[-1] == 2 and parts == sorted(parts, reverse=True)
    for bits in (0, 1, 5):
        groups, thresholds = simhash.choose_parts(1000, even * 1000, bits)
        assert sorted(b for g in groups for b in g) == list(range(64)) and sum(thresholds) == bits - len(groups) + 1


def test_all_close_codes_are_found(spark, monkeypatch):
    rnd = random.Random(9)
    codes = [rnd.getrandbits(64) for _ in range(150)]
    for c in list(codes):
        codes += [c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 4))) for _ in range(3)]
    codes = np.unique(np.array(codes, np.uint64))
    df = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes.view(np.int64))], "node long, fingerprint long")
    close = np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes[None]) <= 3, 1))
    for parts in (2, 3, 4):

        def choose(n, both, max_bits, parts=parts):
            groups = simhash.group_bits(n, both, parts)
            return groups, simhash.allocate_thresholds(n, both, groups, max_bits)[1]

        monkeypatch.setattr(simhash, "choose_parts", choose)
        got = {tuple(sorted(r)) for r in simhash.near_pairs(df, 3).collect()}
        assert got == {tuple(map(int, p)) for p in close}, parts


def test_documents_against_all_pairs(docs_of):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdé") for _ in range(4))
    rows = []
    for g in range(25):
        words = [word() for _ in range(300)]
        for _ in range(4):
            rows.append((len(rows) * 3 + 1, " ".join(words)))
            words[rnd.randrange(300)] = word()
    rows += [(500, None), (501, ""), (502, " \n"), (503, "One"), (504, "one"), (505, "two words"), (505, "two words"), (None, "one"), (None, "alone here"), (506, "x y " * 100_000)]
    got = simhash.near_duplicates(docs_of(rows)).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in got if r.doc_id}
    assert len(got) == len(rows) and all(prints[i] == plain_fingerprint(t) for i, t in rows if i)
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == roots(prints, links)
    assert sorted((r.component_id for r in got if r.doc_id is None), key=str) == [503, None]


def test_empty_table(docs_of):
    assert simhash.near_duplicates(docs_of([])).count() == 0
