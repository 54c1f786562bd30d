import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recurwise.llm import language_model


def expected(rows, learned, strength):
    tokens = lambda t: [w.lower() for w in (t or "").split()] + [None]
    train = [tokens(t) for i, t in rows if learned(i)]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["<s>", *t], t))
    n, v = sum(words.values()), len(words)
    once, twice = (sum(c == k for c in words.values()) for k in (1, 2))
    d = min(0.95, max(0.1, once / (once + 2 * twice)))
    share = lambda w: (words[w] - d if words[w] else d * v) / n
    out = []
    for i, text in rows:
        t = tokens(text)
        base = sum(math.log10((words[w] + 1) / (n + v + 1)) for w in t)
        context = lambda a: len(train) if a == "<s>" else words[a]
        pair = sum(math.log10((pairs[a, w] + strength * share(w)) / (context(a) + strength)) for a, w in zip(["<s>", *t], t))
        out.append((str(i), len(t), sum(words[w] > 0 for w in t), n, base, pair))
    return sorted(out)


@pytest.mark.parametrize("per_shard", [10**9, 3000])
def test_against_plain_counts(docs_of, per_shard):
    rnd = random.Random(6)
    words = [f"W{int(rnd.paretovariate(0.7))}" for _ in range(4000)]
    rows = [(i, " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 60)))) for i in range(400)]
    rows += [(700, None), (701, ""), (702, "never seen\tbefore"), (702, "never seen\tbefore"), (None, "w1 w1"), (703, "w1 w2 " * 30_000)]
    learned = lambda i: i is not None and i % 7 != 2
    got = language_model.score(docs_of(rows), F.col("doc_id") % 7 != 2, strength=5.0, tokens_per_shard=per_shard).collect()
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got)
    want = expected(rows, learned, 5.0)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert np.allclose([r[4] for r in got], [r[4] for r in want], rtol=1e-9)
    assert all(abs(a[5] - b[5]) <= 2e-4 * a[1] for a, b in zip(got, want))


def test_tokens_are_words_and_ends(monkeypatch):
    rnd = random.Random(1)
    texts = [None, "", " ", "\t\x0b a\x0cB\r\nb ", "é É\x85x", "w" * 500 + " " + "w" * 501 + " " + "w" * 500]
    texts += ["".join(rnd.choice("aAbé \n") for _ in range(rnd.randrange(60))) for _ in range(500)]
    ids = {}
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 700)
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts), pa.array([True] * len(texts))], ["doc_id", "text", "learn"])
    seen = []
    for docs, _, sizes, tokens in language_model._chunks(iter([batch.slice(0, 100), batch.slice(100, 0), batch.slice(100)])):
        for doc, text in zip(docs, np.split(tokens, np.cumsum(sizes)[:-1])):
            words = (texts[doc] or "").encode().lower().split()
            assert len(text) == len(words) + 1 and text[-1] == language_model.END
            assert all(ids.setdefault(w, t) == t for w, t in zip(words, text))
            seen.append(doc)
    assert seen == list(range(len(texts))) and len(set(ids.values())) == len(ids)


def test_sequence_finds_members_only():
    rnd = np.random.default_rng(3)
    for top in (300, 10**6, 2**40, 2**64 - 1):
        values = np.unique(rnd.integers(0, top, 2000, dtype=np.uint64, endpoint=True))
        asked = np.r_[values, rnd.integers(0, 2**64 - 1, 500, dtype=np.uint64), values + np.uint64(1)]
        place = {int(v): i for i, v in enumerate(values)}
        assert language_model.Sequence(values).find(asked).tolist() == [place.get(int(a), -1) for a in asked]


def test_empty_and_unlearned(docs_of):
    assert language_model.score(docs_of([]), F.lit(True)).count() == 0
    row = language_model.score(docs_of([(1, "a b")]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


@pytest.mark.parametrize("learn", [True, False])
def test_frequent_pairs_stay_out_of_shards(docs_of, learn):
    rnd = random.Random(2)
    rows = [(i, " ".join(["the"] * 400 + [f"w{rnd.randint(0, 10**6)}" for _ in range(600)])) for i in range(100)] + [(100, "the the the")]
    texts = docs_of(rows).select("doc_id", "text", F.lit(learn).alias("learn"))
    tokens = Counter()
    for r in language_model._deal(texts, language_model._totals(texts), 20, 5.0).collect():
        tokens[r.shard] += len(language_model._unpack(r.word))
    assert 50_000 < sum(tokens.values()) < 62_000 and max(tokens.values()) < 4000
