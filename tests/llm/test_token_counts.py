import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from recurwise.llm import token_counts as tc


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def full_count(ranks, text):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("full", pat_str=tc.PATTERN, mergeable_ranks=table, special_tokens={})
    return lambda t: len(encoding.encode_ordinary(t))


def test_random_edits_agree_with_encoding_again(ranks):
    count, counts, rnd = full_count(ranks, ""), tc.counter(ranks), random.Random(8)
    bits = ["word", " ", "  ", "\n", "\n\n \n", "'re", "'", "12", " 345", "...", "é漢", "😀", " the", "\t", "'s"]
    make = lambda n: "".join(rnd.choice(bits) for _ in range(n))
    for _ in range(60):
        text = make(rnd.choice([0, 3, 80, 900]))
        tree = tc.CountTree(counts.leaves(counts.pattern.findall(text)))
        for _ in range(12):
            a = rnd.randint(0, len(text))
            b = min(len(text), a + rnd.choice([0, 1, 4, 200]))
            tree, text, _ = tc.apply_edit(counts, tree, text, a, b, make(rnd.choice([0, 1, 5, 150])))
            assert tree.tokens == count(text)


def test_only_touched_regions_are_encoded(ranks):
    counts = tc.counter(ranks)
    text = "some plain words in a long text, " * 5000
    tree = tc.CountTree(counts.leaves(counts.pattern.findall(text)))
    _, _, again = tc.apply_edit(counts, tree, text, 80_000, 80_004, "other")
    assert again < 2000


def test_masked_documents(spark, docs_of, ranks):
    count = full_count(ranks, "")
    # Made-up addresses for the test.
    rows = [(1, "write to jo@example.org or al.b@example.com now"), (2, None), (3, ""), (4, "no address"), (4, "no address"), (None, "x@example.net"), (5, "word " * 50_000 + "z@example.org")]
    docs = tc.masking_edits(docs_of(rows), r"[\w.]+@[\w.]+", "[mail]")
    got = {(r.doc_id, r.n_tokens, r.n_tokens_edited) for r in tc.recount(docs, ranks).collect()}
    masked = {1: "write to [mail] or [mail] now", 4: "no address", None: "[mail]", 5: "word " * 50_000 + "[mail]"}
    assert got == {(i, count(t or ""), count(masked.get(i, ""))) for i, t in rows}
    assert tc.recount(docs.limit(0), ranks).count() == 0


def test_later_edits_start_from_stored_leaves(spark, docs_of, ranks):
    count = full_count(ranks, "")
    # Made-up addresses and numbers for the test.
    texts = {1: "write to jo@example.org " + "or call 555 0100 " * 2000, 2: None, 3: "", 4: "call 555", 5: "no digits"}
    docs = docs_of(list(texts.items())).withColumn("edits", F.lit("replaced"))
    first = tc.recount(tc.masking_edits(docs, r"[\w.]+@[\w.]+", "[mail]"), ranks, with_text=True).checkpoint()
    later = first.withColumn("leaves", F.when(F.col("doc_id") != 4, F.col("leaves")))  # one row lost its leaves
    again = tc.recount(tc.masking_edits(later, r"call 555(?! 0)|^write", "[x]"), ranks, leaves_col="leaves", with_text=True)
    got = {r.doc_id: r for r in again.collect()}
    edited = {i: (t or "").replace("jo@example.org", "[mail]").replace("write", "[x]") for i, t in texts.items()} | {4: "[x]"}
    assert {i: (r.text, r.n_tokens_edited) for i, r in got.items()} == {i: (t, count(t)) for i, t in edited.items()}
    assert {i: r.chars_encoded for i, r in got.items()} == {1: 0, 2: 0, 3: 0, 4: len("call 555"), 5: 0}
    assert 0 < got[1].chars_encoded_again < 2000 and got[5].chars_encoded_again == 0
    assert sum(leaf.tokens for leaf in got[1].leaves) == count(edited[1])
    stale = later.withColumn("text", F.concat(F.col("text"), F.lit(" and more"))).withColumn("edits", F.lit(None).cast(tc.EDITS))
    for r in tc.recount(stale, ranks, leaves_col="leaves", with_text=True).collect():
        assert r.n_tokens == count(r.text)
