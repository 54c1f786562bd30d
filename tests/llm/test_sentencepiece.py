import os
import random

import pytest
import sentencepiece as library

from recurwise.llm import sentencepiece as pieces


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def texts():
    rnd = random.Random(4)
    letters = "  \n\tabetinoshrdéß漢😀1-=.A​"
    out = ["".join(rnd.choices(letters, k=rnd.randint(0, 60))) for _ in range(2000)]
    return out + [" " * k + "x" for k in range(30)] + ["", "antidisestablishmentarianism " * 3000, "a" * 5000, "漢" * 300, "<0x0A></s>"]


def test_same_ids_as_the_library(spark, docs_of, path):
    rows = list(enumerate(texts())) + [(None, "no id"), (9999, None)]
    model = pieces.load(path)
    known = library.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode(docs_of(rows), model, verify="same")
    got = {r.doc_id: r for r in encoded.collect()}
    assert all(got[i].token_ids == known.encode(t) and got[i].same for i, t in rows if t is not None)
    assert got[9999].token_ids is None
    back = {r.doc_id: r.text for r in pieces.decode(encoded, model).collect()}
    assert back == dict(rows)


def test_unigram_path_is_the_lightest():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.9, "ba": -4.0, "aba": -7.0}
    model = pieces.PieceTransducer([("<unk>", 0.0, pieces.UNKNOWN), *[(p, s, pieces.NORMAL) for p, s in scores.items()]], merges=False)

    def lightest(word):
        ways = [(-scores[word[:k]] + lightest(word[k:])[0], [word[:k], *lightest(word[k:])[1]]) for k in range(1, len(word) + 1) if word[:k] in scores]
        return min(ways) if word else (0.0, [])

    for word in ("▁abab", "▁ba", "▁aaba", "▁bbbabaab"):
        assert sum(-scores[p] for p in model.shortest_path(word)) == pytest.approx(lightest(word)[0])


def test_empty_table(docs_of, path):
    assert pieces.encode(docs_of([]), pieces.load(path)).count() == 0
