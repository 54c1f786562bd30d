from hashlib import sha256

import pytest

from pyspark.sql import functions as F

from recurwise.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves, arity):
    """The top of one tree, and per leaf the digests left and right of its way up."""
    level, ways, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for way, i in zip(ways, at):
            start = i - i % arity
            way.append(("".join(level[start:i]), "".join(level[i + 1 : start + arity])))
        level = [digest("".join(level[i : i + arity])) for i in range(0, len(level), arity)]
        at = [i // arity for i in at]
    return level[0], ways


def expected(rows, arity=16):
    if not rows:
        return []
    by_source = {}
    for r in rows:
        by_source.setdefault(r[1], []).append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))], arity) for s in order}
    root, upper = tree([trees[s][0] for s in order], arity)
    out = []
    for s, above in zip(order, upper):
        for r, way in zip(sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))), trees[s][1]):
            proof = digest("".join(a + b for a, b in way + above))
            folded = leaf(r)
            for a, b in way + above:
                folded = digest(a + folded + b)
            out.append((r[0], leaf(r), trees[s][0], root, proof, folded, folded == root))
    return sorted(out, key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf int, root int, tree int, i int"
ROWS = [(i, ["hot", "hot", "B", "a", "é"][i % 5], "en", i, f"Text {i}" if i % 7 else None) for i in range(1500)]
ROWS += [(5000, None, None, None, ""), (5001, "alone", "en", 3, "ABC"), (3, "a", "en", 1, "other text of one id"), (3, "a", "en", 1, "other text of one id"), (None, "a", "en", 1, "x")]
ROWS += [(6000 + i, f"s{i}", "en", 1, "few") for i in range(20)]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:17], [], [(1, None, None, None, None)]])
def test_against_plain_loops(spark, rows):
    found = merkle.manifest(spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], SCHEMA).repartition(5))
    folded = merkle.fold(F.col("leaf"), F.col("siblings"))
    proof = F.sha2(merkle.proof_text(F.col("siblings")), 256)
    got = found.select("doc_id", "leaf", "subroot", "root", proof, folded, folded == F.col("root")).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows) and all(r[-1] for r in got)


def test_binary_tree_and_wrong_documents(spark):
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in ROWS[:100]], SCHEMA)
    found = merkle.manifest(docs, arity=2).collect()
    good = {r.doc_id: r for r in found}
    for r in ROWS[:100]:
        top = leaf(r)
        for at in good[r[0]].siblings:
            top = digest(at.left + top + at.right)
        assert top == good[r[0]].root
    assert len({r.root for r in found}) == 1
    other = merkle.manifest(docs.where("doc_id <> 50"), arity=2).first()
    assert other.root != found[0].root
