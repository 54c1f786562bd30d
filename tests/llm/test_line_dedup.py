from collections import defaultdict

import pytest

from recurwise.llm import line_dedup


def expected(rows, chars, docs):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= chars:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if i is None or len(holders[key(x)]) < docs or max(holders[key(x)]) == i]
        out.append((i, None if text is None else "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=str)


def run(docs, chars, n):
    bitmaps = line_dedup.repeated_line_bitmaps(docs, min_chars=chars, min_docs=n)
    got = line_dedup.apply_bitmaps(docs, bitmaps, counts=("n_lines", "n_dropped"))
    assert got.columns == docs.columns + ["n_lines", "n_dropped"]
    return sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()], key=str)


@pytest.mark.parametrize("partitions", [1, 7])
def test_against_plain_loop(spark, docs_of, partitions):
    rows = [(i, "\n".join([f"only here {i}", "  Shared By ALL of them ", "é" * 10, "shared by all of them", f"in some {i % 40}"][: i % 6])) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "\n\n"), (None, "shared by all of them"), (903, "in some 3\n" * 20_000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert run(docs_of(rows).repartition(partitions), 10, 5) == expected(rows, 10, 5)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_rows_are_one_document(docs_of):
    line = "a line of some length"
    rows = [(1, line)] * 6 + [(2, line)]
    assert {r[3] for r in run(docs_of(rows), 10, 3)} == {0}
    assert sorted(r[3] for r in run(docs_of(rows), 10, 2)) == [0, 1, 1, 1, 1, 1, 1]


def test_empty_table(docs_of):
    assert run(docs_of([]), 10, 2) == []
