import numpy as np
import pytest
from pyspark.sql import functions as F

from recurwise.llm import code_search, vector_search


def nearest(ids, asks, apart, k):
    """Brute force over a matrix of distances."""
    out = set()
    for i, row in zip(asks, apart):
        order = sorted((d, int(j)) for d, j in zip(row, ids) if j != i)
        out |= {(int(i), rank + 1, j, float(d)) for rank, (d, j) in enumerate(order[:k])}
    return out


@pytest.fixture(scope="module")
def vectors():
    rnd = np.random.default_rng(1)
    v = rnd.normal(size=(3000, 24)).astype(np.float32)
    v[500:1500] = v[500]  # one very common vector
    v[2000:2100] *= 1000
    return v


def test_vectors_against_brute_force(spark, vectors):
    ids = np.arange(3000)
    odd = [(9000, None), (9100, []), (9200, [0.0] * 24), (9300, [float("nan")] * 24), (9400, [None] + [1.0] * 23), (9500, [float("inf")] * 24), (None, [1.0] * 24), (9600, [1.0, 2.0])]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    df = spark.createDataFrame(rows + rows[:50] + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    got = {tuple(r) for r in vector_search.nearest(df, F.col("vec_id") % 100 == 0, k=10, rows_per_tile=700, queries_per_tile=20).collect()}
    asks = ids[::100]
    x = vectors.astype(np.float64)
    expected = nearest(ids, asks, np.sqrt(((x[asks, None] - x[None]) ** 2).sum(2)), 10)
    assert {r[:3] for r in got} == {r[:3] for r in expected}
    assert sorted(r[3] for r in got) == pytest.approx(sorted(r[3] for r in expected), rel=1e-12)


def test_codes_against_brute_force(spark, vectors):
    ids = np.arange(3000)
    wide = np.random.default_rng(2).normal(size=(3000, 64))
    wide[500:1500] = wide[500]
    wide[1500:1600] = np.abs(wide[1500:1600])
    rows = [(int(i), v.tolist()) for i, v in zip(ids, wide)] + [(9000, None), (9020, []), (9040, [float("nan")] * 64), (9060, [None] * 64), (None, [1.0] * 64)]
    codes = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>").select("vec_id", code_search.sign_code(F.col("embedding")).alias("code"))
    got = {tuple(r) for r in code_search.nearest_codes(codes, F.col("vec_id") % 20 == 0, k=10).collect()}
    signs = wide > 0
    assert got == nearest(ids, ids[::20], (signs[::20, None] != signs[None]).sum(2), 10)


def test_codes_of_other_lengths(spark):
    codes = lambda *vectors: spark.createDataFrame([(v,) for v in vectors], "v array<double>").select(code_search.sign_code(F.col("v"))).collect()
    assert [r[0] % 2**64 for r in codes([1.0, -1.0, 2.0], [-1.0] + [1.0] * 63)] == [0b101 << 61, 2**63 - 1]
    with pytest.raises(Exception, match="more than 64 components"):
        codes([1.0] * 65)


def test_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0] * 64), (20, [-1.0] * 64), (3, [1.0] * 64)], "vec_id long, embedding array<float>")
    asks = F.col("vec_id") % 20 == 0
    assert vector_search.nearest(few, asks).count() == 4
    assert vector_search.nearest(few.limit(0), asks).count() == 0
    codes = few.select("vec_id", code_search.sign_code(F.col("embedding")).alias("code"))
    assert [tuple(r) for r in code_search.nearest_codes(codes, asks).orderBy("query_id", "rank").collect()] == [(0, 1, 3, 0.0), (0, 2, 20, 64.0), (20, 1, 0, 64.0), (20, 2, 3, 64.0)]
    assert code_search.nearest_codes(codes.limit(0), asks).count() == 0
