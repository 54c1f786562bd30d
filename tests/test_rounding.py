"""Exact half-away-from-zero rounding against Python's decimal module, ties and signs included."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from recurwise.functions.rounding import round_ratio


def test_ratios_match_decimal_module(spark):
    rnd = random.Random(7)
    cases = [(1, 8, 2), (29, 8, 2), (-29, 8, 2), (1, 3, 4), (2, 3, 4), (5, 1000, 2), (-5, 1000, 2), (0, 7, 4)]
    cases += [(rnd.randint(-10**6, 10**6), rnd.randint(1, 5000), rnd.choice([1, 2, 4])) for _ in range(300)]
    df = spark.createDataFrame([(n, d, p) for n, d, p in cases], "n long, d long, p int")
    out = {}
    for p in (1, 2, 4):
        for r in df.filter(F.col("p") == p).select("n", "d", round_ratio(F.col("n"), F.col("d"), p).alias("x")).collect():
            out[(r.n, r.d, p)] = r.x
    for n, d, p in cases:
        exact = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-p), rounding=ROUND_HALF_UP)
        assert out[(n, d, p)] == float(exact), (n, d, p)


def test_decimal_numerator_and_zero_denominator(spark):
    df = spark.createDataFrame([(Decimal("1000.01"), 2), (Decimal("38041.85"), 2), (Decimal("1.00"), 0)], "n decimal(18,2), d long")
    got = [r.x for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, num_scale=2).alias("x")).collect()]
    assert got == [500.01, 19020.93, None]
