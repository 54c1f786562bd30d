"""Exact nearest binary codes by incremental multi-index hashing.

64-bit codes are cut into segments of about log2(n) bits for n different
codes, and an index holds every code under each of its segments.  A search
first looks up the query's own segments, then all segments one bit off, and so
on, one join with the index a step.  Once every one of m segments has been
searched to radius r, all codes within ``m * (r + 1) - 1`` bits are known,
because a code further off in every segment differs in more bits.  A query is
finished when its k-th best verified distance lies within that bound.

Equal codes are searched and found as one, with the smallest of their ids, so
a vector copied any number of times costs one search and one index entry.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.sources.store import shared_dir

BITS = 64
NARROWEST = 4  # bits of a segment


def sign_code(vector: Column) -> Column:
    """The signs of a vector's components as one long, first component highest.

    Up to 64 components; those that a shorter vector lacks count as not
    positive, and a longer one is an error.  Vectors that are null or empty or
    hold null or NaN have no code.
    """
    bits = F.aggregate(vector, F.lit(0).cast("long"), lambda c, x: F.shiftleft(c, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0).cast("long")))
    usable = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x))
    too_long = F.raise_error(F.concat(F.lit("vectors of more than 64 components have no sign code: "), F.size(vector).cast("string")))
    padding = F.greatest(F.lit(0), F.lit(BITS) - F.size(vector))
    return F.when(usable, F.when(F.size(vector) > BITS, too_long.cast("long")).otherwise(F.call_function("shiftleft", bits, padding)))


def segments(codes: int) -> list[tuple[int, int]]:
    """``(lowest bit, width)`` of each segment, so that a segment's value is shared by about one of so many codes."""
    parts = ceil(BITS / max(NARROWEST, codes.bit_length() - 1))
    edges = [BITS * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _value(code: Column, segment: tuple[int, int]) -> Column:
    low, width = segment
    return F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _by_segment(codes: DataFrame, cut: list[tuple[int, int]]) -> DataFrame:
    """A row for each code and segment: its number, width and value."""
    each = [F.struct(F.lit(i).alias("segment"), F.lit(s[1]).alias("width"), _value(F.col("code"), s).alias("value")) for i, s in enumerate(cut)]
    return codes.select("*", F.inline(F.array(*each)))


def _probes(open_: DataFrame, cut: list[tuple[int, int]], radius: int) -> DataFrame:
    """Every segment value exactly ``radius`` bits off each open code's own, once: bits are flipped in ascending order."""
    probes = _by_segment(open_, cut).withColumn("bit", F.lit(0))
    for _ in range(radius):
        flipped = probes.where("bit < width").withColumn("bit", F.explode(F.sequence("bit", F.col("width") - 1)))
        probes = flipped.withColumn("value", F.expr("value ^ shiftleft(1L, bit)")).withColumn("bit", F.col("bit") + 1)
    return probes.select("code", "worst", "segment", "value")


def _first(rows: DataFrame, key: str, order: list[str], n: int) -> DataFrame:
    """The first n rows of each key; Spark drops most others before it shuffles."""
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("place") <= n).drop("place")


def _search(asked: DataFrame, codes: DataFrame, n: int) -> DataFrame:
    """``code, apart, vec_id``: the n nearest ids of each asked code, from ``codes(code, ids)``."""
    cut = segments(codes.count())
    index = _by_segment(codes, cut).select("segment", "value", F.col("code").alias("other"), "ids")
    open_, best = asked.withColumn("worst", F.lit(BITS)), None
    for radius in range(max(width for _, width in cut) + 1):
        differing = F.col("code").bitwiseXOR(F.col("other"))
        by_segment = F.array(*[F.bit_count(_value(differing, s)) for s in cut])
        # A code that several segments lead to is taken from the first of the nearest ones.
        new = (F.array_min(by_segment) == radius) & (F.array_position(by_segment, F.lit(radius)) == F.col("segment") + 1)
        met = _probes(open_, cut, radius).join(index, ["segment", "value"]).withColumn("apart", F.bit_count(differing))
        found = met.where(new & (F.col("apart") <= F.col("worst"))).select("code", "apart", F.explode("ids").alias("vec_id"))
        best = _first(found if best is None else best.unionByName(found), "code", ["apart", "vec_id"], n).checkpoint()
        known = best.groupBy("code").agg(F.count("*").alias("known"), F.max("apart").alias("furthest"))
        full, within = F.coalesce(F.col("known") == n, F.lit(False)), len(cut) * (radius + 1) - 1
        left = open_.select("code").join(known, "code", "left").where(~full | (F.col("furthest") > within))
        open_ = left.select("code", F.when(full, F.col("furthest")).otherwise(BITS).alias("worst")).checkpoint()
        if open_.isEmpty():
            break
    return best


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k codes with the fewest differing bits, from ``codes(vec_id, code)``.

    A query never finds its own id; ties go to the smaller id.  Rows with a
    null id or code take no part; of rows with the same id the smallest code
    counts.
    """
    shared_dir(codes.sparkSession)
    rows = codes.select(F.col("vec_id").cast("long"), F.col("code").cast("long"), is_query.alias("asks")).dropna(subset=["vec_id", "code"])
    rows = rows.groupBy("vec_id").agg(F.min("code").alias("code"), F.max("asks").alias("asks")).checkpoint()
    # One more than k, as a query's own id may be among them.
    known = _first(rows, "code", ["vec_id"], k + 1).groupBy("code").agg(F.collect_list("vec_id").alias("ids")).checkpoint()
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "code")
    found = _search(queries.select("code").distinct().checkpoint(), known, k + 1)
    nearest = found.groupBy("code").agg(F.array_sort(F.collect_list(F.struct("apart", "vec_id"))).alias("nearest"))
    others = F.slice(F.filter("nearest", lambda c: c["vec_id"] != F.col("query_id")), 1, k)
    ranked = queries.join(nearest, "code").select("query_id", F.posexplode(others).alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), F.col("found.apart").cast("double").alias("score"))
