"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected ``target / size of the source`` times in
the mix.  Running through the source's documents, these expectations add up;
one random offset is added to the sum, and a document is taken once for every
whole number that the sum passes on it.  Counts never stray by more than one
copy from their expectation, and as documents of similar length stand next to
each other, neither do the words by much.  DataFrame operations only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.sources.store import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
SPREAD = 64  # windows that documents of one source and length class are dealt to
OFFSETS = 1024  # an offset is a multiple of 1/1024, so sums with it stay exact


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code point order, null last, take the weights in turn and share
    the total size by them.  No target exceeds ``max_repeat`` times its
    source's size; what is above goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The windows below hold one row per source.
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_repeat)
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Fill the sources with the least room per weight first: while they overflow, the share per weight of the rest rises.
    share = (F.sum("source_size").over(everything) - F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap")) / (
        F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    )
    shares = totals.select("*", weight.alias("weight"), cap.alias("cap")).select("*", share.alias("share"))
    target = F.least("cap", F.col("weight") * F.max("share").over(everything))
    return shares.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: float = 3, seed: int = 11,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row.

    Size is the number of words.  Null and empty texts have size 0 and may be
    taken, which adds no words.  A null source is a source of its own.  The
    same input gives the same plan; repeated rows are dealt with one by one.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.col(f"`{source_col}`").cast("string").alias("source"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
    ).checkpoint()
    # A document's place in its source: by length class, then dealt over windows, then by length.
    length = F.floor(F.log2(F.col("size") + 1) * 8).cast("int")
    placed = sized.select("*", length.alias("length"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("deal"))
    before = (
        placed.groupBy("source", "length", "deal").agg(F.count("*").alias("n"))
        .select("*", (F.sum("n").over(Window.partitionBy("source").orderBy("length", "deal")) - F.col("n")).alias("before"))
        .select(F.col("source").alias("s"), F.col("length").alias("l"), F.col("deal").alias("d"), "before")
    )
    targets = source_targets(sized, weights, max_repeat).withColumnRenamed("source", "s")
    row = F.row_number().over(Window.partitionBy("source", "length", "deal").orderBy("size", "doc_id"))
    ranked = placed.select("*", row.alias("row")).join(
        before, F.col("source").eqNullSafe(F.col("s")) & (F.col("length") == F.col("l")) & (F.col("deal") == F.col("d"))
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(OFFSETS)) / F.lit(float(OFFSETS))
    place = F.col("before") + F.col("row")
    copies = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    return ranked.drop("s").join(targets, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed rows with all their columns, each as often as it is taken.

    Rows that share an id, or have none, are taken as often as the luckiest of them.
    """
    plan = plan_mix(docs, id_col=id_col, **options).where("copies > 0")
    plan = plan.groupBy("doc_id").agg(F.max("copies").cast("int").alias("__copies")).withColumnRenamed("doc_id", "__id")
    taken = docs.join(plan, F.col(f"`{id_col}`").cast("long").eqNullSafe(F.col("__id")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).drop("__id", "__copies", "__copy")
