"""A manifest that proves for each document that it belongs, unchanged, to a dataset.

Documents are the leaves of a hash tree per source, and the trees' tops are the
leaves of one more tree, whose top stands for the dataset.  Whoever knows that
top can check one document with the digests beside its way up.

Trees grow by self-joins: the first node of each run computes the indices of
its siblings, joins them by index and emits the run's parent.  Indices are
unique in their tree, so a source with most of the rows is spread like any
other.  Ways up are handed down again, a run at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.sources.store import shared_dir

ARITY = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes so that no two rows read alike; null is a hyphen."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The top that follows from a leaf and the digests left and right of its way up."""
    return F.aggregate(siblings, leaf, lambda digest, at: F.sha2(F.concat(at.left, digest, at.right), 256))


def proof_text(siblings: Column) -> Column:
    """All digests beside the way up, level by level, from left to right."""
    return F.array_join(F.transform(siblings, lambda at: F.concat(at.left, at.right)), "")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their place ``i`` in ``tree`` by ``order``, and the tree's size ``n``.

    Rows are sorted over all tasks, and each adds what stands in its tree
    before it to its own place, so no task holds a whole tree.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    placed = ordered.select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__at"))
    parts = placed.groupBy("tree", "__part").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("__rows").over(tree.orderBy("__part")) - F.col("__rows")
    starts = parts.select("tree", "__part", (before - F.col("__first")).alias("__shift"), F.sum("__rows").over(tree).alias("n"))
    return placed.join(starts, ["tree", "__part"]).withColumn("i", F.col("__at") + F.col("__shift")).drop("__part", "__at", "__shift")


def _runs(nodes: DataFrame, arity: int) -> DataFrame:
    """``tree, run, n, digests``: the nodes of each run in order, found by their first one."""
    last = F.least(F.col("i") + arity - 1, F.col("n") - 1)
    firsts = nodes.filter((F.col("n") > 1) & (F.col("i") % arity == 0)).select(
        "tree", "n", F.floor(F.col("i") / arity).alias("run"), F.explode(F.sequence("i", last)).alias("sibling")
    )
    joined = firsts.join(nodes.select("tree", F.col("i").alias("sibling"), "digest"), ["tree", "sibling"])
    in_order = F.sort_array(F.collect_list(F.struct("sibling", "digest")))
    return joined.groupBy("tree", "run", "n").agg(F.transform(in_order, lambda x: x.digest).alias("digests"))


def _grow(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Per level the runs, and the tops of trees that end there, from ``tree, i, n, digest``."""
    largest = leaves.agg(F.max("n")).first()[0] or 1
    runs, tops, nodes = [], [], leaves.select("tree", "i", "n", "digest")
    while True:
        tops.append(nodes.filter("n = 1").select("tree", "digest"))
        if largest == 1:
            return runs, tops
        runs.append(_runs(nodes, arity).checkpoint())
        parent = F.sha2(F.array_join("digests", ""), 256)
        nodes = runs[-1].select("tree", F.col("run").alias("i"), F.ceil(F.col("n") / arity).alias("n"), parent.alias("digest"))
        largest = math.ceil(largest / arity)


def _beside(digests: Column, slot: Column) -> Column:
    """What stands left and right of one slot of a run."""
    left, right = F.slice(digests, F.lit(1), slot), F.slice(digests, slot + 2, F.size(digests))
    return F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))


def _ways_up(leaves: DataFrame, runs: list[DataFrame], tops: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves with ``siblings`` and the columns of ``above``, which holds a row per tree with the way on from its top."""
    extra = [c for c in above.columns if c not in ("tree", "siblings")]
    at_top = [t.select("tree").join(above, "tree").withColumn("run", F.lit(0).cast("long")) for t in tops]
    known = at_top[-1]
    for level in range(len(runs) - 1, 0, -1):
        pairs = runs[level].select("tree", "run", "digests", F.posexplode("digests").alias("slot", "_")).join(known, ["tree", "run"])
        siblings = F.concat(_beside(F.col("digests"), F.col("slot")), F.col("siblings"))
        known = pairs.select("tree", siblings.alias("siblings"), *extra, (F.col("run") * arity + F.col("slot")).alias("run")).unionByName(at_top[level])
    if runs:
        known = runs[0].select("tree", "run", "digests").join(known, ["tree", "run"])
        known = known.unionByName(at_top[0].withColumn("digests", F.lit(None).cast("array<string>")))
    else:
        known = known.withColumn("digests", F.lit(None).cast("array<string>"))
    slot = (F.col("i") % arity).cast("int")
    own = F.when(F.col("digests").isNull(), F.col("siblings")).otherwise(F.concat(_beside(F.col("digests"), slot), F.col("siblings")))
    joined = leaves.withColumn("run", F.floor(F.col("i") / arity)).join(known, ["tree", "run"])
    return joined.withColumn("siblings", own).drop("run", "digests")


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, arity: int = ARITY, carry: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, siblings`` for every row, and the columns that ``carry`` defines on ``docs``.

    The first two fields are the id, which orders a source's documents, and
    the source; a null source is one of its own and comes first, as does a
    null id.  Rows with the same id are ordered by their digest, so equal rows
    are leaves side by side.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    carry = carry or {}
    names = [f"__carried{i}" for i in range(len(carry))]
    column = lambda name: F.col(f"`{name}`")
    source = column(fields[1]).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), source), F.lit(""))  # never null, and ordered like the sources
    rows = docs.select(
        tree.alias("tree"), column(fields[0]).cast("long").alias("doc_id"), leaf_digest(*map(column, fields)).alias("digest"),
        *[c.alias(n) for n, c in zip(names, carry.values())],
    )
    leaves = _numbered(rows, "doc_id", "digest")
    runs, tops = _grow(leaves, arity)
    subroots = tops[0]
    for t in tops[1:]:
        subroots = subroots.unionByName(t)
    # The dataset's own tree: its leaves are the sources' tops.
    sources = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source")
    upper_runs, upper_tops = _grow(sources, arity)
    root = upper_tops[-1].select("tree", F.col("digest").alias("root"), F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("siblings"))
    above = _ways_up(sources, upper_runs, upper_tops, root, arity)
    above = above.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings").checkpoint()
    found = _ways_up(leaves, runs, tops, above, arity)
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", *[F.col(n).alias(c) for n, c in zip(names, carry)]
    )
