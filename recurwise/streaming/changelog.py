"""Exactly-once change logs for ``foreachBatch`` sinks.

A micro-batch adds what its own rows contribute to each key to a log table (summed
up, or a record per row where few rows share a key, which spares a shuffle), as
a version named ``<start>-<batch id>-<query id>``.  What is current is the sum
over the log, so a batch costs what its own rows cost, however much has arrived
before, and a late row needs no state kept for its month.  The query id belongs
to the checkpoint, and ``start`` counts the checkpoints that have fed the log:
a stream begun anew reads its source again from the start, so for the keys it
meets only its own sums count.  A batch replayed after a failure is not added
again when its version is already committed.  At intervals the current sums are
stored as a version of their own, ``<newest version>-folded``, from which
reading starts.  One stream at a time feeds a log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurwise.sources.store import TableStore


FOLDED = "-folded"
FOLD_EVERY = 100  # batches
START = "_start"


def committer(
    store: TableStore,
    table: str,
    schema: T.StructType,
    keys: list[str],
    sums: Callable[[DataFrame], DataFrame],
    fold_every: int = FOLD_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding the ``sums`` of each batch's rows to ``table`` exactly once."""

    starts: dict[str, int] = {}

    def start_of(query: str) -> int:
        if query not in starts:
            known = [v for v, _ in store.committed_paths(table)]
            own = [int(v[:6]) for v in known if query in v]
            starts[query] = own[0] if own else 1 + max((int(v[:6]) for v in known), default=0)
        return starts[query]

    def commit(batch: DataFrame, batch_id: int) -> None:
        # The commit log is read once per store object (on the first batch after a
        # start or restart) and kept current by the writes; no per-batch log scan.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        version = f"{start_of(query):06d}-{batch_id:012d}-{query}"
        if store.lookup(table, version) is None:
            store.write(table, version, sums(batch).select(*schema.names, F.lit(start_of(query)).alias(START)))
        if (batch_id + 1) % fold_every == 0 and _grown(store, table):
            fold(store, table, schema, keys)

    return commit


def live_versions(store: TableStore, table: str) -> list[str]:
    """The versions that make up the current sums: the last folded one and what came after it."""
    versions = sorted(v for v, _ in store.committed_paths(table))
    start = max((i for i, v in enumerate(versions) if v.endswith(FOLDED)), default=0)
    return versions[start:]


def _grown(store: TableStore, table: str) -> bool:
    """Whether as many rows came after the last folded version as it holds: then all folding together costs no more than twice the log."""
    first, *later = [store.lookup(table, v).row_count for v in live_versions(store, table)]
    return sum(later) >= first


def fold(store: TableStore, table: str, schema: T.StructType, keys: list[str]) -> None:
    """Store the current sums as one version, from which later reads start; nothing is deleted."""
    rows = _per_start(store, table, schema, keys)
    live = live_versions(store, table)
    if len(live) > 1:
        store.write(table, live[-1] + FOLDED, rows)


def logged(store: TableStore, table: str, schema: T.StructType) -> DataFrame:
    """What batches added since the last folded version, and that version, not summed up: every key at least once."""
    return store.read_all(table, T.StructType([*schema.fields, T.StructField(START, T.IntegerType())]), live_versions(store, table))


def _per_start(store: TableStore, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    store.refresh()
    log = logged(store, table, schema)
    values = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in keys]
    return log.groupBy(*keys, START).agg(*values).select(*schema.names, START)


def current_sums(store: TableStore, table: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current rows of a change log: the sums of every key."""
    rows = _per_start(store, table, schema, keys)
    if len({v[:6] for v, _ in store.committed_paths(table)}) < 2:
        return rows.drop(START)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(START)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])
