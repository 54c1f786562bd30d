"""Nearest vectors by a block matrix join with int8 products.

A tile of queries and rows is first compared in int8: each vector is replaced
by whole multiples of its own step, and one matrix product gives all distances
between the replacements.  How far each vector is from its replacement bounds
the error, so a pair whose least possible distance exceeds the k-th best
possible one can be dismissed.  The rest is computed again from the original
vectors in double precision, and heaps merge the best of successive blocks.
No neighbour can be missed.
"""

from __future__ import annotations

from heapq import merge
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurwise.llm.tiles import results, search_tiles

BLOCK = 1024  # rows in one product
EXACT_PAIRS = 1 << 18  # pairs computed again at a time


def usable(vector: Column) -> Column:
    """Vectors that have a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values with their step, the length of the replaced vector and its distance from the original."""
    step = np.abs(vectors).max(1) / 127
    values = np.rint(vectors / np.where(step, step, 1)[:, None]).astype(np.int8)
    near = values * step[:, None]
    return values, step, (near**2).sum(1), np.sqrt(((vectors - near) ** 2).sum(1))


def _search(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    best: dict[int, list[tuple[float, int]]] = {}
    if queries.num_rows and rows.num_rows:
        ids, row_ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        q, r = (np.array(t["vector"].combine_chunks().flatten(), np.float64).reshape(t.num_rows, -1) for t in (queries, rows))
        qv, qs, qn, qe = _quantise(q)
        limit = np.full(len(q), np.inf)
        for at in range(0, len(r), BLOCK):
            block, block_ids = r[at : at + BLOCK], row_ids[at : at + BLOCK]
            rv, rs, rn, re = _quantise(block)
            kind = np.float32 if q.shape[1] <= 1000 else np.float64  # sums of int8 products stay exact
            dots = qv.astype(kind) @ rv.astype(kind).T * np.outer(qs, rs)
            size = qn[:, None] + rn
            apart = np.sqrt(np.maximum(size - 2 * dots, 0))
            error = qe[:, None] + re + 1e-7 * np.sqrt(size)  # the last part covers rounding
            most = np.where(ids[:, None] == block_ids, np.inf, apart + error)
            if len(block) > k:
                limit = np.minimum(limit, np.partition(most, k - 1, axis=1)[:, k - 1])
            left, right = np.nonzero((apart - error <= limit[:, None]) & (ids[:, None] != block_ids))
            exact = np.concatenate([
                np.sqrt(((q[left[i : i + EXACT_PAIRS]] - block[right[i : i + EXACT_PAIRS]]) ** 2).sum(1))
                for i in range(0, max(len(left), 1), EXACT_PAIRS)
            ])
            order = np.lexsort((block_ids[right], exact, left))
            starts = np.searchsorted(left[order], np.arange(len(q) + 1))
            for i in np.flatnonzero(np.diff(starts)):
                new = order[starts[i] : min(starts[i + 1], starts[i] + k)]
                best[i] = list(islice(merge(best.get(i, ()), zip(exact[new].tolist(), block_ids[right[new]].tolist())), k))
                if len(best[i]) == k:
                    limit[i] = min(limit[i], best[i][-1][0])
        found = [(ids[i], v, d) for i, pairs in best.items() for d, v in pairs]
        if found:
            return results(*map(np.array, zip(*found)))
    return results(*[np.zeros(0)] * 3)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    rows_per_tile: int = 8192, queries_per_tile: int = 2048,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows nearest to each query by Euclidean distance.

    ``is_query`` is a condition on the table.  A query never finds its own id;
    ties go to the smaller id.  Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without an id.  Only
    vectors of the same length are compared.  Repeated rows count once.
    """
    clean = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector"), is_query.alias("asks"))
    clean = clean.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"])
    lengths = [r[0] for r in clean.select(F.size("vector")).distinct().collect()] or [0]
    parts = []
    for n in lengths:  # a table of embeddings has one length, or a few by mistake
        rows = clean.where(F.size("vector") == n)
        search = lambda queries, found: _search(k, queries, found)
        parts.append(search_tiles(rows.select("vec_id", "vector"), rows.where("asks").select("vec_id", "vector"), search, k, rows_per_tile, queries_per_tile))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
