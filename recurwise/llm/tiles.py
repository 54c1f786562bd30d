"""A stated set of queries searched in all rows, tile by tile."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score double"


def search_tiles(
    rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], k: int,
    rows_per_tile: int, queries_per_tile: int,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k smallest scores of each query, ties to the smaller id.

    Both tables have a ``vec_id``.  Each tile is a slice of the rows and a chunk
    of the queries; ``search`` returns the best of a tile, and these are merged.
    Tiles have a fixed size, so more data makes more tiles, not larger ones.
    """
    slices = max(1, math.ceil(rows.count() / rows_per_tile))
    chunks = max(1, math.ceil(queries.count() / queries_per_tile))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.select("*", deal(chunks).alias("chunk"), every(slices).alias("slice")).groupBy("slice", "chunk")
    right = rows.select("*", deal(slices).alias("slice"), every(chunks).alias("chunk")).groupBy("slice", "chunk")
    found = left.cogroup(right).applyInArrow(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def results(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(row, pa.int64()), "score": pa.array(score, pa.float64())})
