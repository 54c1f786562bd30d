"""Removal of long lines that many documents share.

Every line long enough is sent as a 128-bit hash with its document and
position, never as text.  The hashes are range-partitioned with a secondary
sort by document and position, so each partition streams through runs of one
line: the first occurrence stays and the others are marked.  The range covers
document and position too, so a line found in a large part of all documents is
spread over several partitions; a run that touches a partition's edge is
completed from a summary of at most two rows per partition.  What comes back is
a small compressed bitmap per changed document, and the texts are rewritten from it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurwise.llm.text import from_bytes, id_and_text, replace_column, to_bytes
from recurwise.sources.store import shared_dir

LINE = "h1 long, h2 long, doc_id long, position int"


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: white space around them and the case of A-Z don't count."""
    return line.strip().lower()


def _long_enough(key: bytes, chars: int) -> bool:
    return len(key) >= chars and (len(key) >= 4 * chars or len(key.decode("utf-8", "replace")) >= chars)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        yield from zip(*(c.to_pylist() for c in b.columns))


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            digests, ids, positions = [], [], []
            for doc, text in zip(b.column(0).to_pylist(), to_bytes(b.column(1))):
                for at, line in enumerate((text or b"").split(b"\n")):
                    if _long_enough(key := line_key(line), min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        ids.append(doc)
                        positions.append(at)
            h = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(h[:, 0]), pa.array(h[:, 1]), pa.array(ids, pa.int64()), pa.array(positions, pa.int32())],
                ["h1", "h2", "doc_id", "position"],
            )

    return docs.where("doc_id is not null").mapInArrow(run, LINE)


def _edge_runs(ordered: DataFrame) -> dict[tuple[int, int, int], tuple[int, int]]:
    """For runs at a partition's edge: the document that keeps the line, and how many hold it in all partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: list[tuple] = []
        for (h1, h2), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            first = last = next(rows)[2]
            n = 1
            for _, _, doc, _ in rows:
                n += doc != last
                last = doc
            ends[1:] = [(TaskContext.get().partitionId(), h1, h2, n, first, last)]
        yield _batch(ends, [(c, pa.int64()) for c in ("part", "h1", "h2", "docs", "first_doc", "last_doc")])

    found = ordered.mapInArrow(run, "part long, h1 long, h2 long, docs long, first_doc long, last_doc long").collect()
    edges = {}
    for key, runs in groupby(sorted(found, key=lambda r: (r.h1, r.h2, r.part)), key=lambda r: (r.h1, r.h2)):
        runs = list(runs)
        docs = sum(r.docs for r in runs) - sum(a.last_doc == b.first_doc for a, b in zip(runs, runs[1:]))
        edges |= {(r.part, *key): (runs[0].first_doc, docs) for r in runs}
    return edges


def repeated_line_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, keep``: for each document that loses lines, a zlib-compressed bitmap of the lines that stay.

    Bit i (lowest first) stands for line i; lines past the bitmap's end stay.
    A line goes when its key has ``min_chars`` code points, ``min_docs``
    documents hold it and this is not the one with the largest id.  Rows that
    share an id count as one document.  Rows without an id take no part.
    """
    shared_dir(docs.sparkSession)
    ordered = (
        _hashed_lines(id_and_text(docs, id_col, text_col), min_chars)
        .repartitionByRange("h1", "h2", F.desc("doc_id"), "position")
        .sortWithinPartitions("h1", "h2", F.desc("doc_id"), "position")
        .checkpoint()  # both passes below must see the same partitions
    )
    edges = _edge_runs(ordered)

    def repeats(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        part = TaskContext.get().partitionId()
        for key, run in groupby(rows, key=lambda r: r[:2]):
            keeper, docs_known = edges.get((part, *key), (None, 0))
            waiting, n, last = [], 0, None
            for _, _, doc, position in run:
                keeper = doc if keeper is None else keeper
                n += doc != last
                last = doc
                if doc != keeper:
                    waiting.append((doc, position))
                    if max(n, docs_known) >= min_docs:
                        yield from waiting
                        waiting = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, rows = [("doc_id", pa.int64()), ("position", pa.int32())], []
        for row in repeats(_rows(batches)):
            rows.append(row)
            if len(rows) == 50_000:
                yield _batch(rows, fields)
                rows = []
        yield _batch(rows, fields)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            maps = []
            for positions in b.column(1):
                at = positions.values.to_numpy()
                keep = np.ones(at.max() // 8 * 8 + 8, np.uint8)  # whole bytes: what pads them stays
                keep[at] = 0
                maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(maps, pa.binary())], ["doc_id", "keep"])

    dropped = ordered.mapInArrow(run, "doc_id long, position int").groupBy("doc_id").agg(F.collect_list("position"))
    return dropped.mapInArrow(pack, "doc_id long, keep binary")


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text", counts: tuple[str, str] | None = None
) -> DataFrame:
    """The documents with only the lines that stay, all other columns unchanged.

    ``counts`` names two extra columns: lines before, and lines dropped.  A
    null text is one empty line and stays null.
    """
    keep = bitmaps.select(F.col("doc_id").alias("__id"), F.col("keep").alias("__keep"))
    joined = docs.join(keep, F.col(f"`{id_col}`").cast("long") == F.col("__id"), "left").drop("__id")
    schema = T.StructType(docs.schema.fields + [T.StructField(c, T.LongType()) for c in counts or ()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, before, dropped = [], [], []
            at = b.schema.get_field_index(text_col)
            for text, bits in zip(to_bytes(b.column(at)), b.column(b.num_columns - 1).to_pylist()):
                n = (text or b"").count(b"\n") + 1
                gone = 0
                if bits is not None and text is not None:
                    stays = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), bitorder="little")
                    lines = text.split(b"\n")
                    kept = [line for i, line in enumerate(lines) if i >= len(stays) or stays[i]]
                    gone = n - len(kept)
                    text = b"\n".join(kept)
                texts.append(text)
                before.append(n)
                dropped.append(gone)
            b = replace_column(b, text_col, from_bytes(texts))
            columns = b.columns[:-1] + ([pa.array(before, pa.int64()), pa.array(dropped, pa.int64())] if counts else [])
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(run, schema)
