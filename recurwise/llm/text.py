"""Texts inside Arrow batches, handled as UTF-8 bytes.

``bytes.split``, ``bytes.strip`` and ``bytes.lower`` treat exactly the ASCII
white space (space, tab to carriage return) and the letters A-Z, and never
decode, so texts with broken UTF-8 pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as long) and the text, whatever else the table holds."""
    return docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")
    )


def to_bytes(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8."""
    return column.cast(pa.binary()).to_pylist()


def from_bytes(texts: Sequence[bytes | None]) -> pa.Array:
    """A string column of UTF-8 texts."""
    return pa.array(texts, pa.binary()).view(pa.string())


def replace_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with one column's values exchanged."""
    at = batch.schema.get_field_index(name)
    columns = [values if i == at else batch.column(i) for i in range(batch.num_columns)]
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
