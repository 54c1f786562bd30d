"""CSV and JSON publishing.

CSV: a header row, null as an empty field, dates as ``YYYY-MM-DD``, numbers
in plain notation (doubles are written through a decimal, never with an
exponent), and quoting for text holding the delimiter, quotes or line
breaks, spaces around text kept, so that reading a file back with the declared schema gives the same
rows.  Sorted input is written in order: part files follow the range
partitions of the sort, so reading them in name order gives the sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Empty text is written as two quote marks and null as nothing.  On reading Spark turns every value that equals
# `nullValue` into null, so there it is a lone NUL character, and quoted emptiness stays empty text.
CSV_READ_OPTIONS: dict[str, str] = CSV_OPTIONS | {"nullValue": "\0", "emptyValue": ""}


def plain_number(col: Column) -> Column:
    """A double as plain decimal text: no exponent, no trailing zeros."""
    s = col.cast("decimal(38,10)").cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles and floats rendered as plain numbers; every other column as is."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_number(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def json_document(snapshot: DataFrame) -> DataFrame:
    """Each row as one JSON object keyed by column name, nulls written as ``null``."""
    return snapshot.select(
        F.to_json(F.struct(*[F.col(c) for c in snapshot.columns]), {"ignoreNullFields": "false"}).alias("document")
    )
