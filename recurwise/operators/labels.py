"""One label for all spellings of a region, segment or channel.

Only case and white space may differ between spellings of a group; accents,
hyphens and other differences keep values apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[ \t\r\n]+"

# Dimension -> its column in the accounts and in the marketing spend lines.
ACCOUNT_LABELS = {"region": "region", "segment": "segment", "channel": "acquisition_channel"}
SPEND_LABELS = {"region": "region", "channel": "channel"}


def tidy(value: Column) -> Column:
    """The value without outer white space, inner runs of it as one space."""
    return F.regexp_replace(F.regexp_replace(value, f"^{SPACE}|{SPACE}\\z", ""), SPACE, " ")


def _spellings(table: DataFrame, labels: dict[str, str]) -> DataFrame:
    """``dimension, value, row_count`` of one table; combinations are counted before they are taken apart."""
    counted = table.groupBy(*labels.values()).agg(F.count(F.lit(1)).alias("row_count"))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in labels.items()])
    return counted.select(F.inline(pairs), "row_count").filter("value is not null")


def source_labels(accounts: DataFrame, spend: DataFrame) -> DataFrame:
    """``dimension, value, label, row_count``: the label of every spelling found in the two tables.

    Spellings that agree but for case and white space share the tidy form that
    most rows have, on a tie the first in code-point order.
    """
    found = _spellings(accounts, ACCOUNT_LABELS).unionByName(_spellings(spend, SPEND_LABELS))
    values = found.groupBy("dimension", "value").agg(F.sum("row_count").alias("row_count"))
    forms = values.withColumn("_tidy", tidy(F.col("value"))).withColumn("_group", F.lower("_tidy"))
    alike = Window.partitionBy("dimension", "_group")
    rows = F.sum("row_count").over(Window.partitionBy("dimension", "_group", "_tidy"))
    best = F.first("_tidy").over(alike.orderBy(F.desc("_rows"), "_tidy").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return forms.withColumn("_rows", rows).select("dimension", "value", best.alias("label"), "row_count")


def conform(table: DataFrame, labels: dict[str, str], mapping: DataFrame) -> DataFrame:
    """The table with labels in place of values; nulls stay, and so does every row.

    ``mapping`` should be a stored table: Spark then knows its size and sends
    it to the tasks when it is small, as lists of spellings usually are,
    instead of shuffling all rows by a handful of regions.
    """
    out = table
    for dimension, column in labels.items():
        one = mapping.filter(F.col("dimension") == dimension).select(F.col("value").alias("_value"), F.col("label").alias("_label"))
        out = out.join(one, F.col(column) == F.col("_value"), "left").withColumn(column, F.col("_label")).drop("_value", "_label")
    return out.select(*table.columns)
