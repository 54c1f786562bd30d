"""Published tables as immutable versions with a commit log.

A table version is written once into a fresh folder
``<root>/<table>/version=<v>/attempt=<id>`` and becomes visible only when a
one-row commit record naming that folder is written to ``<root>/_commits``
afterwards.  Writers never delete or overwrite: a job stopped mid-write
leaves an attempt folder that no commit names, so readers never see partial
output, and a rerun simply writes a new attempt.  Readers resolve a table to
its latest committed attempt.  The commit log is a handful of rows per build;
it is the only thing read on the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from recurwise.sources.exports import CSV_READ_OPTIONS

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``) as named by the session.

    When no folder is named and Spark runs in local mode, a private one is
    made and set for this session; on a cluster a missing setting is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    d = tempfile.mkdtemp(prefix="recurwise-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


@dataclass(frozen=True)
class Commit:
    table_name: str
    version: str
    path: str
    format: str
    row_count: int


class TableStore:
    """Versioned tables under one root folder (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[tuple[str, str], Commit] | None = None

    def _index(self) -> dict[tuple[str, str], Commit]:
        """Latest commit per (table, version), read once per store object and kept current by ``write``."""
        if self._known is None:
            known: dict[tuple[str, str], Commit] = {}
            rows = self.commits().orderBy("committed_at", "path").collect()
            for r in rows:
                known[(r.table_name, r.version)] = Commit(r.table_name, r.version, r.path, r.format, r.row_count)
            self._known = known
        return self._known

    def refresh(self) -> None:
        """Forget the cached commit log (another writer may have committed)."""
        self._known = None

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        """Every commit record (an empty frame before the first commit)."""
        try:
            return (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(self.commits_path)
            )
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def lookup(self, table: str, version: str | None = None) -> Commit | None:
        """Latest commit of ``table`` (at ``version`` when given; else the most recent version)."""
        index = self._index()
        if version is not None:
            return index.get((table, version))
        found = [c for (t, _), c in index.items() if t == table]
        return found[-1] if found else None

    def versions(self, table: str) -> DataFrame:
        """Committed versions of a table with their latest attempt."""
        return (
            self.commits()
            .filter(F.col("table_name") == table)
            .groupBy("version")
            .agg(F.max_by("path", "committed_at").alias("path"), F.max_by("row_count", "committed_at").alias("row_count"))
        )

    def write(
        self,
        table: str,
        version: str,
        df: DataFrame,
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
        partition_by: list[str] | None = None,
        row_count: int | None = None,
    ) -> Commit:
        """Write ``df`` as a new attempt of ``table`` at ``version`` and commit it.

        Rows of a partition are brought together first, in tasks of even size,
        so it gets as many files as its size asks for and not one per task.
        """
        attempt = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table}/version={version}/attempt={attempt}"
        rows = df.hint("rebalance", *partition_by) if partition_by else df
        writer = rows.write.format(fmt).options(**(options or {})).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        if row_count is None:
            row_count = self.spark.read.schema(df.schema).format(fmt).options(**(options or {})).load(path).count()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        values = zip(COMMIT_SCHEMA.fields, (table, version, path, fmt, int(row_count), now))
        # Made of literals, so that no Python process starts for a single row.
        record = self.spark.range(1, numPartitions=1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in values])
        record.write.mode("errorifexists").json(f"{self.commits_path}/{table}/{version}/{attempt}")
        commit = Commit(table, version, path, fmt, int(row_count))
        index = self._index()
        index.pop((table, version), None)
        index[(table, version)] = commit
        return commit

    def committed_paths(self, table: str) -> list[tuple[str, str]]:
        """(version, path) of every committed version of ``table``, latest attempt each."""
        return [(v, c.path) for (t, v), c in self._index().items() if t == table]

    def read_all(self, table: str, schema: T.StructType, versions: list[str]) -> DataFrame:
        """Rows of these committed versions of ``table`` in one scan, with a ``_version`` column."""
        wanted = set(versions)
        paths = [p for v, p in self.committed_paths(table) if v in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("_version", F.lit(None).cast("string"))
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("_version", F.regexp_extract(F.input_file_name(), r"/version=([^/]+)/", 1))
        )

    def read(self, table: str, version: str | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The latest committed attempt of ``table`` (at ``version`` when given)."""
        c = self.lookup(table, version)
        if c is None:
            raise LookupError(f"no committed version of {table!r}" + (f" at {version!r}" if version else ""))
        reader = self.spark.read.format(c.format)
        if schema is not None:
            reader = reader.schema(schema)
        if c.format == "csv":
            reader = reader.options(**CSV_READ_OPTIONS)
        return reader.load(c.path)
