"""Named tables with atomic replacement, and month-partitioned datasets.

A table version is written to a fresh folder that nothing reads yet; only once
the write has succeeded is a row appended to the store's commit log, which
readers consult to find each table's current folder. A failed or interrupted
write therefore never leaves a table missing, empty or half written: readers
keep seeing the previous complete version. A run that starts again can skip the
tables it has stored already.

Nothing here deletes data. Superseded versions and abandoned attempts stay in
place for audit and can be expired by the operator's own retention policy.
"""

from __future__ import annotations

import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_ns", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    table_name: str
    version: str
    path: str
    rows: int


class TableStore:
    """Tables under one root folder (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._commits: list[Commit] | None = None
        # Commit-log appends share one output folder, so writers of the same
        # store object take turns; table data is written in parallel.
        self._lock = threading.RLock()

    def _log(self) -> list[Commit]:
        """Commits in order; read from storage once per store object (the log
        holds one small row per stored version) and extended by this object's
        own commits."""
        with self._lock:
            return self._load_log()

    def _load_log(self) -> list[Commit]:
        if self._commits is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path).orderBy("committed_ns").collect()
            except AnalysisException:
                rows = []
            self._commits = [Commit(r.table_name, r.version, r.path, r.rows) for r in rows]
        return self._commits

    def refresh(self) -> None:
        """Forget the cached log, to see commits made by other writers."""
        self._commits = None

    def commit_of(self, name: str, version: str | None = None) -> Commit | None:
        """Latest commit of a table, or of one version of it."""
        found = None
        for c in self._log():
            if c.table_name == name and (version is None or c.version == version):
                found = c
        return found

    def exists(self, name: str) -> bool:
        return self.commit_of(name) is not None

    def replace(self, df: DataFrame, name: str, version: str, resume: bool = False) -> Commit:
        """Store ``df`` as the current contents of ``name``.

        The rows are counted while they are written (no second pass). With
        ``resume``, which is for steps of a run that may start again, nothing is
        written if the run ``version`` has already stored this table.
        """
        done = self.commit_of(name, version) if resume else None
        return done or self.replace_all({name: df}, version)[name]

    def replace_all(self, tables: dict[str, DataFrame], version: str) -> dict[str, Commit]:
        """Store several tables and switch to all of them at once.

        If one can't be written, none changes.
        """
        commits = [self._write(df, name, version) for name, df in tables.items()]
        self._append_log(*commits)
        return {c.table_name: c for c in commits}

    def _write(self, df: DataFrame, name: str, version: str) -> Commit:
        path = f"{self.root}/{name}/version={version}/attempt={uuid.uuid4().hex}"
        counter = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return Commit(name, version, path, int(counter.get["rows"]))

    def _append_log(self, *commits: Commit) -> None:
        """Adds the commits as one file: readers see all of them or none."""
        with self._lock:
            known = self._load_log()
            rows = [(c.table_name, c.version, c.path, c.rows, time.time_ns()) for c in commits]
            self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
            known.extend(commits)

    def newest_of(self, *names: str) -> str:
        """Which of the tables was replaced last."""
        found = [c.table_name for c in self._log() if c.table_name in names]
        if not found:
            raise KeyError(f"none of the tables {names} is stored under {self.root}")
        return found[-1]

    def tables(self) -> list[str]:
        return list(dict.fromkeys(c.table_name for c in self._log()))

    def superseded_folders(self) -> list[str]:
        """Folders of table versions that newer ones have replaced."""
        current = {self.commit_of(name).path for name in self.tables()}
        return [c.path for c in self._log() if c.path not in current]

    def read(self, name: str) -> DataFrame:
        commit = self.commit_of(name)
        if commit is None:
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(commit.path)

    def publish(self, name: str) -> DataFrame:
        """Reads the current version and exposes it as a temporary view."""
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df


def write_month_partitions(df: DataFrame, path: str, month_column: str) -> None:
    """Writes rows into one folder per month, replacing only the months present
    in ``df`` and leaving the dataset's other months intact (dynamic partition
    overwrite). Rows without a month go to the null partition. Rows are brought
    together by month, so that months get few files, and a large month is split
    over several tasks."""
    keyed = df.withColumn("mois", F.date_format(F.col(month_column), "yyyy-MM"))
    (
        keyed.hint("rebalance", "mois").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("mois")
        .parquet(path)
    )


def read_month_partitions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
