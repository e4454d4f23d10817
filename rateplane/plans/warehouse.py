"""Warehouse storage: staging, fact and dimension tables under one root folder.

* ``staging/`` and ``fact/`` hold a folder for each load, partitioned by business
  date, with only the dates that the load touched.  A small list under
  ``staging_dates/`` and ``fact_dates/`` says which load holds each date's
  content.  Writing a new list (``_SUCCESS``) puts all dates of a load into
  effect at once; until then, and if a write fails, readers see the old rows.
* ``dimension/vNNNNNNNN/`` holds complete snapshots of the SCD2 dimension.
  A merge writes a new snapshot and readers take the newest one whose write
  committed (``_SUCCESS``), so a merge takes effect whole or not at all.
* ``rejected_files/``, ``skipped_dimension_rows/`` and ``off_date_lines/`` keep
  what a load did not apply, for inspection.

Paths go through Hadoop's FileSystem API, so the root may be any cluster
file system (HDFS, object stores) as well as a local folder.
"""

import datetime as dt
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateplane.schemas import (
    DIM_COLUMNS, DIM_SCHEMA, FACT_COLUMNS, STAGING_COLUMNS, STORED_FACT_SCHEMA, STORED_STAGING_SCHEMA,
)

_PARTITION = "data_fechamento"
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
log = logging.getLogger("rateplane")
_intermediates: ContextVar[list | None] = ContextVar("intermediates", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Where it is unset and Spark runs in local mode, a private folder is set up
    for this session; on a cluster an unset folder is an error, because a
    machine-local folder would not be seen by the executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile
        folder = tempfile.mkdtemp(prefix="rateplane-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into Parquet under the shared checkpoint folder.

    Returns a DataFrame that reads those files: its lineage is cut, it
    survives the loss of executors, and later actions do not recompute the
    plan.  (``DataFrame.checkpoint`` would compute an uncached plan twice.)
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/materialized/{uuid.uuid4().hex}"
    made = _intermediates.get()
    if made is not None:
        made.append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediates_removed() -> Iterator[None]:
    """Removes what ``materialize`` writes within the block, or the decorated function, at its end.

    Whatever is computed from those files must be written before that.
    """
    made: list[tuple[SparkSession, str]] = []
    token = _intermediates.set(made)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for spark, path in made:
            p, fs = _jpath(spark, path)
            fs.delete(p, True)


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jpath(spark, path)
    return fs.exists(p)


def with_schema(df: DataFrame, schema) -> DataFrame:
    """The columns of ``schema``; those that ``df`` lacks are null."""
    have = set(df.columns)
    return df.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def list_folders(spark: SparkSession, path: str) -> list[str]:
    p, fs = _jpath(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class Warehouse:
    """The tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._adopted: dict[str, DataFrame] = {}
        # Versions never change once committed, so the files of each are listed only once.
        self._versions: dict[tuple[str, int | None], DataFrame] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A new, empty warehouse under the session's shared folder."""
        return cls(spark, f"{shared_folder(spark)}/warehouses/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- creation -------------------------------------------------------
    def create_staging_table(self) -> None:
        """Creates the empty date-partitioned staging table if it is absent."""
        if self.version("staging") is None:
            self._commit("staging", 0, {})

    def create_fact_table(self) -> None:
        """Creates the empty date-partitioned fact table if it is absent."""
        if self.version("fact") is None:
            self._commit("fact", 0, {})

    def create_dimension_table(self) -> None:
        """Writes an empty first dimension snapshot if there is none."""
        if "dimension" not in self._adopted and self.dimension_version() is None:
            self.write_dimension(self.spark.createDataFrame([], DIM_SCHEMA))

    def create_tables(self) -> "Warehouse":
        """Creates the staging, fact and dimension tables if they are absent."""
        self.create_staging_table()
        self.create_fact_table()
        self.create_dimension_table()
        return self

    def adopt(self, staging: DataFrame | None = None, fact: DataFrame | None = None,
              dim: DataFrame | None = None) -> "Warehouse":
        """Starts from existing tables without copying them.

        An adopted table is read where it is, except for the dates that this
        warehouse has written; an adopted dimension until the first snapshot.
        """
        for name, df in (("staging", staging), ("fact", fact), ("dimension", dim)):
            if df is not None:
                self._adopted[name] = df
        self._versions.clear()
        return self

    def import_tables(self, staging: DataFrame, fact: DataFrame, dim: DataFrame) -> "Warehouse":
        """Loads existing tables into an empty warehouse (a one-time migration)."""
        self.overwrite_dates(staging.select(*STAGING_COLUMNS), "staging")
        self.overwrite_dates(fact.select(*FACT_COLUMNS), "fact")
        self.write_dimension(dim.select(*DIM_COLUMNS))
        return self

    # -- reading --------------------------------------------------------
    def _committed(self, folder: str) -> int | None:
        """The newest version under a folder whose write committed."""
        done = [int(name[1:]) for name in list_folders(self.spark, self.path(folder))
                if name.startswith("v") and path_exists(self.spark, f"{self.path(folder)}/{name}/_SUCCESS")]
        return max(done, default=None)

    def version(self, table: str) -> int | None:
        """The newest version of the staging or fact table, None before it is created."""
        return self._committed(f"{table}_dates")

    def _loads_by_date(self, table: str, version: int | None) -> dict:
        """Which load holds each date, one entry for each business day."""
        if version is None:
            return {}
        schema = f"{_PARTITION} date, load int"
        rows = self.spark.read.schema(schema).parquet(f"{self.path(table)}_dates/v{version:08d}").collect()
        return {day: load for day, load in rows}

    def _commit(self, table: str, version: int, loads: dict) -> None:
        rows = self.spark.createDataFrame(list(loads.items()), f"{_PARTITION} date, load int")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path(table)}_dates/v{version:08d}")

    def _read(self, table: str, schema) -> DataFrame:
        version = self.version(table)
        if (table, version) not in self._versions:
            self._versions[table, version] = self._open(table, schema, version)
        return self._versions[table, version]

    def _open(self, table: str, schema, version: int | None) -> DataFrame:
        loads = self._loads_by_date(table, version)
        parts = []
        if loads:
            folders = [f"{self.path(table)}/load={load}/{_PARTITION}={_NO_DATE if day is None else day}"
                       for day, load in loads.items()]
            reader = self.spark.read.schema(schema).option("basePath", self.path(table))
            parts.append(reader.parquet(*folders).select(*schema.names))
        if table in self._adopted:
            rows, days = with_schema(self._adopted[table], schema), [d for d in loads if d is not None]
            if days:
                rows = rows.where(F.col(_PARTITION).isNull() | ~F.col(_PARTITION).isin(days))
            parts.append(rows.where(F.col(_PARTITION).isNotNull()) if None in loads else rows)
        if not parts:
            return self.spark.createDataFrame([], schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def staging(self, writers: bool = False) -> DataFrame:
        """The staging table as it is now; with ``writers``, each row also names the fetch that wrote it.

        Later loads do not change what the returned DataFrame reads.
        """
        rows = self._read("staging", STORED_STAGING_SCHEMA)
        return rows if writers else rows.select(*STAGING_COLUMNS)

    def fact(self, writers: bool = False) -> DataFrame:
        """The fact table as it is now; with ``writers``, each row also names the fetch and staging row that wrote it."""
        rows = self._read("fact", STORED_FACT_SCHEMA)
        return rows if writers else rows.select(*FACT_COLUMNS)

    def dimension_version(self) -> int | None:
        return self._committed("dimension")

    def dimension(self) -> DataFrame:
        version = self.dimension_version()
        if version is None and "dimension" in self._adopted:
            return self._adopted["dimension"].select(*DIM_COLUMNS)
        if version is None:
            return self.spark.createDataFrame([], DIM_SCHEMA)
        path = f"{self.path('dimension')}/v{version:08d}"
        return self.spark.read.schema(DIM_SCHEMA).parquet(path).select(*DIM_COLUMNS)

    def side_table(self, table: str, schema=None) -> DataFrame | None:
        if not path_exists(self.spark, self.path(table)):
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    # -- writing --------------------------------------------------------
    def seq_high_water(self) -> int:
        """The greatest staging seq ever written (0 for an empty staging).

        Loads record it after each staging write, so a load never scans the
        whole staging table for it; only the first load of a warehouse does.
        """
        marks = self.side_table("seq_marks")
        if marks is not None:
            value = marks.agg(F.max("seq")).first()[0]
        else:
            value = self.staging().agg(F.max("seq")).first()[0]
        return int(value or 0)

    def record_seq_high_water(self, value: int) -> None:
        self.spark.createDataFrame([(int(value),)], "seq bigint").write.mode("append").parquet(
            self.path("seq_marks"))

    def only_dates(self, rows: DataFrame, dates_from: DataFrame) -> tuple[DataFrame, bool]:
        """``rows`` restricted to the business dates present in ``dates_from``.

        The first and last date prune partitions and a semi join does the rest.
        Returns (restricted rows, whether any date is present).
        """
        dates = dates_from.select(_PARTITION).distinct()
        first, last = dates.agg(F.min(_PARTITION), F.max(_PARTITION)).first()
        if first is None:
            return rows.limit(0), False
        near = rows.where(F.col(_PARTITION).between(first, last))
        return near.join(dates, _PARTITION, "left_semi"), True

    def overwrite_dates(self, df: DataFrame, table: str, check=None) -> None:
        """Replaces the date partitions present in ``df``; other dates stay.

        ``df`` must hold the complete new content of each of its dates.  It is
        written once, to a folder of its own; ``check(rows)`` may reject the rows
        before they take effect.
        """
        before = self.version(table)
        version = 0 if before is None else before + 1
        path = f"{self.path(table)}/load={version}"
        # Rebalance by date: rows of a date go to the same writer where they fit,
        # and adaptive execution splits a date that holds too much for one task.
        (df.hint("rebalance", _PARTITION)
           .write.mode("overwrite").partitionBy(_PARTITION).parquet(path))
        written = self.spark.read.schema(df.schema).parquet(path)
        if check is not None:
            check(written)
        names = [n.partition("=")[2] for n in list_folders(self.spark, path) if n.startswith(_PARTITION)]
        days = [None if n == _NO_DATE else dt.date.fromisoformat(n) for n in names]
        self._commit(table, version, self._loads_by_date(table, before) | dict.fromkeys(days, version))
        log.info("%s: wrote %d dates", table, len(days))

    def write_dimension(self, dim: DataFrame) -> int:
        """Writes ``dim`` as the next complete snapshot and returns its version."""
        version = (self.dimension_version() or 0) + 1
        path = f"{self.path('dimension')}/v{version:08d}"
        dim.select(*DIM_COLUMNS).write.mode("overwrite").parquet(path)
        return version

    def append(self, df: DataFrame, table: str, key: str | None = None) -> None:
        """Appends side-output rows; with ``key``, rows already present are skipped."""
        existing = self.side_table(table)
        if key is not None and existing is not None:
            df = df.join(existing.select(key).distinct(), key, "left_anti")
        df.write.mode("append").parquet(self.path(table))
