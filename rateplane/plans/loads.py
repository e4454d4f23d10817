"""Load plans: landed files -> staging -> warehouse (dimension and fact).

Each step reads what it needs once, checkpoints the new content of the dates
it touches (which also cuts the plan's lineage) and then rewrites only those
date partitions.  Every step is safe to repeat: loading the same files or the
same staging days again changes nothing.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateplane.operators.fact import latest_writes
from rateplane.operators.scd2 import MergePlan, dimension_batch
from rateplane.operators.staging import new_staging_rows, staging_after
from rateplane.operators.transforms import drop_invalid_keys
from rateplane.plans.warehouse import Warehouse, intermediates_removed, materialize, with_schema
from rateplane.schemas import FACT_KEY, STORED_STAGING_SCHEMA
from rateplane.sources.feed_files import annotate_files, rejected_files

_DATE = "data_fechamento"
# Side table of the loadable fetches a warehouse has already processed.
LOADED_FILES = "loaded_files"


class ConstraintError(ValueError):
    """Raised when rows about to be written break a key or NOT NULL rule."""


def check_fact_keys(fact: DataFrame) -> None:
    """Fails before writing when a fact key repeats or has a null part."""
    stats = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("feed").isNull() | F.col(_DATE).isNull() | F.col("moeda_codigo").isNull()).alias("nulls"),
        F.count_distinct(*FACT_KEY).alias("keys")).first()
    if stats["nulls"]:
        raise ConstraintError(f"{stats['nulls']} fact rows have a null key")
    if stats["keys"] != stats["n"]:
        raise ConstraintError(f"{stats['n'] - stats['keys']} fact rows repeat a key")


@dataclass(frozen=True)
class LandedBatch:
    """Landed files that a warehouse has not loaded before, parsed and stored once for all steps of a load."""

    lines: DataFrame  #: every line of the accepted files, as staging rows with the fetch that wrote them
    files: DataFrame  #: the loadable files, and whether they were accepted
    start_seq: int  #: the greatest seq given out before

    @property
    def accepted(self) -> DataFrame:
        return self.files.where("accepted").select("file_id", "feed", "ds", "fetched_at")


def parse_landed(wh: Warehouse, files: DataFrame) -> LandedBatch:
    """Parses the files not loaded yet; rejected ones are quarantined with their raw bytes and the reason."""
    loaded = wh.side_table(LOADED_FILES)
    if loaded is not None:
        files = files.join(loaded.select("file_id"), "file_id", "left_anti")
    parsed = annotate_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.append(rejected_files(parsed, keep_body=True), "rejected_files", key="file_id")
        start_seq = wh.seq_high_water()
        lines = new_staging_rows(parsed.where("accepted"), start_seq)
        return LandedBatch(materialize(lines.select(*STORED_STAGING_SCHEMA.names)),
                           materialize(parsed.select("file_id", "feed", "ds", "fetched_at", "accepted")), start_seq)
    finally:
        parsed.unpersist()


def write_staging(wh: Warehouse, batch: LandedBatch) -> DataFrame:
    """Applies parsed files to staging, rewriting only the dates they touch; returns the touched (feed, data_fechamento) days."""
    days = (batch.accepted.select("feed", F.col("ds").alias(_DATE))
            .unionByName(batch.lines.select("feed", _DATE)).distinct())
    current, any_date = wh.only_dates(wh.staging(writers=True), days)
    if any_date:
        loaded = wh.side_table(LOADED_FILES)
        earlier = None if loaded is None else loaded.where("accepted").select(*batch.accepted.columns)
        wh.overwrite_dates(staging_after(current, batch.lines, batch.accepted, earlier), "staging")
        wh.record_seq_high_water(batch.lines.agg(F.max("seq")).first()[0] or batch.start_seq)
    return days


def record_loaded(wh: Warehouse, batch: LandedBatch) -> None:
    """The last step of a load: a load that fails before it is done again as a whole, to the same effect."""
    wh.append(batch.files, LOADED_FILES, key="file_id")


@intermediates_removed()
def load_staging_into_warehouse(wh: Warehouse, rows: DataFrame, effective_date: dt.date | None = None) -> None:
    """SCD2-merges the dimension and upserts the fact from staging ``rows``.

    Rows without a code are ignored.  By default each business date is its own
    effective date; ``effective_date`` applies each currency's last row on that
    one date instead.
    """
    batch_rows = drop_invalid_keys(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merge_dimension(wh, batch_rows, effective_date)
        upsert_fact(wh, batch_rows)
    finally:
        batch_rows.unpersist()


def merge_dimension(wh: Warehouse, rows: DataFrame, effective_date: dt.date | None = None) -> None:
    dim_batch = dimension_batch(drop_invalid_keys(rows))
    if effective_date is not None:
        last = F.max_by(F.struct(*[c for c in dim_batch.columns if c not in ("feed", "moeda_codigo")]), "seq")
        dim_batch = (dim_batch.groupBy("feed", "moeda_codigo").agg(last.alias("r"))
                              .select("feed", "moeda_codigo", "r.*")
                              .withColumn(_DATE, F.lit(effective_date).cast("date")))
    # The merge uses this small batch several times.
    plan = MergePlan(wh.dimension(), materialize(dim_batch))
    wh.append(plan.skipped.withColumn("reported_at", F.current_timestamp()), "skipped_dimension_rows")
    wh.write_dimension(plan.merged())


def upsert_fact(wh: Warehouse, rows: DataFrame) -> None:
    """Upserts staging rows into the fact, rewriting only the dates they touch.

    A key keeps its last write, so rows that arrive after newer ones overwrite nothing.
    """
    batch = materialize(latest_writes(drop_invalid_keys(with_schema(rows, STORED_STAGING_SCHEMA))))
    current, any_date = wh.only_dates(wh.fact(writers=True), batch)
    if any_date:
        wh.overwrite_dates(latest_writes(current.unionByName(batch)), "fact", check=check_fact_keys)


def staging_days(wh: Warehouse, days: DataFrame) -> DataFrame:
    """Staging rows of the given (feed, data_fechamento) days (partition-pruned)."""
    current, _ = wh.only_dates(wh.staging(), days)
    return current.join(days.select("feed", _DATE), ["feed", _DATE], "left_semi")


@intermediates_removed()
def staging_load(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Loads every landed file into staging; returns the staging table."""
    batch = parse_landed(wh, files)
    write_staging(wh, batch)
    record_loaded(wh, batch)
    return wh.staging()


def warehouse_load(wh: Warehouse) -> DataFrame:
    """Applies all staging days to the warehouse; returns the new fact."""
    load_staging_into_warehouse(wh, wh.staging(writers=True))
    return wh.fact()


@intermediates_removed()
def apply_files(wh: Warehouse, files: DataFrame, all_staging: bool) -> None:
    """Loads landed files into staging, dimension and fact, with ``all_staging`` beside all rows that staging held before.

    The fact takes every accepted line, also those that a later file of the same load removes from staging: a code that
    a correction drops keeps its last values. It comes first, while staging still holds what it held before.
    """
    batch = parse_landed(wh, files)
    upsert_fact(wh, wh.staging(writers=True).unionByName(batch.lines) if all_staging else batch.lines)
    days = write_staging(wh, batch)
    merge_dimension(wh, wh.staging() if all_staging else staging_days(wh, days))
    record_loaded(wh, batch)


def backfill_load(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Loads every landed day, and what staging held before, into the warehouse; returns the new fact."""
    apply_files(wh, files, all_staging=True)
    return wh.fact()


@intermediates_removed()
def daily_load(wh: Warehouse, files: DataFrame, ds: dt.date,
               effective_date: dt.date | None = None) -> DataFrame:
    """The scheduled run for business day ``ds`` across all feeds.

    Creates missing tables, replaces day ``ds`` in staging from that day's
    files, then merges that day into the dimension and upserts its facts.
    Versions take ``ds`` as their effective date unless ``effective_date`` is
    given (for example ``functions.clock.loader_today(spark)``, the load's
    own calendar date).  A missing or empty day loads nothing and does not
    fail.  Returns the fact rows dated ``ds``.
    """
    wh.create_tables()
    day = F.lit(ds).cast("date")
    batch = parse_landed(wh, files.where(F.col("ds") == day))
    write_staging(wh, batch)
    rows = wh.staging(writers=True).where(F.col(_DATE) == day)
    load_staging_into_warehouse(wh, rows, effective_date=effective_date)
    record_loaded(wh, batch)
    return wh.fact().where(F.col(_DATE) == day)


def run_daily(spark, warehouse_root: str, feed_files_path: str, ds: dt.date) -> DataFrame:
    """The scheduled entry point: business day ``ds`` into the warehouse at ``warehouse_root``.

    ``feed_files_path`` holds the landed fetches (Parquet).  Returns the fact
    rows dated ``ds`` after the run.
    """
    from rateplane.schemas import FEED_FILES_SCHEMA
    files = spark.read.schema(FEED_FILES_SCHEMA).parquet(feed_files_path)
    return daily_load(Warehouse(spark, warehouse_root), files, ds)
