"""Runnable jobs: each takes a Spark session and the folder of input tables.

A job reads the tables it needs from ``tables_dir`` (``<name>.parquet``), runs
its plan on Spark and returns the result as a DataFrame.  Jobs that load data
start a new warehouse under the session's shared checkpoint folder from the
given staging, fact and dimension, write there, and return what they wrote,
read back from storage.
"""

import datetime as dt
import logging
from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateplane import tables as t
from rateplane.operators import conversions, corrections
from rateplane.operators import fact as fact_ops
from rateplane.operators import reports
from rateplane.operators import scd2
from rateplane.operators import staging as staging_ops
from rateplane.operators import transforms
from rateplane.plans import loads
from rateplane.plans.warehouse import Warehouse, intermediates_removed, materialize
from rateplane.schemas import FACT_COLUMNS, STAGING_COLUMNS
from rateplane.sources import feed_files as ff
from rateplane.sources.fetch import fetch_files
from rateplane.sources.json_records import fact_records_to_json
from rateplane.streaming import incremental as inc

log = logging.getLogger("rateplane")


@contextmanager
def cached(df: DataFrame):
    """Keeps ``df`` cached (memory, spilling to disk) while a job uses it several times."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def _warehouse(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    """A new warehouse that starts from the given staging, fact and dimension tables."""
    wh = Warehouse.fresh(spark, name)
    return wh.adopt(t.read_staging(spark, tables_dir), t.read_fact(spark, tables_dir),
                    t.read_dimension(spark, tables_dir))


# -- landed files -------------------------------------------------------------

def feed_locator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.feed_locator(t.read_load_runs(spark, tables_dir), t.read_feeds(spark, tables_dir))


def feed_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads every run's file; without network access each lands as a failed fetch."""
    located = feed_locator(spark, tables_dir)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fetch_files(located, partitions=parts)


def effective_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.effective_feed_files(t.read_feed_files(spark, tables_dir))


def feed_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.feed_availability(t.read_load_runs(spark, tables_dir), t.read_feed_files(spark, tables_dir))


def skip_blank_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.skip_blank_payloads(t.read_feed_files(spark, tables_dir))


def locale_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.locale_csv_scan(t.read_feed_files(spark, tables_dir))


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected files and why; their raw bytes are kept in a ``rejected_files`` table for inspection."""
    wh = Warehouse.fresh(spark, "csv_rejects")
    rejects = ff.csv_rejects(t.read_feed_files(spark, tables_dir), keep_body=True)
    wh.append(rejects, "rejected_files")
    log.info("rejected files are kept in %s", wh.path("rejected_files"))
    return wh.side_table("rejected_files", rejects.schema).drop("fetched_at", "body")


def _good_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.parsed_lines(ff.annotate_files(t.read_feed_files(spark, tables_dir)), with_fetched_at=True)


def stamp_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.stamp_lines(_good_lines(spark, tables_dir)).select("file_id", "line_no", "data_processamento")


def filter_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.filter_business_date(_good_lines(spark, tables_dir)).select(
        "file_id", "line_no", "feed", "data_fechamento", "moeda_codigo")


def distinct_business_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.distinct_business_dates(_good_lines(spark, tables_dir))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.stage_row_counts(t.read_feed_files(spark, tables_dir))


def parse_locale_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.parse_locale_numbers(t.read_feed_files(spark, tables_dir))


def parse_feed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.parse_feed_dates(t.read_feed_files(spark, tables_dir))


def coerce_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.coerce_codes(t.read_feed_files(spark, tables_dir))


def records_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_records_to_json(t.read_fact(spark, tables_dir))


# -- staging ------------------------------------------------------------------

def clean_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rateplane.functions.parsing import unicode_trim
    staging = t.read_staging(spark, tables_dir)
    return (staging.groupBy(F.col("moeda_descricao").alias("raw"))
                   .agg(F.count(F.lit(1)).alias("n_rows"))
                   .select("raw", unicode_trim("raw").alias("clean"), "n_rows"))


def drop_invalid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.drop_invalid_keys(t.read_staging(spark, tables_dir))


def project_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.project_fact(t.read_staging(spark, tables_dir))


def project_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.project_dimension(t.read_staging(spark, tables_dir))


def distinct_dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.distinct_dimension_rows(t.read_staging(spark, tables_dir))


def staging_day_scan(spark: SparkSession, tables_dir: str, ds: dt.date | None = None) -> DataFrame:
    """One date of staging; by default the latest business date present."""
    staging = t.read_staging(spark, tables_dir)
    day = ds if ds is not None else staging.select(F.max("data_fechamento")).scalar()
    return staging_ops.staging_day_scan(staging, day)


@intermediates_removed()
def replace_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted file per feed day replaces that day; written to a new warehouse."""
    wh = _warehouse(spark, tables_dir, "replace_day")
    with cached(ff.annotate_files(t.read_feed_files(spark, tables_dir))) as annotated:
        start = wh.seq_high_water()
        plan = staging_ops.ReplaceDay(wh.staging(writers=True), annotated, start_seq=start)
        wh.append(plan.left_out, "off_date_lines")
        current, any_date = wh.only_dates(wh.staging(writers=True), plan.touched_dates)
        if any_date:
            wh.overwrite_dates(staging_ops.ReplaceDay(current, annotated, start_seq=start).result, "staging")
            wh.record_seq_high_water(max(start, wh.staging().agg(F.max("seq")).first()[0] or 0))
    return wh.staging()


def bulk_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends every parsed line to staging; only the new rows are written."""
    staging = t.read_staging(spark, tables_dir)
    with cached(ff.annotate_files(t.read_feed_files(spark, tables_dir))) as annotated:
        new = materialize(staging_ops.appended_rows(staging, annotated))
    return staging.select(*STAGING_COLUMNS).unionByName(new)


# -- fact ---------------------------------------------------------------------

def fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts all of staging into the fact, rewriting only the dates it touches."""
    wh = Warehouse.fresh(spark, "fact_upsert").adopt(fact=t.read_fact(spark, tables_dir))
    loads.upsert_fact(wh, t.read_staging(spark, tables_dir))
    return wh.fact()


def fact_insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.fact_insert_ignore(t.read_fact(spark, tables_dir), t.read_staging(spark, tables_dir))


def upsert_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.upsert_actions(t.read_fact(spark, tables_dir), t.read_staging(spark, tables_dir))


def fact_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the fact from staging and writes it partitioned by business date."""
    wh = Warehouse.fresh(spark, "fact_rebuild").create_tables()
    rebuilt = fact_ops.fact_rebuild(t.read_staging(spark, tables_dir))
    wh.overwrite_dates(rebuilt, "fact")
    return wh.fact()


# -- dimension ----------------------------------------------------------------

def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.current_versions(t.read_dimension(spark, tables_dir))


def one_active_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.one_active_id(t.read_dimension(spark, tables_dir))


def attributes_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.attributes_changed(t.read_dimension(spark, tables_dir), t.read_staging(spark, tables_dir))


@intermediates_removed()
def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges all of staging into the dimension and writes the new snapshot."""
    wh = Warehouse.fresh(spark, "scd2_merge")
    dim = t.read_dimension(spark, tables_dir)
    plan = scd2.MergePlan(dim, materialize(scd2.dimension_batch(t.read_staging(spark, tables_dir))))
    wh.append(plan.skipped, "skipped_dimension_rows")
    wh.write_dimension(plan.merged())
    return wh.dimension()


def scd2_expire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.scd2_expire(t.read_dimension(spark, tables_dir), t.read_staging(spark, tables_dir))


def scd2_new_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.scd2_new_versions(t.read_dimension(spark, tables_dir), t.read_staging(spark, tables_dir))


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.assign_surrogate_keys(t.read_dimension(spark, tables_dir), t.read_staging(spark, tables_dir))


@intermediates_removed()
def currency_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of all staging currencies after the merge; an ``unresolved_currencies`` table lists those without one."""
    staging = t.read_staging(spark, tables_dir)
    wh = Warehouse.fresh(spark, "currency_key_map")
    merged = materialize(scd2.scd2_merge(t.read_dimension(spark, tables_dir), staging))
    wh.append(scd2.currency_key_map(merged, staging), "currency_ids")
    ids = wh.side_table("currency_ids")
    wh.append(ids.where(F.col("moeda_id").isNull()).drop("moeda_id"), "unresolved_currencies")
    log.info("currencies without an id are listed in %s", wh.path("unresolved_currencies"))
    return ids


@intermediates_removed()
def dimension_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the dimension from staging history as a new snapshot."""
    wh = Warehouse.fresh(spark, "dimension_rebuild")
    wh.write_dimension(scd2.dimension_rebuild(t.read_staging(spark, tables_dir)))
    return wh.dimension()


def scd2_sequence_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.scd2_sequence_replay(t.read_staging(spark, tables_dir))


def dimension_replay_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.dimension_replay_per_run(t.read_load_runs(spark, tables_dir), t.read_staging(spark, tables_dir))


def scd2_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.scd2_integrity(t.read_dimension(spark, tables_dir))


# -- run log ------------------------------------------------------------------

def last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.last_write_wins(t.read_load_runs(spark, tables_dir))


def local_load_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.local_load_clock(t.read_load_runs(spark, tables_dir))


# -- reports ------------------------------------------------------------------

def active_dimension_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_dimension_count(t.read_dimension(spark, tables_dir))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_volume(t.read_fact(spark, tables_dir))


def null_zero_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.null_zero_profile(t.read_fact(spark, tables_dir))


def load_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_validation_report(t.read_dimension(spark, tables_dir), t.read_fact(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.constraint_violations(t.read_staging(spark, tables_dir), t.read_fact(spark, tables_dir),
                                         t.read_dimension(spark, tables_dir))


def monthly_average_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_average_rates(t.read_fact(spark, tables_dir))


def bid_ask_spread_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bid_ask_spread_profile(t.read_fact(spark, tables_dir))


def rate_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_jumps(t.read_fact(spark, tables_dir))


def stale_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stale_rates(t.read_fact(spark, tables_dir))


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_rate_quantiles(t.read_fact(spark, tables_dir))


def approx_daily_currency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_currency_counts(t.read_staging(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrivals(t.read_staging(spark, tables_dir))


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_lines_report(t.read_staging(spark, tables_dir))


def currency_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.currency_coverage(t.read_staging(spark, tables_dir))


def missing_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.missing_business_days(t.read_staging(spark, tables_dir), t.read_load_runs(spark, tables_dir))


def quotes_with_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quotes_with_currency(t.read_fact(spark, tables_dir), t.read_dimension(spark, tables_dir))


def point_in_time_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.point_in_time_quotes(t.read_fact(spark, tables_dir), t.read_dimension(spark, tables_dir))


def as_of_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.as_of_conversion(t.read_table(spark, tables_dir, "fx_requests"), t.read_fact(spark, tables_dir))


def type_aware_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversions.type_aware_conversion(
        t.read_table(spark, tables_dir, "fx_requests"), t.read_fact(spark, tables_dir), t.read_dimension(spark, tables_dir))


def cross_rate_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversions.cross_rate_conversion(
        t.read_table(spark, tables_dir, "cross_requests"), t.read_fact(spark, tables_dir), t.read_dimension(spark, tables_dir))


def quotation_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversions.quotation_type_check(t.read_fact(spark, tables_dir), t.read_dimension(spark, tables_dir))


def rate_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversions.rate_calendar(t.read_fact(spark, tables_dir))


def import_cost_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversions.import_cost_impact(t.read_table(spark, tables_dir, "fx_requests"), t.read_fact(spark, tables_dir))


def rate_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_trends(t.read_fact(spark, tables_dir), t.read_dimension(spark, tables_dir))


def currency_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.currency_correlations(t.read_fact(spark, tables_dir))


@intermediates_removed()
def feed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each republished file changed, kept as a table."""
    wh = Warehouse.fresh(spark, "feed_corrections")
    wh.append(corrections.feed_corrections(materialize(_good_lines(spark, tables_dir)), t.read_staging(spark, tables_dir)), "corrections")
    return wh.side_table("corrections")


@intermediates_removed()
def rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the history as a table, and quarantines rejected files beside it."""
    wh = Warehouse.fresh(spark, "rate_history")
    batch = ff.annotate_files(t.read_feed_files(spark, tables_dir))
    with cached(batch) as annotated:
        wh.append(ff.rejected_files(annotated, keep_body=True), "rejected_files")
        lines = ff.parsed_lines(annotated, with_fetched_at=True)
        wh.append(corrections.rate_history(lines, t.read_staging(spark, tables_dir), t.read_fact(spark, tables_dir)), "history")
    return wh.side_table("history")


def restated_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all landed files, then compares each conversion before and after."""
    wh = _warehouse(spark, tables_dir, "restated_conversions")
    new_fact = loads.backfill_load(wh, t.read_feed_files(spark, tables_dir))
    return conversions.restated_conversions(t.read_table(spark, tables_dir, "fx_requests"), t.read_fact(spark, tables_dir), new_fact)


def uncovered_fact_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.uncovered_fact_currencies(t.read_fact(spark, tables_dir), t.read_dimension(spark, tables_dir))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feed_freshness(t.read_feeds(spark, tables_dir), t.read_load_runs(spark, tables_dir),
                                  t.read_feed_files(spark, tables_dir), t.read_staging(spark, tables_dir),
                                  t.read_fact(spark, tables_dir))


# -- loads --------------------------------------------------------------------

def staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, tables_dir, "staging_load")
    return loads.staging_load(wh, t.read_feed_files(spark, tables_dir))


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, tables_dir, "warehouse_load")
    return loads.warehouse_load(wh)


def backfill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, tables_dir, "backfill_load")
    return loads.backfill_load(wh, t.read_feed_files(spark, tables_dir))


def latest_loadable_day(files: DataFrame):
    """The greatest business date of a loadable fetch (one value)."""
    return files.where(ff.is_loadable()).select(F.max("ds")).first()[0]


def daily_load(spark: SparkSession, tables_dir: str, ds: dt.date | None = None) -> DataFrame:
    files = t.read_feed_files(spark, tables_dir)
    day = ds if ds is not None else latest_loadable_day(files)
    wh = _warehouse(spark, tables_dir, "daily_load")
    return loads.daily_load(wh, files, day)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the landed fetches into a warehouse started from the given tables."""
    wh = _warehouse(spark, tables_dir, "incremental_load")
    inc.incremental_load(spark, t.stream_path(tables_dir, "feed_files"), wh, checkpoint=wh.path("_stream_checkpoint"))
    return wh.fact()


def streaming_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = Warehouse.fresh(spark, "streaming_daily_volume").root
    return inc.streaming_daily_volume(spark, t.stream_path(tables_dir, "feed_files"), f"{root}/result",
                                      f"{root}/_stream_checkpoint")


def streaming_fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams staging rows into a fact started from the given fact table."""
    wh = Warehouse.fresh(spark, "streaming_fact_upsert").adopt(fact=t.read_fact(spark, tables_dir))
    source = t.stream_path(tables_dir, "quotes_staged")
    return inc.streaming_fact_upsert(spark, source, wh, checkpoint=wh.path("_stream_checkpoint")).select(*FACT_COLUMNS)

