"""Staging: parsed feed lines as loaded, one date-partitioned table.

Loading a file replaces its feed day: the staging rows of (feed, ds) are deleted
and all of the file's lines inserted.  Loading many files in fetch order is the
same as one set-based step: a row survives unless an accepted file for its
(feed, business date) was fetched after the row's own file.  Rows that were in
staging before the load sort before every file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateplane.functions.numbering import number_in_order
from rateplane.sources.feed_files import filter_business_date, parsed_lines, stamp_lines
from rateplane.schemas import STAGING_COLUMNS, STORED_STAGING_SCHEMA

def _order() -> Column:
    """Fetch order of a file: (fetched_at, file_id)."""
    return F.struct("fetched_at", "file_id")


def max_seq(staging: DataFrame) -> Column:
    """The greatest seq in staging (0 when empty), as a scalar subquery."""
    return staging.select(F.coalesce(F.max("seq"), F.lit(0)).cast("bigint")).scalar()


def new_staging_rows(accepted: DataFrame, start_seq, on_date_only: bool = False) -> DataFrame:
    """Stamped staging rows for the lines of accepted files.

    Each file reserves a block of seq numbers as long as its line count, in
    (fetched_at, file_id) order after ``start_seq``; a line takes its file's
    block start plus its line number.  Only the small per-file table is
    numbered, never the lines themselves.
    """
    files = accepted.select("file_id", "fetched_at", F.size("lines").cast("bigint").alias("_n"))
    blocks = number_in_order(files, ["fetched_at", "file_id"], "_block_end", start=start_seq, weight="_n")
    bases = blocks.select("file_id", (F.col("_block_end") - F.col("_n")).alias("_base"))
    lines = parsed_lines(accepted, with_fetched_at=True)
    if on_date_only:
        lines = filter_business_date(lines)
    stamped = stamp_lines(lines).join(bases, "file_id")
    return stamped.withColumn("seq", F.col("_base") + F.col("line_no")).drop("_base")


def _as_staging(rows: DataFrame) -> DataFrame:
    return rows.select(*STAGING_COLUMNS)


def staging_after(staging: DataFrame, lines: DataFrame, files: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Staging once accepted ``files`` with these ``lines`` have replaced their feed days.

    A row goes if an accepted file of its feed and date was fetched after the row's own, so each day ends on its latest file
    even if an older one arrives late. ``earlier`` lists files accepted before. Lines that ``staging`` holds already, from
    a load that was cut short, are not doubled.
    """
    known = files if earlier is None else files.unionByName(earlier)
    newest = known.groupBy("feed", F.col("ds").alias("data_fechamento")).agg(F.max(_order()).alias("_newest"))
    rows = staging.join(files.select("file_id"), "file_id", "left_anti").unionByName(lines)
    kept = rows.join(newest, ["feed", "data_fechamento"], "left").where(F.col("_newest").isNull() | (_order() >= F.col("_newest")))
    return kept.select(*STORED_STAGING_SCHEMA.names)


class ReplaceDay:
    """Whole feed days replaced by the latest accepted file of each day.

    Off-date lines of those files are left out (``left_out``) so that no other
    day changes; a day whose latest file has no line of its own is not replaced.
    """

    def __init__(self, staging: DataFrame, annotated: DataFrame, start_seq=None):
        accepted = annotated.where(F.col("accepted"))
        latest = (accepted.groupBy("feed", "ds").agg(F.max(_order()).alias("_pick"))
                          .select(F.col("_pick.file_id").alias("file_id")))
        chosen = accepted.join(latest, "file_id", "left_semi")
        rows = new_staging_rows(chosen, max_seq(staging) if start_seq is None else start_seq)
        on_date = rows.where(F.col("data_fechamento") == F.col("ds"))
        self.left_out = rows.where(F.col("data_fechamento") != F.col("ds")).select(
            "file_id", "line_no", "feed", "ds", "data_fechamento")
        days = on_date.select("feed", "data_fechamento").distinct()
        old_kept = staging.join(days, ["feed", "data_fechamento"], "left_anti")
        self.new_rows = on_date.select(*staging.columns)
        self.result = old_kept.select(*staging.columns).unionByName(self.new_rows)
        self.touched_dates = days.select("data_fechamento").distinct()


def replace_day(staging: DataFrame, annotated: DataFrame) -> DataFrame:
    return ReplaceDay(staging, annotated).result


def appended_rows(staging: DataFrame, annotated: DataFrame) -> DataFrame:
    """Every good line of every accepted file as a new staging row, duplicates kept."""
    return _as_staging(new_staging_rows(annotated.where(F.col("accepted")), max_seq(staging)))


def staging_day_scan(staging: DataFrame, ds) -> DataFrame:
    """One business date's staging rows across all feeds (partition-pruned)."""
    return _as_staging(staging.where(F.col("data_fechamento") == F.lit(ds).cast("date")))
