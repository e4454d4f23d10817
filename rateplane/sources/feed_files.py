"""Landed feed files: which fetches count, and parsing them into typed lines.

``feed_files`` holds one row per fetch attempt with the raw response bytes in
``body``.  A fetch is *loadable* when it returned HTTP 200 with a payload (a
byte other than space, tab, CR or LF).  A loadable file is *accepted* when it
is valid UTF-8 and every non-blank line is a good feed line; otherwise the
whole file is rejected and quarantined with a reason.

A file's lines never leave the row that carries its body until the file is
known to be accepted: validity is decided with higher-order array functions on
that row, so accepting or rejecting a file needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateplane.functions.clock import local_wall_clock
from rateplane.functions.parsing import (
    body_has_payload,
    body_is_utf8,
    body_lines,
    coerce_int,
    line_fields,
    line_is_blank,
    line_is_good,
    parse_dayfirst_date,
    parse_locale_number,
    unicode_trim,
)
from rateplane.schemas import PARSED_LINE_COLUMNS, RATES


def is_loadable(status="http_status", body="body") -> Column:
    return (F.col(status) == 200) & body_has_payload(body)


def skip_blank_payloads(files: DataFrame) -> DataFrame:
    """Fetches with a payload, whatever their status; blank bodies load nothing."""
    return files.where(body_has_payload("body")).select("file_id", "feed", "ds", "http_status")


def loadable_fetches(files: DataFrame) -> DataFrame:
    return files.where(is_loadable())


def annotate_files(files: DataFrame) -> DataFrame:
    """Loadable fetches with their lines and the verdict on the whole file.

    Adds ``lines`` (array, null when the body is not UTF-8), ``utf8``,
    ``first_bad_line`` (1-based, blank lines counted), ``accepted`` and
    ``reason`` ('encoding', 'malformed' or null).  The body is kept so that
    rejected files can be quarantined with their raw bytes.
    """
    loadable = loadable_fetches(files).withColumn("utf8", body_is_utf8("body"))
    with_lines = loadable.withColumn("lines", F.when(F.col("utf8"), body_lines("body")))
    bad_positions = F.transform(
        "lines", lambda line, i: F.when(~line_is_blank(line) & ~line_is_good(line), i + 1))
    annotated = with_lines.withColumn("first_bad_line", F.array_min(bad_positions).cast("int"))
    return (annotated
            .withColumn("reason",
                        F.when(~F.col("utf8"), F.lit("encoding"))
                         .when(F.col("first_bad_line").isNotNull(), F.lit("malformed")))
            .withColumn("accepted", F.col("reason").isNull()))


def rejected_files(annotated: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per rejected loadable file: the reason and first offending line."""
    cols = ["file_id", "feed", "ds", "reason",
            F.when(F.col("reason") == "malformed", F.col("first_bad_line")).alias("line_no")]
    if keep_body:
        cols += ["fetched_at", "body"]
    return annotated.where(~F.col("accepted")).select(*cols)


def exploded_lines(annotated: DataFrame, extra: list | None = None) -> DataFrame:
    """Every non-blank line of valid UTF-8 loadable files: (file_id, ..., line_no, line)."""
    keep = ["file_id", "feed", "ds", "fetched_at", "accepted", *(extra or [])]
    return (annotated.where(F.col("utf8"))
                     .select(*keep, F.posexplode("lines").alias("pos", "line"))
                     .where(~line_is_blank("line"))
                     .withColumn("line_no", (F.col("pos") + 1).cast("int"))
                     .drop("pos"))


def parsed_lines(annotated: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """Typed good lines of accepted files, one row per (file_id, line_no)."""
    lines = exploded_lines(annotated.where(F.col("accepted")))
    fields = line_fields("line")
    cols = [*PARSED_LINE_COLUMNS[:4]]
    out = lines.select(*cols, *[fields[c].alias(c) for c in PARSED_LINE_COLUMNS[4:]],
                       *(["fetched_at"] if with_fetched_at else []))
    return out


def locale_csv_scan(files: DataFrame) -> DataFrame:
    """Parses every loadable landed file; a malformed line rejects its whole file."""
    return parsed_lines(annotate_files(files))


def csv_rejects(files: DataFrame, keep_body: bool = False) -> DataFrame:
    return rejected_files(annotate_files(files), keep_body)


def stamp_lines(lines: DataFrame) -> DataFrame:
    """Every line of a file gets the file's single processing time.

    ``data_processamento`` is the fetch instant as São Paulo wall-clock time to
    the second, so all lines of one load share one value.
    """
    return lines.withColumn("data_processamento", local_wall_clock("fetched_at"))


def filter_business_date(lines: DataFrame) -> DataFrame:
    """Keeps lines dated the file's own day; off-date lines are left out."""
    return lines.where(F.col("data_fechamento") == F.col("ds"))


def distinct_business_dates(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("file_id", "data_fechamento")
                 .agg(F.first("feed").alias("feed"), F.first("ds").alias("ds"),
                      F.count(F.lit(1)).alias("n_lines"))
                 .withColumn("off_date", F.col("data_fechamento") != F.col("ds"))
                 .select("file_id", "data_fechamento", "feed", "ds", "n_lines", "off_date"))


def effective_feed_files(files: DataFrame) -> DataFrame:
    """The fetch that counts per (feed, ds): latest loadable, ties by file_id."""
    flagged = files.select("feed", "ds", "file_id", "fetched_at", is_loadable().alias("ok"))
    picked = F.max(F.when(F.col("ok"), F.struct("fetched_at", "file_id")))
    return (flagged.groupBy("feed", "ds")
                   .agg(picked.alias("pick"), F.count(F.lit(1)).alias("n_fetches"))
                   .where(F.col("pick").isNotNull())
                   .select("feed", "ds", F.col("pick.file_id").alias("file_id"),
                           F.col("pick.fetched_at").alias("fetched_at"), "n_fetches"))


def feed_availability(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Classifies each requested feed day as ok, error, empty or missing."""
    status = F.col("http_status")
    per_day = (files.select("feed", "ds", "http_status", is_loadable().alias("ok"))
                    .groupBy("feed", "ds")
                    .agg(F.bool_or("ok").alias("any_ok"),
                         F.bool_or(status.isNull() | (status >= 500)).alias("any_error"),
                         F.bool_or(F.coalesce(status == 200, F.lit(False))).alias("any_200"),
                         F.count(F.lit(1)).alias("n_fetches")))
    days = runs.select("feed", "ds").distinct()
    j = days.join(per_day, ["feed", "ds"], "left")
    availability = (F.when(F.col("any_ok"), "ok")
                     .when(F.col("any_error"), "error")
                     .when(F.col("any_200"), "empty")
                     .otherwise("missing"))
    return j.select("feed", "ds", availability.alias("availability"),
                    F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches"))


def stage_row_counts(files: DataFrame) -> DataFrame:
    """Row counts at each loading stage per (feed, ds), counted on the file rows.

    Lines are counted with array functions on each file's row, so no line is
    exploded just to be counted.
    """
    loadable = is_loadable()
    utf8 = body_is_utf8("body")
    lines = body_lines("body")
    good = F.filter(lines, lambda line: ~line_is_blank(line))
    on_day = F.filter(good, lambda line: parse_dayfirst_date(F.split(line, ";", -1)[0]) == F.col("ds"))
    bad = F.exists(lines, lambda line: ~line_is_blank(line) & ~line_is_good(line))
    per_file = files.select(
        "feed", "ds", loadable.alias("loadable"),
        F.when(loadable, ~utf8 | bad).alias("rejected"),
        F.when(loadable & utf8, F.size(good)).alias("n_good"),
        F.when(loadable & utf8, F.size(on_day)).alias("n_on_day"))
    accepted = F.col("loadable") & ~F.col("rejected")
    return (per_file.groupBy("feed", "ds")
                    .agg(F.count(F.lit(1)).alias("n_fetched"),
                         F.count_if("loadable").alias("n_loadable"),
                         F.count_if(F.col("loadable") & F.col("rejected")).alias("n_rejected"),
                         F.coalesce(F.sum(F.when(accepted, F.col("n_good"))), F.lit(0)).cast("bigint").alias("n_lines"),
                         F.coalesce(F.sum(F.when(accepted, F.col("n_on_day"))), F.lit(0)).cast("bigint").alias("n_fact_lines")))


def _utf8_loadable_lines(files: DataFrame) -> DataFrame:
    """Every line (blank ones included) of loadable, valid UTF-8 bodies."""
    annotated = (loadable_fetches(files)
                 .where(body_is_utf8("body"))
                 .select("file_id", F.posexplode(body_lines("body")).alias("pos", "line")))
    return annotated.withColumn("line_no", (F.col("pos") + 1).cast("int")).drop("pos")


def parse_locale_numbers(files: DataFrame) -> DataFrame:
    """Each rate text of eight-field lines with its decimal value (null if invalid)."""
    lines = _utf8_loadable_lines(files).withColumn("parts", F.split("line", ";", -1))
    fields = (lines.where(F.size("parts") == 8)
                   .select("file_id", "line_no",
                           F.posexplode(F.slice("parts", 5, 4)).alias("pos", "text")))
    return fields.select("file_id", "line_no", (F.col("pos") + 5).cast("int").alias("field_no"),
                         "text", parse_locale_number("text").alias("value"))


def parse_feed_dates(files: DataFrame) -> DataFrame:
    """Each distinct leading field text with its day-first date (null if no real day)."""
    lines = _utf8_loadable_lines(files).where(~line_is_blank("line"))
    text = F.split("line", ";", 2)[0]
    return (lines.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("n_lines"))
                 .select("text", parse_dayfirst_date("text").alias("value"), "n_lines"))


def coerce_codes(files: DataFrame) -> DataFrame:
    """Each distinct second-field text coerced to an integer code, leniently."""
    parts = F.split("line", ";", -1)
    lines = _utf8_loadable_lines(files).where(F.size(parts) >= 2)
    return (lines.groupBy(parts[1].alias("text")).agg(F.count(F.lit(1)).alias("n_lines"))
                 .select("text", coerce_int("text").alias("code"), "n_lines"))


def feed_locator(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """The file URI of each run: trimmed base URI + yyyyMMdd + '.csv'."""
    distinct_runs = runs.dropDuplicates(["run_id"]).select("run_id", "feed", "ds")
    bases = feeds.select("feed", unicode_trim("base_uri").alias("base"))
    j = distinct_runs.join(bases, "feed", "left")
    uri = F.concat(F.col("base"), F.date_format("ds", "yyyyMMdd"), F.lit(".csv"))
    return j.select("run_id", "feed", "ds", uri.alias("uri"))


__all__ = [
    "annotate_files", "coerce_codes", "csv_rejects", "distinct_business_dates",
    "effective_feed_files", "exploded_lines", "feed_availability", "feed_locator",
    "filter_business_date", "is_loadable", "loadable_fetches", "locale_csv_scan",
    "parse_feed_dates", "parse_locale_numbers", "parsed_lines", "rejected_files",
    "skip_blank_payloads", "stage_row_counts", "stamp_lines", "RATES",
]
