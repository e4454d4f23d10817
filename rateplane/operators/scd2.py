"""The SCD2 currency dimension: one row per version of a currency's attributes.

A version is open (``registro_ativo`` true, ``data_fim`` null) until a later
business date brings different attributes; it then closes the day before
(``data_fim`` inclusive) and a new version opens.  Closed versions never reopen.

Everything is set-based: the batch is reduced to one row per (currency, date)
with partial aggregation, and each currency's dates are walked with ``lag`` and
``lead`` over a window partitioned by the currency.  A window group holds at
most one row per business date of one currency, so a currency that is quoted
many times a day (intraday bulletins) does not make a hot partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateplane.functions.clock import local_wall_clock, previous_day, truncate_to_day
from rateplane.functions.numbering import number_in_order
from rateplane.operators.transforms import drop_invalid_keys, trimmed_attributes
from rateplane.schemas import CURRENCY_KEY, DIM_COLUMNS, DIM_SCHEMA, TRACKED


def _differs_from_previous(order: list) -> Column:
    w = Window.partitionBy(*CURRENCY_KEY).orderBy(*order)
    first = F.row_number().over(w) == 1
    same = F.lag("moeda_tipo").over(w).eqNullSafe(F.col("moeda_tipo")) & \
        F.lag("moeda_descricao").over(w).eqNullSafe(F.col("moeda_descricao"))
    return first | ~same


def _next_start(order: list, start: str = "data_inicio") -> Column:
    return F.lead(start).over(Window.partitionBy(*CURRENCY_KEY).orderBy(*order))


def empty_dimension(spark) -> DataFrame:
    return spark.createDataFrame([], DIM_SCHEMA)


def dimension_batch(staging: DataFrame) -> DataFrame:
    """One row per (feed, code, business date): trimmed attributes of the highest seq."""
    rows = trimmed_attributes(drop_invalid_keys(staging))
    last = F.max_by(F.struct("seq", *TRACKED), "seq")
    return (rows.groupBy(*CURRENCY_KEY, "data_fechamento").agg(last.alias("r"))
                .select(*CURRENCY_KEY, "data_fechamento", F.col("r.seq").alias("seq"),
                        *[F.col(f"r.{c}").alias(c) for c in TRACKED]))


def current_versions(dim: DataFrame) -> DataFrame:
    """Active rows of the dimension, every column unchanged."""
    return dim.where(F.col("registro_ativo"))


def open_versions(dim: DataFrame) -> DataFrame:
    """The version a merge compares with: per currency, the active row with the
    greatest ``data_inicio`` (then the greatest id)."""
    w = Window.partitionBy(*CURRENCY_KEY).orderBy(F.col("data_inicio").desc(), F.col("moeda_id").desc())
    return (current_versions(dim).withColumn("_rn", F.row_number().over(w))
                                 .where(F.col("_rn") == 1).drop("_rn"))


class MergePlan:
    """The outcome of merging a batch into a dimension, as lazy DataFrames.

    ``expired``: open versions that close, with their new ``data_fim``.
    ``opened``: new versions without ids (``opening_seq`` is the staging row
    that opened each).  ``skipped``: batch rows dated before their currency's
    open version, which a merge does not apply.
    """

    def __init__(self, dim: DataFrame, batch: DataFrame):
        self.dim = dim
        opened_now = open_versions(dim)
        starts = opened_now.select(*CURRENCY_KEY, F.col("data_inicio").alias("_open_start"))
        b = batch.join(starts, CURRENCY_KEY, "left")
        self.skipped = b.where(F.col("data_fechamento") < F.col("_open_start")).drop("_open_start")
        applied = (b.where(F.col("_open_start").isNull()
                           | (F.col("data_fechamento") >= F.col("_open_start")))
                    .select(*CURRENCY_KEY, *TRACKED, F.col("data_fechamento").alias("data_inicio"),
                            F.col("seq").alias("opening_seq"), F.lit(1).alias("_ord"),
                            F.lit(None).cast("bigint").alias("moeda_id")))
        current = opened_now.select(*CURRENCY_KEY, *TRACKED, "data_inicio",
                                    F.lit(None).cast("bigint").alias("opening_seq"),
                                    F.lit(0).alias("_ord"), "moeda_id")
        order = ["data_inicio", "_ord"]
        walked = current.unionByName(applied).withColumn("_kept", _differs_from_previous(order))
        kept = walked.where((F.col("_ord") == 0) | F.col("_kept"))
        timeline = kept.withColumn("_next", _next_start(order))
        closes = previous_day("_next")
        self.expired = (timeline.where((F.col("_ord") == 0) & F.col("_next").isNotNull())
                                .select("moeda_id", F.col("_next").alias("_next")))
        self.opened = timeline.where(F.col("_ord") == 1).select(
            *CURRENCY_KEY, *TRACKED, "data_inicio", closes.alias("data_fim"),
            F.col("_next").isNull().alias("registro_ativo"), "opening_seq")

    def expired_rows(self) -> DataFrame:
        """Closed versions: every column as before except the end date and flag."""
        j = self.dim.join(self.expired, "moeda_id")
        return j.select(*[previous_day("_next").alias("data_fim") if c == "data_fim"
                          else F.lit(False).alias("registro_ativo") if c == "registro_ativo"
                          else F.col(c) for c in DIM_COLUMNS])

    def with_ids(self) -> DataFrame:
        """New versions numbered after the greatest existing id, in order of
        (data_inicio, opening seq); the same input always gets the same ids."""
        max_id = self.dim.select(F.coalesce(F.max("moeda_id"), F.lit(0)).cast("bigint")).scalar()
        return number_in_order(self.opened, ["data_inicio", "opening_seq", *CURRENCY_KEY],
                               "moeda_id", start=max_id)

    def merged(self) -> DataFrame:
        """The whole new dimension: untouched rows, closed rows and new versions."""
        untouched = self.dim.join(self.expired.select("moeda_id"), "moeda_id", "left_anti")
        new = self.with_ids().select(*DIM_COLUMNS)
        return untouched.select(*DIM_COLUMNS).unionByName(self.expired_rows()).unionByName(new)


def scd2_merge(dim: DataFrame, staging: DataFrame) -> DataFrame:
    return MergePlan(dim, dimension_batch(staging)).merged()


def scd2_expire(dim: DataFrame, staging: DataFrame) -> DataFrame:
    return MergePlan(dim, dimension_batch(staging)).expired_rows()


def scd2_new_versions(dim: DataFrame, staging: DataFrame) -> DataFrame:
    return MergePlan(dim, dimension_batch(staging)).opened.drop("opening_seq")


def assign_surrogate_keys(dim: DataFrame, staging: DataFrame) -> DataFrame:
    ids = MergePlan(dim, dimension_batch(staging)).with_ids()
    return ids.select(*CURRENCY_KEY, "data_inicio", "opening_seq", "moeda_id")


def dimension_rebuild(staging: DataFrame) -> DataFrame:
    """The whole dimension from staging history, as if loaded day by day from empty."""
    return scd2_merge(empty_dimension(staging.sparkSession), staging)


def one_active_id(dim: DataFrame) -> DataFrame:
    """The id a lookup by (currency, attributes) returns: the smallest active one."""
    return (current_versions(dim).groupBy(*CURRENCY_KEY, *TRACKED)
            .agg(F.min("moeda_id").alias("moeda_id"), F.count(F.lit(1)).alias("n_matches")))


def staging_attribute_sets(staging: DataFrame) -> DataFrame:
    return trimmed_attributes(drop_invalid_keys(staging)).select(*CURRENCY_KEY, *TRACKED).distinct()


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    cond = [left[c] == right[c] for c in CURRENCY_KEY] + [left[c].eqNullSafe(right[c]) for c in TRACKED]
    return left.join(right, cond, how)


def currency_key_map(merged_dim: DataFrame, staging: DataFrame) -> DataFrame:
    """Each distinct staging attribute set with its active id after the merge.

    Sets that are no longer current resolve to null and are the ones to report.
    """
    sets = staging_attribute_sets(staging).alias("s")
    ids = one_active_id(merged_dim).alias("d")
    j = _null_safe_join(sets, ids, "left")
    return j.select(*[F.col(f"s.{c}") for c in (*CURRENCY_KEY, *TRACKED)], F.col("d.moeda_id"))


def attributes_changed(dim: DataFrame, staging: DataFrame) -> DataFrame:
    """Whether each distinct staging attribute set differs from its open version."""
    sets = staging_attribute_sets(staging)
    opened = open_versions(dim).select(
        *CURRENCY_KEY, F.col("moeda_tipo").alias("_tipo"),
        F.col("moeda_descricao").alias("_descricao"), F.lit(True).alias("_has_open"))
    j = sets.join(opened, CURRENCY_KEY, "left")
    same = F.col("moeda_tipo").eqNullSafe(F.col("_tipo")) & \
        F.col("moeda_descricao").eqNullSafe(F.col("_descricao"))
    changed = F.col("_has_open").isNull() | ~same
    return j.select(*CURRENCY_KEY, *TRACKED, changed.alias("changed"))


def scd2_sequence_replay(staging: DataFrame) -> DataFrame:
    """Every distinct attribute set applied in order, same-day conflicts included.

    Within a date, sets apply in order of their smallest seq that date, so two
    sets for one code on one day give two versions, the first closing before it
    opened.
    """
    rows = trimmed_attributes(drop_invalid_keys(staging))
    events = (rows.groupBy(*CURRENCY_KEY, "data_fechamento", *TRACKED)
                  .agg(F.min("seq").alias("opening_seq"))
                  .withColumnRenamed("data_fechamento", "data_inicio"))
    return _versions_from_events(events, ["data_inicio", "opening_seq"])


def dimension_replay_per_run(runs: DataFrame, staging: DataFrame) -> DataFrame:
    """The dimension as the scheduled runs built it, one run after another.

    Each run applies its feed day's distinct attribute sets (in order of their
    smallest seq) with the run's São Paulo calendar date as the effective date.
    """
    distinct_runs = runs.dropDuplicates(["run_id"]).select(
        "run_id", "feed", "ds", "run_at",
        truncate_to_day(local_wall_clock("run_at")).alias("data_inicio"))
    rows = trimmed_attributes(drop_invalid_keys(staging))
    sets = (rows.groupBy("feed", "data_fechamento", "moeda_codigo", *TRACKED)
                .agg(F.min("seq").alias("opening_seq")))
    events = distinct_runs.join(sets, (distinct_runs.feed == sets.feed)
                                & (distinct_runs.ds == sets.data_fechamento)).select(
        distinct_runs.feed, "moeda_codigo", *TRACKED, "data_inicio", "run_at", "run_id", "opening_seq")
    return _versions_from_events(events, ["run_at", "run_id", "opening_seq"])


def _versions_from_events(events: DataFrame, order: list) -> DataFrame:
    kept = events.withColumn("_kept", _differs_from_previous(order)).where(F.col("_kept"))
    timeline = kept.withColumn("_next", _next_start(order))
    versions = timeline.select(*CURRENCY_KEY, *TRACKED, "data_inicio",
                               previous_day("_next").alias("data_fim"),
                               F.col("_next").isNull().alias("registro_ativo"),
                               *[c for c in order if c != "data_inicio"])
    numbered = number_in_order(versions, [*order, *CURRENCY_KEY], "moeda_id")
    return numbered.select(*DIM_COLUMNS)


# Texts that a null attribute turns into when it goes through text conversion.
NULL_TEXTS = ["None", "nan"]
def _forever() -> Column:
    return F.lit("9999-12-31").cast("date")


def scd2_integrity(dim: DataFrame) -> DataFrame:
    """Every (rule, moeda_id) that breaks an SCD2 law; a clean dimension gives none.

    Overlaps are found with a sweep over each currency's intervals in start
    order (running maximum end before a row, next start after it), never by
    pairing rows.
    """
    key_w = Window.partitionBy(*CURRENCY_KEY)
    active = F.col("registro_ativo")
    flagged = dim.withColumn("_n_active", F.count_if(active).over(key_w))
    simple = flagged.select(
        "moeda_id",
        F.array_compact(F.array(
            F.when(active & (F.col("_n_active") > 1), F.lit("multiple_active")),
            F.when(F.col("data_fim").isNull() & ~active, F.lit("open_inactive")),
            F.when(F.col("data_fim").isNotNull() & active, F.lit("closed_active")),
            F.when(F.col("data_fim") < F.col("data_inicio"), F.lit("empty_interval")),
            F.when(F.col("moeda_tipo").isin(NULL_TEXTS) | F.col("moeda_descricao").isin(NULL_TEXTS),
                   F.lit("null_text")),
        )).alias("rules"))
    simple_rows = simple.select(F.explode("rules").alias("rule"), "moeda_id")
    end = F.coalesce(F.col("data_fim"), _forever())
    spans = dim.where(F.col("data_fim").isNull() | (F.col("data_fim") >= F.col("data_inicio")))
    order_w = Window.partitionBy(*CURRENCY_KEY).orderBy("data_inicio", "moeda_id")
    swept = spans.select(
        "moeda_id", "data_inicio", end.alias("_end"),
        F.max(end).over(order_w.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_end"),
        F.lead("data_inicio").over(order_w).alias("_next_start"))
    overlap = swept.where((F.col("_prev_end") >= F.col("data_inicio"))
                          | (F.col("_next_start") <= F.col("_end")))
    overlap_rows = overlap.select(F.lit("overlap").alias("rule"), "moeda_id")
    return simple_rows.unionByName(overlap_rows).distinct()
