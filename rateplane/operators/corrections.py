"""What corrected files changed, and every rate that a quotation ever had.

Publications of a day follow one another: what staging held, then each accepted file by the time of its fetch. Their rows are
first reduced to one for each currency, so repeated lines of a busy currency never meet in one group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateplane.operators.transforms import drop_invalid_keys
from rateplane.schemas import FACT_KEY, RATES
from rateplane.sources.feed_files import filter_business_date, stamp_lines

_DAY = ["feed", "data_fechamento"]


def last_lines(lines: DataFrame) -> DataFrame:
    """The last line of each file for each key, stamped with its load's processing time."""
    last = F.max_by(F.struct(*RATES), "line_no")
    rows = lines.groupBy(*FACT_KEY, "fetched_at", "file_id").agg(last.alias("_rates"))
    return stamp_lines(rows)


def feed_corrections(lines: DataFrame, staging: DataFrame) -> DataFrame:
    """Currencies that a file added, dropped or gave new rates, against the publication of its day just before.

    ``lines`` are those of accepted files, with their fetch times. Lines dated another day are no part of a publication. Each
    publication's rows are sent to the one after it, where old and new rates of a currency meet.
    """
    published = last_lines(filter_business_date(lines)).select(*FACT_KEY, "fetched_at", "file_id", "_rates")
    days = published.select(*_DAY).distinct()
    staged = (drop_invalid_keys(staging).join(days, _DAY, "left_semi")
              .groupBy(*FACT_KEY).agg(F.max_by(F.struct(*RATES), "seq").alias("_rates"))
              .withColumns({"fetched_at": F.lit(None).cast("timestamp"), "file_id": F.lit(None).cast("bigint")}))
    quotes = published.unionByName(staged)
    publications = quotes.select(*_DAY, "fetched_at", "file_id").distinct()
    in_order = Window.partitionBy(*_DAY).orderBy(F.col("fetched_at").asc_nulls_first(), "file_id")
    chain = publications.select(*_DAY, "file_id", F.lead("file_id").over(in_order).alias("_next"), (F.row_number().over(in_order) > 1).alias("_follows"))
    # Staging has no file, so the join must take nulls as equal.
    linked = quotes.alias("q").join(
        chain.alias("c"), (F.col("q.feed") == F.col("c.feed")) & (F.col("q.data_fechamento") == F.col("c.data_fechamento"))
        & F.col("q.file_id").eqNullSafe(F.col("c.file_id"))).select("q.*", "_next", "_follows")
    none = F.lit(None).cast(quotes.schema["_rates"].dataType)
    new = linked.where("_follows").select(*FACT_KEY, "file_id", none.alias("_old"), F.col("_rates").alias("_new"))
    old = linked.where("_next is not null").select(*FACT_KEY, F.col("_next").alias("file_id"), F.col("_rates").alias("_old"), none.alias("_new"))
    met = new.unionByName(old).groupBy(*FACT_KEY, "file_id").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "dropped").otherwise("changed")
    return met.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        "file_id", "feed", F.col("data_fechamento").alias("ds"), "moeda_codigo", change.alias("change"),
        *[F.col(f"_{side}.{c}").alias(f"{side}_{c}") for c in RATES for side in ("old", "new")])


def rate_history(lines: DataFrame, staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Every version of a quotation's rates, with the times when it was loaded and replaced.

    The writes of a key are its fact row, its staging rows by seq (those of one load count once) and the last line for it in
    each accepted file. Neighbouring writes of equal rates are one version.
    """
    rates = F.struct(*RATES).alias("_rates")
    stored = fact.select(*FACT_KEY, "data_processamento", rates, F.struct(
        F.lit(0).alias("source"), F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("bigint").alias("id")).alias("_order"))
    staged = (drop_invalid_keys(staging).groupBy(*FACT_KEY, "data_processamento")
              .agg(F.max_by(F.struct(*RATES), "seq").alias("_rates"), F.max("seq").alias("_seq"))
              .select(*FACT_KEY, "data_processamento", "_rates", F.struct(
                  F.lit(1).alias("source"), F.lit(None).cast("timestamp").alias("at"), F.col("_seq").alias("id")).alias("_order")))
    landed = last_lines(lines).select(*FACT_KEY, "data_processamento", "_rates", F.struct(
        F.lit(2).alias("source"), F.col("fetched_at").alias("at"), F.col("file_id").alias("id")).alias("_order"))
    writes = stored.where("moeda_codigo is not null").unionByName(staged).unionByName(landed)
    in_order = Window.partitionBy(*FACT_KEY).orderBy("_order")
    first = F.row_number().over(in_order) == 1
    changes = writes.withColumn("_opens", first | ~F.col("_rates").eqNullSafe(F.lag("_rates").over(in_order))).where("_opens")
    return changes.select(
        *FACT_KEY, F.row_number().over(in_order).alias("version"), "_rates.*", F.col("data_processamento").alias("loaded_at"),
        F.lead("data_processamento").over(in_order).alias("replaced_at"))
