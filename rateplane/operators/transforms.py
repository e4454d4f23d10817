"""Row-shaping steps between staging and the warehouse tables."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateplane.functions.parsing import unicode_trim
from rateplane.schemas import CURRENCY_KEY, FACT_COLUMNS, TRACKED


def drop_invalid_keys(staging: DataFrame) -> DataFrame:
    """Rows without a currency code never reach the fact or the dimension."""
    return staging.where(F.col("moeda_codigo").isNotNull())


def project_fact(staging: DataFrame) -> DataFrame:
    """Staging rows shaped as fact rows; the staging timestamp is kept."""
    return drop_invalid_keys(staging).select(*FACT_COLUMNS)


def trimmed_attributes(staging: DataFrame) -> DataFrame:
    """Type and symbol without edge white space; interior text, case and nulls kept."""
    return staging.withColumns({c: unicode_trim(c) for c in TRACKED})


def project_dimension(staging: DataFrame) -> DataFrame:
    """Candidate dimension rows: one per distinct attribute set and business date."""
    rows = trimmed_attributes(drop_invalid_keys(staging))
    return (rows.select(*CURRENCY_KEY, *TRACKED, F.col("data_fechamento").alias("data_inicio"))
                .distinct()
                .withColumn("data_fim", F.lit(None).cast("date"))
                .withColumn("registro_ativo", F.lit(True)))


def distinct_dimension_rows(staging: DataFrame) -> DataFrame:
    """Distinct attribute sets per currency, with their first-seen position."""
    rows = trimmed_attributes(drop_invalid_keys(staging))
    return (rows.groupBy(*CURRENCY_KEY, *TRACKED)
                .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n_rows")))


def default_processing_time(batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Adds the load timestamp only when the column is absent; nulls stay null."""
    if "data_processamento" in batch.columns:
        return batch
    return batch.withColumn("data_processamento", F.lit(now).cast("timestamp_ntz"))


def stamp_processing_time(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """One processing time for the whole batch."""
    return rows.withColumn("data_processamento", F.lit(now).cast("timestamp_ntz"))
