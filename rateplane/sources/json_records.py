"""JSON records for hand-off between systems.

Records keep nulls as JSON null (never omitted).  Dates travel as epoch
milliseconds (a date at midnight, a wall-clock timestamp read as UTC); on the
way back a date may be epoch milliseconds or ISO text, and anything else
becomes null instead of failing the load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateplane.functions.clock import date_epoch_millis, millis_to_wall_clock, wall_clock_epoch_millis
from rateplane.schemas import FACT_COLUMNS, FACT_KEY, RATE_TYPE, RATES

# Fact fields as they travel in JSON; dates are read as raw JSON text so that
# numbers (epoch milliseconds) and ISO strings can be told apart.
FACT_JSON_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("data_fechamento", T.StringType()),
    T.StructField("moeda_codigo", T.IntegerType()),
    *[T.StructField(c, RATE_TYPE) for c in RATES],
    T.StructField("data_processamento", T.StringType()),
])

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def fact_records_to_json(fact: DataFrame) -> DataFrame:
    """(key columns, json) with every fact column as a member, nulls kept."""
    record = F.struct(
        "feed", date_epoch_millis("data_fechamento").alias("data_fechamento"), "moeda_codigo",
        *RATES, wall_clock_epoch_millis("data_processamento").alias("data_processamento"))
    return fact.select(*FACT_KEY, F.to_json(record, _JSON_OPTIONS).alias("json"))


def write_fact_json(fact: DataFrame, path: str) -> None:
    """Writes fact rows as JSON lines with epoch-millisecond dates."""
    fact_records_to_json(fact).select("json").write.mode("overwrite").text(path)


def _epoch_or_iso(text, to_date: bool):
    """Digits (optionally signed) are epoch milliseconds; other text is ISO."""
    c = F.col(text)
    as_number = F.when(c.rlike(r"^-?[0-9]+$"), millis_to_wall_clock(c.try_cast("bigint")))
    if to_date:
        iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), c.try_cast("timestamp_ntz"))
        return F.coalesce(as_number, iso).cast("date")
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), c.try_cast("timestamp_ntz"))
    return F.coalesce(as_number, iso)


def fact_records_from_json(records: DataFrame, column: str = "json") -> DataFrame:
    """Typed fact rows from JSON text records; bad dates become null."""
    parsed = records.select(F.from_json(F.col(column), FACT_JSON_SCHEMA,
                                        {"mode": "PERMISSIVE"}).alias("r")).select("r.*")
    return parsed.select(
        "feed", _epoch_or_iso("data_fechamento", True).alias("data_fechamento"), "moeda_codigo",
        *RATES, _epoch_or_iso("data_processamento", False).alias("data_processamento")
    ).select(*FACT_COLUMNS)


def read_fact_json(spark, path: str) -> DataFrame:
    return fact_records_from_json(spark.read.text(path).withColumnRenamed("value", "json"))
