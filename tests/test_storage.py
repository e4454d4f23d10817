"""Storage, numbering and parsing cases that once lost or repeated rows."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from rateplane.functions.numbering import number_in_order
from rateplane.functions.parsing import parse_code, parse_locale_number
from rateplane.plans import jobs
from rateplane.plans.warehouse import Warehouse, list_folders
from rateplane.schemas import FACT_COLUMNS
from rateplane.sources import jdbc
from rateplane.tables import read_fact, read_table


def test_numbers_are_consecutive_over_many_ranges(spark, tmp_path):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("other"))
    number_in_order(rows, ["key"], "n", buckets=8).write.parquet(str(tmp_path / "n"))
    found = spark.read.parquet(str(tmp_path / "n")).orderBy("key").select("n").toPandas()["n"]
    assert (found.to_numpy() == range(1, 200_001)).all()


def test_stray_carriage_returns_are_rejected(spark):
    rows = spark.createDataFrame([("1\r", "5,5\r"), ("220\n", "5\n"), ("220", "5,5")], "code string, rate string")
    found = rows.select(parse_code("code"), parse_locale_number("rate").cast("double")).collect()
    assert [tuple(r) for r in found] == [(None, None), (None, None), (220, 5.5)]


def test_a_failed_write_leaves_every_row_and_a_load_writes_only_its_dates(spark, sf001):
    fact = read_fact(spark, sf001)
    wh = Warehouse.fresh(spark, "storage-test").adopt(fact=fact)
    day = fact.agg(F.max("data_fechamento")).first()[0]
    one_day = fact.where(F.col("data_fechamento") == day).select(*FACT_COLUMNS)
    broken = one_day.withColumn("feed", F.when(F.raise_error(F.lit("made to fail")).isNull(), F.col("feed")))
    with pytest.raises(Exception, match="made to fail"):
        wh.overwrite_dates(broken, "fact")
    assert wh.fact().count() == fact.count()

    def refuse(rows):
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        wh.overwrite_dates(one_day.limit(1), "fact", check=refuse)
    assert wh.fact().count() == fact.count()
    wh.overwrite_dates(one_day.limit(1), "fact")
    assert wh.fact().count() == fact.count() - one_day.count() + 1
    load = list_folders(spark, wh.path("fact"))[-1]
    assert [n for n in list_folders(spark, f"{wh.path('fact')}/{load}") if n[0] != "_"] == [f"data_fechamento={day}"]


def test_streams_read_tables_in_folders(spark, sf001, tmp_path):
    for name in ("feed_files", "quotes_staged", "quote_facts"):
        read_table(spark, sf001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.streaming_daily_volume, jobs.streaming_fact_upsert):
        one, many = job(spark, sf001), job(spark, str(tmp_path))
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()


def test_jdbc_readers_never_hold_both_a_query_and_a_table(monkeypatch):
    seen = []

    class Reader:
        """Stands in for Spark's reader; no database is opened."""

        def __init__(self):
            self.held = {}

        def format(self, _):
            return self

        def options(self, **options):
            self.held |= options
            return self

        def load(self):
            seen.append(self.held)
            return self

        def first(self):
            return dt.date(2024, 1, 1), dt.date(2024, 2, 1)

    class Session:
        read = property(lambda self: Reader())

    jdbc.read_jdbc(Session(), f"jdbc:none:{uuid.uuid4().hex}", "facts", partition_column="day")
    assert [("query" in x, "dbtable" in x) for x in seen] == [(True, False), (False, True)]
    assert seen[1]["lowerBound"] == "2024-01-01"
