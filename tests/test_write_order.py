"""Corrections, late files and interrupted loads: the last fetch decides, not the last arrival. The files are made up here."""

import datetime as dt
import itertools

import pytest

from rateplane.plans import loads
from rateplane.plans.warehouse import Warehouse
from rateplane.schemas import FACT_SCHEMA, FEED_FILES_SCHEMA, STAGING_SCHEMA

DAY = dt.date(2025, 3, 4)


def fetch(file_id, hour, lines, day=DAY):
    body = "\n".join(f"{date};{code:03d};A;X{code};{rate};{rate};1,0;1,0" for date, code, rate in lines)
    return (file_id, file_id, "F", day, "uri", 200, dt.datetime(2025, 3, 5, hour), bytearray(body.encode()))


TODAY, BEFORE = "04/03/2025", "03/03/2025"
FILES = [
    fetch(1, 8, [(TODAY, 1, "1,1"), (TODAY, 2, "2,1"), (TODAY, 5, "5,1"), (TODAY, 5, "5,2")]),
    # A correction drops code 2 and brings a line of the day before.
    fetch(2, 9, [(TODAY, 1, "1,2"), (BEFORE, 3, "3,2")]),
    fetch(3, 10, [(BEFORE, 3, "3,3"), (BEFORE, 4, "4,3")], day=DAY - dt.timedelta(days=1)),
]
FACT = {(4, 1): "1.2", (4, 2): "2.1", (4, 5): "5.2", (4, 9): "9.9", (4, 8): "8.8", (3, 3): "3.3", (3, 4): "4.3"}
STAGING = {(4, 1): "1.2", (3, 3): "3.3", (3, 4): "4.3"}


@pytest.fixture
def wh(spark):
    """Code 9 is only in the fact, code 8 in staging, from where the first file removes it."""
    def row(code, rate, *more):
        return [DAY, code, *more, *[rate] * 4, dt.datetime(2025, 3, 4)]
    staging = spark.createDataFrame([(1, "F", *row(8, None, "A", "X8")), (2, "F", *row(8, None, "A", "X8"))], STAGING_SCHEMA)
    rates = {c: "cast(8.8 as decimal(15,6))" for c in ("taxa_compra", "taxa_venda")}
    fact = spark.createDataFrame([("F", *row(9, None)), ("F", *row(8, None))], FACT_SCHEMA)
    from pyspark.sql import functions as F
    fact = fact.withColumns({c: F.lit("9.9").cast("decimal(15,6)") for c in rates})
    return Warehouse.fresh(spark, "write-order").adopt(staging.withColumns({c: F.expr(e) for c, e in rates.items()}), fact).create_tables()


def found(rows):
    return {(r["data_fechamento"].day, r["moeda_codigo"]): f"{r['taxa_venda']:.1f}" for r in rows.collect()}


def test_a_dropped_code_keeps_its_last_values(spark, wh):
    files = spark.createDataFrame(FILES, FEED_FILES_SCHEMA)
    assert found(loads.backfill_load(wh, files)) == FACT
    assert found(wh.staging()) == STAGING
    assert found(loads.backfill_load(wh, files)) == FACT


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_arrival_order_makes_no_difference(spark, wh, order):
    for first, i in zip(itertools.chain([True], itertools.repeat(False)), order, strict=False):
        loads.apply_files(wh, spark.createDataFrame([FILES[i]], FEED_FILES_SCHEMA), all_staging=first)
    assert found(wh.fact()) == FACT
    assert found(wh.staging()) == STAGING


@pytest.mark.parametrize("step", ["write_staging", "merge_dimension", "record_loaded"])
def test_a_load_cut_short_is_done_again(spark, wh, monkeypatch, step):
    def fail(*_):
        raise RuntimeError("made to fail")

    files = spark.createDataFrame(FILES, FEED_FILES_SCHEMA)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="made to fail"):
        patched.setattr(loads, step, fail)
        loads.apply_files(wh, files, all_staging=True)
    loads.apply_files(wh, files, all_staging=True)
    assert found(wh.fact()) == FACT
    assert wh.staging().count() == len(STAGING)
