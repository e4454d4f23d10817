"""Laws of the loads: reruns change nothing; one day's load touches only that day."""

import datetime as dt
from collections import Counter

import pytest

from rateplane import tables as t
from rateplane.operators import reports
from rateplane.plans import jobs, loads
from rateplane.plans.warehouse import Warehouse
from rateplane.schemas import DIM_COLUMNS, FACT_COLUMNS, STAGING_COLUMNS
from tests import brute_force as bf


def rows(df):
    return [r.asDict() for r in df.collect()]


def counter(dicts, cols):
    return Counter(tuple(d[c] for c in cols) for d in dicts)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def warehouse(spark, folder, name):
    return Warehouse.fresh(spark, name).adopt(t.read_staging(spark, folder), t.read_fact(spark, folder),
                                              t.read_dimension(spark, folder))


def test_warehouse_load_then_rerun_changes_nothing(spark, folder):
    wh = warehouse(spark, folder, "law-rerun")
    fact1 = rows(loads.warehouse_load(wh))
    dim1 = rows(wh.dimension())
    staging = rows(t.read_staging(spark, folder))
    assert counter(fact1, FACT_COLUMNS) == counter(bf.fact_upsert(rows(t.read_fact(spark, folder)), staging),
                                                   FACT_COLUMNS)
    assert counter(dim1, DIM_COLUMNS) == counter(bf.scd2_merge(rows(t.read_dimension(spark, folder)), staging),
                                                 DIM_COLUMNS)
    fact2 = rows(loads.warehouse_load(wh))
    assert counter(fact2, FACT_COLUMNS) == counter(fact1, FACT_COLUMNS)
    assert counter(rows(wh.dimension()), DIM_COLUMNS) == counter(dim1, DIM_COLUMNS)


def test_daily_load_touches_one_day_and_is_repeatable(spark, folder):
    files = t.read_feed_files(spark, folder)
    ds = jobs.latest_loadable_day(files)
    wh = warehouse(spark, folder, "law-daily")
    first = rows(loads.daily_load(wh, files, ds))
    staging_after = rows(wh.staging())
    fact_after = rows(wh.fact())

    day_files = [f for f in rows(files) if f["ds"] == ds]
    expected_staging = bf.staging_load(rows(t.read_staging(spark, folder)), day_files)
    no_seq = [c for c in STAGING_COLUMNS if c != "seq"]
    assert counter(staging_after, no_seq) == counter(expected_staging, no_seq)
    day_rows = [r for r in expected_staging if r["data_fechamento"] == ds]
    expected_fact = bf.fact_upsert(rows(t.read_fact(spark, folder)), day_rows)
    assert counter(fact_after, FACT_COLUMNS) == counter(expected_fact, FACT_COLUMNS)
    assert counter(first, FACT_COLUMNS) == counter([r for r in expected_fact if r["data_fechamento"] == ds],
                                                   FACT_COLUMNS)

    second = rows(loads.daily_load(wh, files, ds))
    assert counter(second, FACT_COLUMNS) == counter(first, FACT_COLUMNS)
    assert counter(rows(wh.staging()), STAGING_COLUMNS) == counter(staging_after, STAGING_COLUMNS)
    assert counter(rows(wh.fact()), FACT_COLUMNS) == counter(fact_after, FACT_COLUMNS)


def test_missing_day_loads_nothing(spark, folder):
    files = t.read_feed_files(spark, folder)
    wh = warehouse(spark, folder, "law-missing")
    before = rows(t.read_fact(spark, folder))
    got = rows(loads.daily_load(wh, files, dt.date(1999, 1, 1)))
    assert got == []
    assert counter(rows(wh.fact()), FACT_COLUMNS) == counter(before, FACT_COLUMNS)


def test_results_do_not_depend_on_partition_count(spark, folder):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(jobs.dimension_rebuild(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(jobs.dimension_rebuild(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert counter(one, DIM_COLUMNS) == counter(many, DIM_COLUMNS)


def test_invalid_fact_is_not_written(spark, folder):
    wh = warehouse(spark, folder, "law-check")
    fact = t.read_fact(spark, folder)
    doubled = fact.unionByName(fact.limit(1))
    with pytest.raises(loads.ConstraintError):
        wh.overwrite_dates(doubled, "fact", check=loads.check_fact_keys)
    assert counter(rows(wh.fact()), FACT_COLUMNS) == counter(rows(fact), FACT_COLUMNS)


def test_correlations_ignore_scale_and_need_shared_dates(spark):
    """Made-up rates: code 2 is code 1 times 7, code 3 mirrors it, code 4 never moves, code 5 has other dates, code 6 few."""
    import random
    r = random.Random(5)
    day, rate, rows = dt.date(2024, 1, 1), 2.0, []
    for i in range(60):
        rate *= r.uniform(0.9, 1.1)
        at = day + dt.timedelta(days=i)
        for code, value in ((1, rate), (2, rate * 7), (3, 1 / rate), (4, 3.0)):
            rows.append(("F", at, code, value))
        if i % 2:
            rows.append(("F", at, 5, rate))
        if i < 20:
            rows.append(("F", at, 6, rate))
    rows += [("G", day, 1, 1.0), ("F", day - dt.timedelta(days=1), 1, 0.0), ("F", day - dt.timedelta(days=2), 1, None)]
    fact = spark.createDataFrame(rows, "feed string, data_fechamento date, moeda_codigo int, taxa_venda double")
    found = {(r[1], r[2]): (r[3], r[4] if r[4] is None else round(r[4], 9)) for r in reports.currency_correlations(fact).collect()}
    assert found == {(1, 2): (59, 1.0), (1, 3): (59, -1.0), (2, 3): (59, -1.0), (1, 4): (59, None), (2, 4): (59, None), (3, 4): (59, None)}
    assert reports.currency_correlations(fact.limit(0)).count() == 0
