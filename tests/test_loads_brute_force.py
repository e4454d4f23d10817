"""Set-based Spark loads against literal row-by-row loops on the given tables."""

import os
from collections import Counter

import pytest

from rateplane import tables as t
from rateplane.plans import jobs
from rateplane.plans.loads import run_daily
from rateplane.plans.warehouse import Warehouse
from rateplane.schemas import DIM_COLUMNS, FACT_COLUMNS, STAGING_COLUMNS
from rateplane.streaming.incremental import incremental_load
from tests import brute_force as bf

DATA = ["sf001", "odd"]


def rows(df, cols=None):
    return [r.asDict() for r in (df.select(*cols) if cols else df).collect()]


def as_counter(dicts, cols):
    return Counter(tuple(d[c] for c in cols) for d in dicts)


@pytest.fixture(params=DATA)
def folder(request):
    return request.getfixturevalue(request.param)


def test_csv_scan_and_rejects(spark, folder):
    files = rows(t.read_feed_files(spark, folder))
    expected_lines, expected_rejects = Counter(), {}
    for f in files:
        if not bf.is_loadable(f["http_status"], f["body"]):
            continue
        reason, bad, good = bf.scan_file(f["body"])
        if reason:
            expected_rejects[f["file_id"]] = (reason, bad)
        for line_no, fields in good:
            expected_lines[(f["file_id"], line_no, *[fields[c] for c in
                            ["data_fechamento", "moeda_codigo", "moeda_tipo", "moeda_descricao", *bf.RATES]])] += 1
    got = jobs.locale_csv_scan(spark, folder)
    cols = ["file_id", "line_no", "data_fechamento", "moeda_codigo", "moeda_tipo", "moeda_descricao", *bf.RATES]
    assert as_counter(rows(got), cols) == expected_lines
    rejects = {r["file_id"]: (r["reason"], r["line_no"]) for r in rows(jobs.csv_rejects(spark, folder))}
    assert rejects == expected_rejects


def test_staging_load_matches_file_by_file(spark, folder):
    staging = rows(t.read_staging(spark, folder))
    files = rows(t.read_feed_files(spark, folder))
    expected = bf.staging_load(staging, files)
    got = rows(jobs.staging_load(spark, folder))
    no_seq = [c for c in STAGING_COLUMNS if c != "seq"]
    assert as_counter(got, no_seq) == as_counter(expected, no_seq)
    old_max = max(r["seq"] for r in staging)
    new = [r for r in got if r["seq"] > old_max]
    # New seqs follow the brute-force order (fetch order, then line order).
    exp_new = sorted((r for r in expected if r["seq"] > old_max), key=lambda r: r["seq"])
    assert [tuple(r[c] for c in no_seq) for r in sorted(new, key=lambda r: r["seq"])] == \
        [tuple(r[c] for c in no_seq) for r in exp_new]
    assert len({r["seq"] for r in new}) == len(new)


def test_backfill_fact_and_dimension(spark, folder):
    staging = rows(t.read_staging(spark, folder))
    files = rows(t.read_feed_files(spark, folder))
    expected_fact = bf.loaded_fact(rows(t.read_fact(spark, folder)), staging, files)
    got = rows(jobs.backfill_load(spark, folder))
    assert as_counter(got, FACT_COLUMNS) == as_counter(expected_fact, FACT_COLUMNS)


def test_warehouse_load_dimension(spark, folder):
    staging = rows(t.read_staging(spark, folder))
    dim = rows(t.read_dimension(spark, folder))
    expected = bf.scd2_merge(dim, staging)
    got = rows(jobs.scd2_merge(spark, folder))
    cols = ["moeda_id", "feed", "moeda_codigo", "moeda_tipo", "moeda_descricao", "data_inicio", "data_fim",
            "registro_ativo"]
    assert as_counter(got, cols) == as_counter(expected, cols)


def test_fact_upsert_matches(spark, folder):
    expected = bf.fact_upsert(rows(t.read_fact(spark, folder)), rows(t.read_staging(spark, folder)))
    got = rows(jobs.fact_upsert(spark, folder))
    assert as_counter(got, FACT_COLUMNS) == as_counter(expected, FACT_COLUMNS)


def test_dimension_rebuild_matches(spark, folder):
    expected = bf.scd2_merge([], rows(t.read_staging(spark, folder)))
    got = rows(jobs.dimension_rebuild(spark, folder))
    cols = ["moeda_id", "feed", "moeda_codigo", "moeda_tipo", "moeda_descricao", "data_inicio", "data_fim",
            "registro_ativo"]
    assert as_counter(got, cols) == as_counter(expected, cols)


def test_sequence_replay_matches(spark, folder):
    expected = bf.sequence_replay(rows(t.read_staging(spark, folder)))
    got = rows(jobs.scd2_sequence_replay(spark, folder))
    cols = list(expected[0].keys())
    assert as_counter(got, cols) == as_counter(expected, cols)


def test_replay_per_run_matches(spark, folder):
    expected = bf.replay_per_run(rows(t.read_load_runs(spark, folder)), rows(t.read_staging(spark, folder)))
    got = rows(jobs.dimension_replay_per_run(spark, folder))
    cols = list(expected[0].keys())
    assert as_counter(got, cols) == as_counter(expected, cols)


def test_a_scheduled_day_may_run_twice(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    files = t.read_feed_files(spark, folder)
    day = jobs.latest_loadable_day(files)
    staged = bf.staging_load([], [f for f in rows(files) if f["ds"] == day])
    expected = as_counter(bf.fact_upsert([], [r for r in staged if r["data_fechamento"] == day]), FACT_COLUMNS)
    versions = []
    for _ in range(2):
        got = run_daily(spark, str(tmp_path), f"{folder}/feed_files.parquet", day)
        assert as_counter(rows(got), FACT_COLUMNS) == expected
        versions.append(as_counter(rows(Warehouse(spark, str(tmp_path)).dimension()), DIM_COLUMNS))
    assert versions[0] == versions[1] and versions[0]


def test_incremental_load_merges_the_dimension(spark, folder):
    wh = Warehouse.fresh(spark, "incremental-test").adopt(
        t.read_staging(spark, folder), t.read_fact(spark, folder), t.read_dimension(spark, folder))
    incremental_load(spark, t.stream_path(folder, "feed_files"), wh, wh.path("_stream_checkpoint"))
    staging = bf.staging_load(rows(t.read_staging(spark, folder)), rows(t.read_feed_files(spark, folder)))
    expected = bf.scd2_merge(rows(t.read_dimension(spark, folder)), staging)
    assert as_counter(rows(wh.dimension()), DIM_COLUMNS) == as_counter(expected, DIM_COLUMNS)
