"""Streaming jobs: any split into micro-batches, restarts and replays give the batch answer."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rateplane import tables as t
from rateplane.plans.warehouse import Warehouse
from rateplane.schemas import DIM_SCHEMA, FACT_COLUMNS, STAGING_SCHEMA
from rateplane.streaming import incremental as inc
from tests import brute_force as bf


def land_in_parts(df, order_col, n_parts, folder):
    """Writes ``df`` as ``n_parts`` Parquet files, in the order of an expression.

    File times are set in order so a file stream picks them up in that order.
    """
    ranked = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(F.expr(order_col), df.columns[0])))
    paths = []
    for part in range(1, n_parts + 1):
        path = os.path.join(folder, f"part-{part:03d}")
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        [pq] = [f for f in os.listdir(path) if f.endswith(".parquet")]
        paths.append(os.path.join(path, pq))
    return paths


def expose(paths, landing, start_time=1_700_000_000):
    os.makedirs(landing, exist_ok=True)
    for i, src in enumerate(paths):
        dst = os.path.join(landing, os.path.basename(os.path.dirname(src)) + ".parquet")
        if not os.path.exists(dst):
            os.link(src, dst)
            os.utime(dst, (start_time + i, start_time + i))


def rows(df):
    return [r.asDict() for r in df.collect()]


def counter(dicts, cols):
    return Counter(tuple(d[c] for c in cols) for d in dicts)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("arrival", ["fetched_at", "xxhash64(file_id)"], ids=["in order", "shuffled"])
def test_incremental_equals_batch_across_restart_and_replay(spark, folder, arrival):
    scratch = tempfile.mkdtemp(prefix="stream-")
    files = t.read_feed_files(spark, folder)
    parts = land_in_parts(files, arrival, 4, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    wh = Warehouse(spark, os.path.join(scratch, "warehouse")).import_tables(
        t.read_staging(spark, folder), t.read_fact(spark, folder), t.read_dimension(spark, folder))
    checkpoint = os.path.join(scratch, "checkpoint")

    expose(parts[:2], landing)
    inc.incremental_load(spark, landing, wh, checkpoint, max_files_per_trigger=1)
    # Restart from the saved progress with the rest of the files, plus a
    # second copy of an already applied file, which must change nothing.
    expose(parts[2:], landing)
    os.link(parts[1], os.path.join(landing, "replayed.parquet"))
    inc.incremental_load(spark, landing, wh, checkpoint, max_files_per_trigger=1)

    staging = rows(t.read_staging(spark, folder))
    final_staging = bf.staging_load(staging, rows(files))
    expected = bf.loaded_fact(rows(t.read_fact(spark, folder)), staging, rows(files))
    assert counter(rows(wh.fact()), FACT_COLUMNS) == counter(expected, FACT_COLUMNS)
    no_seq = [c for c in final_staging[0] if c != "seq"]
    assert counter(rows(wh.staging()), no_seq) == counter(final_staging, no_seq)


def test_streaming_daily_volume_counts_each_file_once(spark, folder):
    scratch = tempfile.mkdtemp(prefix="volume-")
    files = t.read_feed_files(spark, folder)
    parts = land_in_parts(files, "fetched_at", 3, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    expose(parts[:1], landing)
    args = (spark, landing, os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint"))
    inc.streaming_daily_volume(*args, max_files_per_trigger=1)
    expose(parts[1:], landing)
    os.link(parts[0], os.path.join(landing, "replayed.parquet"))
    got = inc.streaming_daily_volume(*args, max_files_per_trigger=1)

    expected = {}
    for f in rows(files):
        if not bf.is_loadable(f["http_status"], f["body"]):
            continue
        reason, _, good = bf.scan_file(f["body"])
        if reason:
            continue
        for _, fields in good:
            key = (f["feed"], fields["data_fechamento"])
            n, ids, last = expected.get(key, (0, set(), None))
            expected[key] = (n + 1, ids | {f["file_id"]}, max(last or f["fetched_at"], f["fetched_at"]))
    want = {k: (n, len(ids), last.replace(tzinfo=None)) for k, (n, ids, last) in expected.items()}
    have = {(r["feed"], r["data_fechamento"]): (r["n_lines"], r["n_files"], r["last_fetched_at"])
            for r in rows(got)}
    assert have == want


def test_streaming_fact_upsert_any_order(spark, folder):
    scratch = tempfile.mkdtemp(prefix="upsert-")
    staging = t.read_staging(spark, folder)
    parts = land_in_parts(staging, "seq", 3, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    # Newest rows arrive first: a later micro-batch must not overwrite them.
    expose(list(reversed(parts)), landing)
    os.link(parts[-1], os.path.join(landing, "zz-replayed.parquet"))
    wh = Warehouse(spark, os.path.join(scratch, "warehouse")).import_tables(
        spark.createDataFrame([], STAGING_SCHEMA), t.read_fact(spark, folder), spark.createDataFrame([], DIM_SCHEMA))
    got = inc.streaming_fact_upsert(spark, landing, wh, os.path.join(scratch, "checkpoint"),
                                    max_files_per_trigger=1)
    expected = bf.fact_upsert(rows(t.read_fact(spark, folder)), rows(staging))
    assert counter(rows(got), FACT_COLUMNS) == counter(expected, FACT_COLUMNS)
