"""Steps of the dimension merge, and lookups in it, against a row-by-row walk."""

from collections import Counter

import pytest

from rateplane import tables as t
from rateplane.plans import jobs
from rateplane.plans.warehouse import list_folders, shared_folder
from rateplane.schemas import CURRENCY_KEY, DIM_COLUMNS, TRACKED
from tests import brute_force as bf


class Walked:
    """A folder's dimension before and after all of staging is merged row by row."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.dim = [r.asDict() for r in t.read_dimension(spark, folder).collect()]
        self.staging = [r.asDict() for r in t.read_staging(spark, folder).collect()]
        self.merged = bf.scd2_merge(self.dim, self.staging)
        self.opened = self.merged[len(self.dim):]
        self.sets = {(r["feed"], r["moeda_codigo"], *((r[c] or "").strip() if r[c] is not None else None for c in TRACKED))
                     for r in self.staging if r["moeda_codigo"] is not None}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def walked(request, spark):
    return Walked(spark, request.getfixturevalue(request.param))


def counted(rows, columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


def test_expired_versions(spark, walked):
    closed = [new for old, new in zip(walked.dim, walked.merged) if old != new]
    assert counted(jobs.scd2_expire(spark, walked.folder).collect(), DIM_COLUMNS) == counted(closed, DIM_COLUMNS)


def test_new_versions_and_their_ids(spark, walked):
    columns = [c for c in DIM_COLUMNS if c != "moeda_id"]
    assert counted(jobs.scd2_new_versions(spark, walked.folder).collect(), columns) == counted(walked.opened, columns)
    seqs = {}
    for r in walked.staging:
        key = r["feed"], r["moeda_codigo"], r["data_fechamento"]
        seqs[key] = max(seqs.get(key, 0), r["seq"])
    want = [r | {"opening_seq": seqs[r["feed"], r["moeda_codigo"], r["data_inicio"]]} for r in walked.opened]
    columns = [*CURRENCY_KEY, "data_inicio", "opening_seq", "moeda_id"]
    assert counted(jobs.assign_surrogate_keys(spark, walked.folder).collect(), columns) == counted(want, columns)


def test_ids_of_staging_currencies(spark, walked):
    ids = {}
    for r in walked.merged:
        if r["registro_ativo"]:
            key = tuple(r[c] for c in (*CURRENCY_KEY, *TRACKED))
            ids[key] = min(ids.get(key, r["moeda_id"]), r["moeda_id"])
    found = jobs.currency_key_map(spark, walked.folder).collect()
    assert Counter(map(tuple, found)) == Counter((*s, ids.get(s)) for s in walked.sets)


def test_changed_attributes(spark, walked):
    opened = {}
    for r in sorted((r for r in walked.dim if r["registro_ativo"]), key=lambda r: (r["data_inicio"], r["moeda_id"])):
        opened[r["feed"], r["moeda_codigo"]] = tuple(r[c] for c in TRACKED)
    want = Counter((*s, opened.get(s[:2]) != s[2:]) for s in walked.sets)
    assert Counter(map(tuple, jobs.attributes_changed(spark, walked.folder).collect())) == want


def test_a_merge_leaves_no_intermediate_files(spark, walked):
    folder = f"{shared_folder(spark)}/materialized"
    before = list_folders(spark, folder)
    for job in (jobs.scd2_merge, jobs.currency_key_map, jobs.dimension_rebuild, jobs.daily_load):
        job(spark, walked.folder)
    assert list_folders(spark, folder) == before
