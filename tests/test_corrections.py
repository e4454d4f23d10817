"""Corrections and histories of rates against walks through every publication in turn."""

import os
from collections import defaultdict

import pytest

from rateplane import tables as t
from rateplane.operators.conversions import restated_conversions
from rateplane.plans import jobs
from tests import brute_force as bf


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rates(row):
    return tuple(row[c] for c in bf.RATES)


def accepted_files(spark, folder):
    """(file row, its good lines) by fetch time."""
    for f in sorted(rows(t.read_feed_files(spark, folder)), key=lambda f: (f["fetched_at"], f["file_id"])):
        if bf.is_loadable(f["http_status"], f["body"]):
            reason, _, good = bf.scan_file(f["body"])
            if not reason:
                yield f, [fields for _, fields in good]


def test_feed_corrections(spark, folder):
    latest, expected = {}, {}
    for r in sorted(rows(t.read_staging(spark, folder)), key=lambda r: r["seq"]):
        if r["moeda_codigo"] is not None:
            latest.setdefault((r["feed"], r["data_fechamento"]), {})[r["moeda_codigo"]] = rates(r)
    for f, lines in accepted_files(spark, folder):
        new = {x["moeda_codigo"]: rates(x) for x in lines if x["data_fechamento"] == f["ds"]}
        if not new:
            continue
        old = latest.get((f["feed"], f["ds"]))
        latest[f["feed"], f["ds"]] = new
        for code in (old or {}).keys() | new.keys() if old is not None else ():
            a, b = old.get(code), new.get(code)
            if a != b:
                change = "added" if a is None else "dropped" if b is None else "changed"
                expected[f["file_id"], code] = (f["feed"], f["ds"], change, a or (None,) * 4, b or (None,) * 4)
    found = {(r["file_id"], r["moeda_codigo"]): (r["feed"], r["ds"], r["change"], *(tuple(r[f"{side}_{c}"] for c in bf.RATES) for side in ("old", "new")))
             for r in rows(jobs.feed_corrections(spark, folder))}
    assert found == expected


def test_rate_history(spark, folder):
    writes = defaultdict(list)
    key = ("feed", "data_fechamento", "moeda_codigo")
    for r in rows(t.read_fact(spark, folder)):
        writes[tuple(r[c] for c in key)].append((rates(r), r["data_processamento"]))
    loads = defaultdict(dict)
    for r in sorted(rows(t.read_staging(spark, folder)), key=lambda r: r["seq"]):
        if r["moeda_codigo"] is not None:
            of_key = loads[tuple(r[c] for c in key)]
            of_key.pop(r["data_processamento"], None)
            of_key[r["data_processamento"]] = rates(r)
    for k, of_key in loads.items():
        writes[k] += [(v, stamp) for stamp, v in of_key.items()]
    for f, lines in accepted_files(spark, folder):
        for k, v in {(f["feed"], x["data_fechamento"], x["moeda_codigo"]): rates(x) for x in lines}.items():
            writes[k].append((v, bf.sao_paulo_wall_clock(f["fetched_at"])))
    expected = {}
    for k, of_key in writes.items():
        versions = [w for i, w in enumerate(of_key) if not i or w[0] != of_key[i - 1][0]]
        for i, (v, stamp) in enumerate(versions):
            expected[(*k, i + 1)] = (v, stamp, versions[i + 1][1] if i + 1 < len(versions) else None)
    found = {(*(r[c] for c in key), r["version"]): (rates(r), r["loaded_at"], r["replaced_at"]) for r in rows(jobs.rate_history(spark, folder))}
    assert found == expected


def test_restated_conversions(spark, folder):
    fact, staging = rows(t.read_fact(spark, folder)), rows(t.read_staging(spark, folder))
    states = []
    for state in (fact, bf.loaded_fact(fact, staging, rows(t.read_feed_files(spark, folder)))):
        by_currency = defaultdict(list)
        for r in state:
            if r["taxa_venda"] is not None:
                by_currency[r["feed"], r["moeda_codigo"]].append((r["data_fechamento"], r["taxa_venda"]))
        states.append({k: sorted(v) for k, v in by_currency.items()})
    expected = {}
    for r in rows(t.read_table(spark, folder, "fx_requests")):
        found = []
        for state in states:
            date, rate = max((q for q in state.get((r["feed"], r["moeda_codigo"]), []) if q[0] <= r["as_of"]), default=(None, None))
            cost = None if rate is None or r["amount"] is None else bf.rounded(r["amount"] * rate, 2)
            found.append((date, rate, cost))
        if found[0][2] != found[1][2]:
            expected[r["request_id"]] = (*found[0], *found[1])
    columns = [f"{side}_{c}" for side in ("old", "new") for c in ("rate_date", "rate", "amount")]
    got = {r["request_id"]: tuple(r[c] for c in columns) for r in rows(jobs.restated_conversions(spark, folder))}
    assert got == expected and got
    # Loaded once, nothing changes any more.
    new = jobs.backfill_load(spark, folder)
    assert restated_conversions(t.read_table(spark, folder, "fx_requests"), new, new).isEmpty()
