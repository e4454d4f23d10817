"""Jobs over the landed files against literal per-file loops."""

import re
from collections import Counter

import pytest

from rateplane import tables as t
from rateplane.plans import jobs
from rateplane.schemas import STAGING_COLUMNS
from tests import brute_force as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def files(spark, folder):
    return [r.asDict() for r in t.read_feed_files(spark, folder).collect()]


def rows(df):
    return [r.asDict() for r in df.collect()]


def good_lines(files):
    """(file, line_no, fields) of accepted loadable files."""
    for f in files:
        if not bf.is_loadable(f["http_status"], f["body"]):
            continue
        reason, _, good = bf.scan_file(f["body"])
        if reason is None:
            for line_no, fields in good:
                yield f, line_no, fields


def utf8_lines(files):
    for f in files:
        if not bf.is_loadable(f["http_status"], f["body"]):
            continue
        lines = bf.split_lines(f["body"])
        if lines is not None:
            for i, line in enumerate(lines, start=1):
                yield f, i, line


def test_stage_row_counts(spark, folder, files):
    want = {}
    for f in files:
        key = (f["feed"], f["ds"])
        n = want.setdefault(key, [0, 0, 0, 0, 0])
        n[0] += 1
        if bf.is_loadable(f["http_status"], f["body"]):
            n[1] += 1
            reason, _, good = bf.scan_file(f["body"])
            if reason:
                n[2] += 1
            else:
                n[3] += len(good)
                n[4] += sum(1 for _, g in good if g["data_fechamento"] == f["ds"])
    got = {(r["feed"], r["ds"]): [r["n_fetched"], r["n_loadable"], r["n_rejected"], r["n_lines"], r["n_fact_lines"]]
           for r in rows(jobs.stage_row_counts(spark, folder))}
    assert got == want


def test_business_date_views(spark, folder, files):
    lines = list(good_lines(files))
    want_filter = Counter((f["file_id"], n, f["feed"], g["data_fechamento"], g["moeda_codigo"])
                          for f, n, g in lines if g["data_fechamento"] == f["ds"])
    got_filter = Counter(tuple(r.values()) for r in rows(jobs.filter_business_date(spark, folder)))
    assert got_filter == want_filter
    want_dates = Counter()
    for f, _, g in lines:
        want_dates[(f["file_id"], g["data_fechamento"], f["feed"], f["ds"])] += 1
    got_dates = {(r["file_id"], r["data_fechamento"], r["feed"], r["ds"]): (r["n_lines"], r["off_date"])
                 for r in rows(jobs.distinct_business_dates(spark, folder))}
    assert got_dates == {k: (n, k[1] != k[3]) for k, n in want_dates.items()}
    stamps = {(r["file_id"], r["line_no"]): r["data_processamento"]
              for r in rows(jobs.stamp_processing_time(spark, folder))}
    assert stamps == {(f["file_id"], n): bf.sao_paulo_wall_clock(f["fetched_at"]) for f, n, _ in lines}


def test_text_parsers(spark, folder, files):
    numbers = {}
    dates, codes = Counter(), Counter()
    for f, n, line in utf8_lines(files):
        parts = line.split(";")
        if len(parts) == 8:
            for k in range(4, 8):
                numbers[(f["file_id"], n, k + 1)] = (parts[k], bf.parse_number(parts[k]))
        if not bf.is_blank_line(line):
            dates[parts[0]] += 1
        if len(parts) >= 2:
            codes[parts[1]] += 1
    got_numbers = {(r["file_id"], r["line_no"], r["field_no"]): (r["text"], r["value"])
                   for r in rows(jobs.parse_locale_numbers(spark, folder))}
    assert got_numbers == numbers
    got_dates = {r["text"]: (r["value"], r["n_lines"]) for r in rows(jobs.parse_feed_dates(spark, folder))}
    assert got_dates == {k: (bf.parse_date(k), n) for k, n in dates.items()}

    def lenient(text):
        s = text.strip()
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
            return None
        v = int(float(s)) if "." in s else int(s)
        return v if -2**31 <= v < 2**31 else None

    got_codes = {r["text"]: (r["code"], r["n_lines"]) for r in rows(jobs.coerce_codes(spark, folder))}
    assert got_codes == {k: (lenient(k), n) for k, n in codes.items()}


def test_replace_day_and_bulk_append(spark, folder, files):
    staging = rows(t.read_staging(spark, folder))
    latest = {}
    for f in files:
        if not bf.is_loadable(f["http_status"], f["body"]) or bf.scan_file(f["body"])[0]:
            continue
        key = (f["feed"], f["ds"])
        if key not in latest or (f["fetched_at"], f["file_id"]) > (latest[key]["fetched_at"], latest[key]["file_id"]):
            latest[key] = f
    new, replaced = [], set()
    for f in latest.values():
        for _, g in bf.scan_file(f["body"])[2]:
            if g["data_fechamento"] == f["ds"]:
                new.append({"feed": f["feed"], **g, "data_processamento": bf.sao_paulo_wall_clock(f["fetched_at"])})
                replaced.add((f["feed"], f["ds"]))
    want = [r for r in staging if (r["feed"], r["data_fechamento"]) not in replaced] + new
    no_seq = [c for c in STAGING_COLUMNS if c != "seq"]
    got = rows(jobs.replace_day(spark, folder))
    assert Counter(tuple(r[c] for c in no_seq) for r in got) == Counter(tuple(r[c] for c in no_seq) for r in want)

    appended = staging + [{"feed": f["feed"], **g, "data_processamento": bf.sao_paulo_wall_clock(f["fetched_at"])}
                          for f, _, g in good_lines(files)]
    got = rows(jobs.bulk_append(spark, folder))
    assert Counter(tuple(r[c] for c in no_seq) for r in got) == Counter(tuple(r[c] for c in no_seq) for r in appended)
    old_max = max(r["seq"] for r in staging)
    assert len({r["seq"] for r in got if r["seq"] > old_max}) == len(got) - len(staging)
