"""Each job with reference SQL returns what its SQL states (sf0.01 and odd tables)."""

import pytest

from rateplane.oracles import ORACLE_SQL
from rateplane.plans import jobs
from tests.compare import column_names, duck, duck_rows, normalized, spark_rows

APPROXIMATE = {"approx_rate_quantiles", "approx_daily_currency_counts"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", sorted(set(ORACLE_SQL) - APPROXIMATE))
def test_job_equals_sql(spark, folder, name):
    con = duck(folder)
    sql = ORACLE_SQL[name]
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == column_names(con, sql)
    got, want = normalized(spark_rows(df)), normalized(duck_rows(con, sql))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_approx_daily_counts_within_five_percent(spark, folder):
    con = duck(folder)
    exact = dict(duck_rows(con, ORACLE_SQL["approx_daily_currency_counts"]))
    got = dict(spark_rows(jobs.approx_daily_currency_counts(spark, folder)))
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, folder):
    import math
    con = duck(folder)
    values = {}
    for feed, code, v in con.sql("SELECT feed, moeda_codigo, CAST(taxa_venda AS DOUBLE) FROM quote_facts "
                                 "WHERE taxa_venda IS NOT NULL").fetchall():
        values.setdefault((feed, code), []).append(v)
    got = {(r[0], r[1]): r for r in spark_rows(jobs.approx_rate_quantiles(spark, folder))}
    assert got.keys() == values.keys()
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key][2] == n
        slack = math.ceil(0.01 * n)
        for q, reported in zip((0.05, 0.5, 0.95), got[key][3:]):
            exact_pos = math.ceil(q * n)
            allowed = {vs[p - 1] for p in range(max(1, exact_pos - slack), min(n, exact_pos + slack) + 1)}
            assert reported in allowed
