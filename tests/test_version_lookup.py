"""The version lookup of quotations, and that what grows with the data is never sent whole to every executor."""

import datetime as dt
import itertools

import pytest

from rateplane.operators.reports import point_in_time_quotes
from rateplane.plans import jobs

DAY = dt.date(2024, 1, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(n)


def plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_latest_started_version_holds(spark):
    # Made-up versions (start, end): nested, overlapping, with equal starts, a gap, an empty interval and open ends.
    spans = {1: [(0, 9), (2, 4), (3, 6), (3, 5)], 2: [(1, 2), (5, None), (7, 6), (8, 8)], 3: [(4, None), (4, None)], 4: [(None, None), (3, 4)]}
    ids = itertools.count(1)
    versions = [(next(ids), "F", code, "A", "X", day(a), day(b)) for code, own in spans.items() for a, b in own]
    dim = spark.createDataFrame(versions, "moeda_id long, feed string, moeda_codigo int, moeda_tipo string, moeda_descricao string, data_inicio date, data_fim date")
    facts = [("F", day(n), code, n) for code in (*spans, 5, None) for n in (*range(12), 3)] + [("F", None, 1, 0), (None, DAY, 1, 0)]
    fact = spark.createDataFrame(facts, "feed string, data_fechamento date, moeda_codigo int, taxa_venda int")

    def holding(feed, date, code):
        own = [(v[5] or dt.date.min, v[0]) for v in versions
               if date and (v[1], v[2]) == (feed, code) and (v[5] or dt.date.min) <= date <= (v[6] or dt.date.max)]
        return max(own)[1] if own else None

    got = [(r.feed, r.data_fechamento, r.moeda_codigo, r.taxa_venda, r.moeda_id) for r in point_in_time_quotes(fact, dim).collect()]
    assert sorted(got, key=str) == sorted([(*f, holding(*f[:3])) for f in facts], key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder of made-up quotations, versions and requests."""
    path = tmp_path_factory.mktemp("quotations")
    days = spark.range(40).selectExpr("'F' feed", "date_add(date'2024-01-01', cast(id as int)) data_fechamento", "explode(array(61, 5)) moeda_codigo")
    rates = [f"cast(1.5 as decimal(15,6)) {c}" for c in ("taxa_compra", "taxa_venda", "paridade_compra", "paridade_venda")]
    one = spark.range(1)
    tables = {
        "quote_facts": days.selectExpr("*", *rates, "timestamp'2024-03-01 00:00:00' data_processamento"),
        "currency_versions": one.selectExpr("id moeda_id", "'F' feed", "5 moeda_codigo", "'A' moeda_tipo", "'X' moeda_descricao",
                                            "date'2024-01-01' data_inicio", "cast(null as date) data_fim", "true registro_ativo"),
        "fx_requests": one.selectExpr("id request_id", "'F' feed", "5 moeda_codigo", "cast(2 as decimal(18,2)) amount", "date'2024-02-01' as_of"),
        "cross_requests": one.selectExpr("id request_id", "'F' feed", "5 de_codigo", "5 para_codigo", "cast(2 as decimal(18,2)) amount", "date'2024-02-01' as_of"),
    }
    for name, table in tables.items():
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize("name", ["point_in_time_quotes", "quotation_type_check", "rate_trends", "uncovered_fact_currencies"])
def test_versions_are_not_spread_over_days(spark, folder, capsys, name):
    assert "sequence(" not in plan(getattr(jobs, name)(spark, folder), capsys)


@pytest.mark.parametrize("name", ["type_aware_conversion", "cross_rate_conversion"])
def test_conversions_merge_quotations(spark, folder, capsys, name):
    found = plan(getattr(jobs, name)(spark, folder), capsys)
    assert "SortMergeJoin" in found and "BroadcastHashJoin" not in found


@pytest.mark.parametrize("name", ["quotation_type_check", "uncovered_fact_currencies"])
def test_checks_send_no_table_whole_to_executors(spark, folder, capsys, name):
    found = plan(getattr(jobs, name)(spark, folder), capsys)
    assert "SortMergeJoin" in found and "Broadcast" not in found
