"""Hand-worked cases: parsing, clocks, SCD2 steps and upsert variants."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from rateplane.functions.clock import local_wall_clock, millis_to_wall_clock
from rateplane.functions.parsing import coerce_int, parse_dayfirst_date, parse_locale_number, unicode_trim
from rateplane.operators import fact as fact_ops
from rateplane.operators import scd2
from rateplane.schemas import FACT_SCHEMA, FEED_FILES_SCHEMA, STAGING_SCHEMA
from rateplane.sources import feed_files as ff

FETCHED = dt.datetime(2025, 6, 23, 17, 0, tzinfo=dt.timezone.utc)

# Invented feed lines: four currencies with padding, tiny rates and a blank parity.
GOOD_FILE = (b"23/06/2025;220;A;USD;5,50000000;5,50060000;1,00000000;1,00000000\r\n"
             b"23/06/2025;978;B;EUR;6,32500000;6,32680000;1,15000000;1,15020000\r\n"
             b"23/06/2025;005;A; AAA ;0,00033550;0,00033649;16.380,50000000;16.392,00000000\r\n"
             b"\r\n"
             b"23/06/2025;090;A;BBB;0,00000049;0,00000050;;2,00000000")


def files_df(spark, bodies):
    rows = [(i + 1, i + 1, "FX0001", dt.date(2025, 6, 23), f"u{i}", status, FETCHED, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_FILES_SCHEMA)


def test_parse_good_file(spark):
    lines = ff.locale_csv_scan(files_df(spark, [(200, b"\xef\xbb\xbf" + GOOD_FILE)]))
    got = {r.moeda_codigo: (r.line_no, r.moeda_descricao, r.taxa_compra, r.taxa_venda, r.paridade_compra,
                            r.paridade_venda) for r in lines.collect()}
    assert got == {
        220: (1, "USD", D("5.500000"), D("5.500600"), D("1.000000"), D("1.000000")),
        978: (2, "EUR", D("6.325000"), D("6.326800"), D("1.150000"), D("1.150200")),
        5: (3, " AAA ", D("0.000336"), D("0.000336"), D("16380.500000"), D("16392.000000")),
        90: (5, "BBB", D("0.000000"), D("0.000001"), None, D("2.000000")),
    }


def test_edge_files(spark):
    # Made-up broken bodies, one per way a file can fail or be skipped.
    bodies = [
        (404, b"<html>not found</html>"),
        (200, b"  \r\n\t "),
        (200, b"23/06/2025;220;A;USD;5,5;5,5;1;1\n23/06/2025;978;B;EU\xffR;6;6;1;1"),
        (200, b"23/06/2025;220;A;USD;5,5;5,5;1;1\n31/02/2025;978;B;EUR;6;6;1;1"),
        (200, b"23/06/2025;220;A;USD;1,5x;5,5;1;1"),
        (200, b"23/06/2025;;A;USD;5,5;5,5;1;1"),
        (200, b"23/06/2025;220;A;USD;1234567890,0;5,5;1;1"),
        (200, b"23/06/2025;220;A;USD;5,5;5,5;1"),
        (200, b"3/6/2025;220;A;USD;5.49;;;"),
    ]
    files = files_df(spark, bodies)
    rejects = {r.file_id: (r.reason, r.line_no) for r in ff.csv_rejects(files).collect()}
    assert rejects == {3: ("encoding", None), 4: ("malformed", 2), 5: ("malformed", 1), 6: ("malformed", 1),
                       7: ("malformed", 1), 8: ("malformed", 1)}
    lines = ff.locale_csv_scan(files).collect()
    assert [(r.file_id, r.data_fechamento, r.taxa_compra, r.taxa_venda) for r in lines] == \
        [(9, dt.date(2025, 6, 3), D("549.000000"), None)]
    availability = ff.skip_blank_payloads(files).select("file_id").collect()
    assert sorted(r.file_id for r in availability) == [1, 3, 4, 5, 6, 7, 8, 9]


def test_scalar_parsers(spark):
    df = spark.createDataFrame(
        [("220.0",), ("220.7",), ("abc",), ("0061",), ("-0.5",), (" 42 ",), ("99999999999",), ("",), (None,)],
        "t string")
    got = [r[0] for r in df.select(coerce_int("t")).collect()]
    assert got == [220, 220, None, 61, 0, 42, None, None, None]
    dates = spark.createDataFrame([("03/06/2025",), ("3/6/2025",), ("31/02/2025",), ("2025-06-03",)], "t string")
    assert [r[0] for r in dates.select(parse_dayfirst_date("t")).collect()] == \
        [dt.date(2025, 6, 3), dt.date(2025, 6, 3), None, None]
    nums = spark.createDataFrame([("16.380,50000000",), ("5.49",), ("0,00000049",), ("NA",), ("",),
                                  ("999.999.999,9999995",)], "t string")
    assert [r[0] for r in nums.select(parse_locale_number("t")).collect()] == \
        [D("16380.500000"), D("549.000000"), D("0.000000"), None, None, None]
    # Invented symbols padded with tab, no-break space and ideographic space.
    syms = spark.createDataFrame([("\t USD ",), (" EUR　",), ("A B",), (None,)], "t string")
    assert [r[0] for r in syms.select(unicode_trim("t")).collect()] == ["USD", "EUR", "A B", None]


def test_clocks_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Tokyo", "America/Sao_Paulo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(1750728600900,)], "ms long").select(
                F.timestamp_millis("ms").alias("instant"))
            local = df.select(local_wall_clock("instant")).first()[0]
            assert local == dt.datetime(2025, 6, 23, 22, 30, 0)
            epoch = spark.range(1).select(millis_to_wall_clock(F.lit(1750636800000)).cast("string")).first()[0]
            assert epoch == "2025-06-23 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def staging_rows(spark, day, items, start_seq):
    rows = [(start_seq + i, "FX", day, code, tipo, sym, None, None, None, None, dt.datetime(2025, 1, 1))
            for i, (code, tipo, sym) in enumerate(items)]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def test_scd2_steps(spark):
    d = dt.date
    steps = [
        (d(2025, 6, 23), [(220, "A", "USD"), (978, "B", "EUR")]),
        (d(2025, 6, 23), [(220, "A", "USD"), (978, "B", "EUR")]),
        (d(2025, 6, 25), [(220, "A", "USD-3")]),
        (d(2025, 6, 27), [(220, "A", "USD"), (978, "A", "EUR")]),
        (d(2025, 6, 27), [(220, "B", "USD")]),
    ]
    dim = scd2.empty_dimension(spark)
    seq = 1
    for day, items in steps:
        dim = scd2.scd2_merge(dim, staging_rows(spark, day, items, seq)).checkpoint()
        seq += 10
    got = sorted((r.moeda_id, r.moeda_codigo, r.moeda_tipo, r.moeda_descricao, r.data_inicio, r.data_fim,
                  r.registro_ativo) for r in dim.collect())
    assert got == [
        (1, 220, "A", "USD", d(2025, 6, 23), d(2025, 6, 24), False),
        (2, 978, "B", "EUR", d(2025, 6, 23), d(2025, 6, 26), False),
        (3, 220, "A", "USD-3", d(2025, 6, 25), d(2025, 6, 26), False),
        (4, 220, "A", "USD", d(2025, 6, 27), d(2025, 6, 26), False),
        (5, 978, "A", "EUR", d(2025, 6, 27), None, True),
        (6, 220, "B", "USD", d(2025, 6, 27), None, True),
    ]


def test_same_day_conflict(spark):
    batch = staging_rows(spark, dt.date(2025, 1, 2), [(1, "A", "X"), (1, "A", "Y")], 1)
    last = scd2.scd2_merge(scd2.empty_dimension(spark), batch).checkpoint()
    again = scd2.scd2_merge(last, batch)
    assert [(r.moeda_descricao, r.registro_ativo) for r in again.collect()] == [("Y", True)]
    replay = scd2.scd2_sequence_replay(batch).orderBy("moeda_id").collect()
    assert [(r.moeda_descricao, r.registro_ativo, r.data_fim) for r in replay] == \
        [("X", False, dt.date(2025, 1, 1)), ("Y", True, None)]


def test_upsert_variants(spark):
    day = dt.date(2025, 6, 23)
    other = dt.date(2025, 6, 22)
    fact = spark.createDataFrame(
        [("FX", day, 220, D("5.5"), None, None, None, None), ("FX", day, 978, D("6.32"), None, None, None, None),
         ("FX", day, 5, D("0.07"), None, None, None, None), ("FX", other, 220, D("5.0"), None, None, None, None)],
        FACT_SCHEMA)
    batch = spark.createDataFrame(
        [(i + 1, "FX", day, code, "A", "S", rate, None, None, None, None)
         for i, (code, rate) in enumerate([(220, D("5.51")), (220, D("5.52")), (5, None), (90, D("1.00"))])],
        STAGING_SCHEMA)

    def on_day(df):
        return {r.moeda_codigo: r.taxa_compra for r in df.collect() if r.data_fechamento == day}

    assert on_day(fact_ops.fact_upsert(fact, batch)) == {220: D("5.52"), 978: D("6.32"), 5: None, 90: D("1.00")}
    assert on_day(fact_ops.fact_insert_ignore(fact, batch)) == \
        {220: D("5.50"), 978: D("6.32"), 5: D("0.07"), 90: D("1.00")}
    upserted = fact_ops.fact_upsert(fact, batch)
    assert sorted(map(tuple, fact_ops.fact_upsert(upserted, batch).collect()), key=str) == \
        sorted(map(tuple, upserted.collect()), key=str)
    empty = spark.createDataFrame([], STAGING_SCHEMA)
    assert sorted(map(tuple, fact_ops.fact_upsert(fact, empty).collect()), key=str) == \
        sorted(map(tuple, fact.collect()), key=str)


def test_effective_date_applies_last_row_on_that_day(spark):
    import tempfile

    from rateplane.plans.loads import load_staging_into_warehouse
    from rateplane.plans.warehouse import Warehouse

    rows = staging_rows(spark, dt.date(2025, 6, 20), [(1, "A", "OLD")], 1).unionByName(
        staging_rows(spark, dt.date(2025, 6, 23), [(1, "A", "NEW"), (2, "B", "TWO")], 5))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="effective-")).create_tables()
    load_staging_into_warehouse(wh, rows, effective_date=dt.date(2025, 6, 24))
    got = sorted((r.moeda_codigo, r.moeda_descricao, r.data_inicio, r.registro_ativo) for r in wh.dimension().collect())
    assert got == [(1, "NEW", dt.date(2025, 6, 24), True), (2, "TWO", dt.date(2025, 6, 24), True)]
    assert sorted((r.moeda_codigo, r.data_fechamento) for r in wh.fact().collect()) == \
        [(1, dt.date(2025, 6, 20)), (1, dt.date(2025, 6, 23)), (2, dt.date(2025, 6, 23))]
