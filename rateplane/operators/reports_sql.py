"""Reference SQL (DuckDB dialect) for the reports and simple table operators.

Every statement reads the input tables as views named like the tables and
states, in plain SQL, what its Spark job returns.  The test suite runs both and
compares them; the statements are written for clarity, not speed.
"""

# A fetched body holds a payload when it has a byte other than space, tab, CR
# or LF; a body that is not valid UTF-8 always does.
_PAYLOAD = ("(body IS NOT NULL AND (try(decode(body)) IS NULL "
            "OR regexp_matches(decode(body, 'ignore'), '[^ \\t\\r\\n]')))")
_LOADABLE = f"(http_status = 200 AND {_PAYLOAD})"
# Unicode white space at either end of a text (the same set as Python's strip()).
_EDGE_SPACE = "'^[\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{1F}\\x{85}\\pZ]+|[\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{1F}\\x{85}\\pZ]+$'"
_RATES = ["taxa_compra", "taxa_venda", "paridade_compra", "paridade_venda"]
_FACT_COLS = "feed, data_fechamento, moeda_codigo, taxa_compra, taxa_venda, paridade_compra, paridade_venda, data_processamento"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, {_EDGE_SPACE}, '', 'g')"


_LATEST_STAGING_ROW = f"""
    SELECT {_FACT_COLS} FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, data_fechamento, moeda_codigo ORDER BY seq DESC) AS rn
        FROM quotes_staged WHERE moeda_codigo IS NOT NULL) WHERE rn = 1"""

_FIRST_STAGING_ROW = f"""
    SELECT {_FACT_COLS} FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, data_fechamento, moeda_codigo ORDER BY seq) AS rn
        FROM quotes_staged WHERE moeda_codigo IS NOT NULL) WHERE rn = 1"""

_OPEN_VERSION = """
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, moeda_codigo ORDER BY data_inicio DESC, moeda_id DESC) AS rn
        FROM currency_versions WHERE registro_ativo) WHERE rn = 1"""

ACTIVE_DIMENSION_COUNT_SQL = """
SELECT feed, CAST(count_if(registro_ativo) AS BIGINT) AS n_active, count(*) AS n_versions,
       count(DISTINCT moeda_codigo) AS n_currencies
FROM currency_versions GROUP BY ROLLUP (feed)"""

DAILY_VOLUME_SQL = """
WITH d AS (SELECT data_fechamento, count(*) AS n_rows FROM quote_facts GROUP BY data_fechamento)
SELECT data_fechamento, n_rows, CAST(sum(n_rows) OVER (ORDER BY data_fechamento) AS BIGINT) AS running_total
FROM d"""

NULL_ZERO_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT feed, '{c}' AS column_name, count(*) AS n_rows, CAST(count_if({c} IS NULL) AS BIGINT) AS n_null, "
    + (f"CAST(count_if({c} = 0) AS BIGINT)" if c in _RATES else "CAST(0 AS BIGINT)")
    + " AS n_zero FROM quote_facts GROUP BY feed"
    for c in [*_RATES, "data_processamento"])

LOAD_VALIDATION_REPORT_SQL = """
WITH d AS (SELECT data_fechamento, count(*) AS n FROM quote_facts GROUP BY data_fechamento),
     r AS (SELECT data_fechamento, n, sum(n) OVER (ORDER BY data_fechamento) AS running FROM d)
SELECT 'dimension' AS report, 'active' AS item, CAST(count_if(registro_ativo) AS BIGINT) AS value FROM currency_versions
UNION ALL SELECT 'dimension', 'versions', count(*) FROM currency_versions
UNION ALL SELECT 'daily', strftime(data_fechamento, '%Y-%m-%d'), n FROM r
UNION ALL SELECT 'running', strftime(data_fechamento, '%Y-%m-%d'), CAST(running AS BIGINT) FROM r
""" + "".join(
    f"UNION ALL SELECT 'null', '{c}', CAST(count_if({c} IS NULL) AS BIGINT) FROM quote_facts\n"
    for c in [*_RATES, "data_processamento"]) + "".join(
    f"UNION ALL SELECT 'zero', '{c}', CAST(count_if({c} = 0) AS BIGINT) FROM quote_facts\n" for c in _RATES)

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'staging_repeated_fact_key' AS rule, CAST(count(*) AS BIGINT) AS n FROM (
    SELECT 1 FROM quotes_staged WHERE moeda_codigo IS NOT NULL
    GROUP BY feed, data_fechamento, moeda_codigo HAVING count(*) > 1)
UNION ALL SELECT 'staging_null_code', CAST(count_if(moeda_codigo IS NULL) AS BIGINT) FROM quotes_staged
UNION ALL SELECT 'fact_repeated_key', CAST(count(*) AS BIGINT) FROM (
    SELECT 1 FROM quote_facts WHERE feed IS NOT NULL AND data_fechamento IS NOT NULL AND moeda_codigo IS NOT NULL
    GROUP BY feed, data_fechamento, moeda_codigo HAVING count(*) > 1)
UNION ALL SELECT 'fact_null_key', CAST(count_if(feed IS NULL OR data_fechamento IS NULL OR moeda_codigo IS NULL) AS BIGINT)
    FROM quote_facts
UNION ALL SELECT 'dim_repeated_id', CAST(count(*) AS BIGINT) FROM (
    SELECT 1 FROM currency_versions WHERE moeda_id IS NOT NULL GROUP BY moeda_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_null_start', CAST(count_if(data_inicio IS NULL) AS BIGINT) FROM currency_versions
UNION ALL SELECT 'dim_multiple_active', CAST(count(*) AS BIGINT) FROM (
    SELECT 1 FROM currency_versions WHERE registro_ativo GROUP BY feed, moeda_codigo HAVING count(*) > 1)"""

MONTHLY_AVERAGE_RATES_SQL = """
SELECT feed, moeda_codigo, CAST(date_trunc('month', data_fechamento) AS DATE) AS month, count(*) AS n_days,
       CAST(avg(taxa_compra) AS DOUBLE) AS avg_compra, CAST(avg(taxa_venda) AS DOUBLE) AS avg_venda,
       min(taxa_venda) AS min_venda, max(taxa_venda) AS max_venda
FROM quote_facts GROUP BY feed, moeda_codigo, month"""

BID_ASK_SPREAD_PROFILE_SQL = """
SELECT feed, moeda_codigo, count(*) AS n,
       avg(CAST(taxa_venda - taxa_compra AS DOUBLE) / CAST(taxa_compra AS DOUBLE)) AS mean_spread,
       max(CAST(taxa_venda - taxa_compra AS DOUBLE) / CAST(taxa_compra AS DOUBLE)) AS max_spread,
       CAST(count_if(taxa_venda < taxa_compra) AS BIGINT) AS n_inverted
FROM quote_facts WHERE taxa_compra > 0 AND taxa_venda IS NOT NULL GROUP BY feed, moeda_codigo"""

RATE_JUMPS_SQL = """
SELECT feed, moeda_codigo, data_fechamento, prev_date, change FROM (
    SELECT feed, moeda_codigo, data_fechamento,
           lag(data_fechamento) OVER w AS prev_date,
           CAST(taxa_venda AS DOUBLE) / CAST(lag(taxa_venda) OVER w AS DOUBLE) - 1 AS change
    FROM quote_facts WHERE taxa_venda > 0
    WINDOW w AS (PARTITION BY feed, moeda_codigo ORDER BY data_fechamento))
WHERE prev_date IS NOT NULL AND abs(change) > 0.2"""

STALE_RATES_SQL = """
WITH r AS (
    SELECT feed, moeda_codigo, data_fechamento, taxa_venda,
           row_number() OVER (PARTITION BY feed, moeda_codigo ORDER BY data_fechamento)
         - row_number() OVER (PARTITION BY feed, moeda_codigo, taxa_venda ORDER BY data_fechamento) AS island
    FROM quote_facts WHERE taxa_venda IS NOT NULL)
SELECT feed, moeda_codigo, min(data_fechamento) AS start_date, max(data_fechamento) AS end_date,
       count(*) AS n_days, taxa_venda
FROM r GROUP BY feed, moeda_codigo, taxa_venda, island HAVING count(*) >= 3"""

APPROX_RATE_QUANTILES_SQL = """
WITH r AS (
    SELECT feed, moeda_codigo, CAST(taxa_venda AS DOUBLE) AS v,
           row_number() OVER (PARTITION BY feed, moeda_codigo ORDER BY taxa_venda) AS pos,
           count(*) OVER (PARTITION BY feed, moeda_codigo) AS n
    FROM quote_facts WHERE taxa_venda IS NOT NULL)
SELECT feed, moeda_codigo, n,
       max(v) FILTER (WHERE pos = (5 * n + 99) // 100) AS p05,
       max(v) FILTER (WHERE pos = (n + 1) // 2) AS p50,
       max(v) FILTER (WHERE pos = (95 * n + 99) // 100) AS p95
FROM r GROUP BY feed, moeda_codigo, n"""

APPROX_DAILY_CURRENCY_COUNTS_SQL = """
SELECT data_fechamento,
       CAST(count(DISTINCT CASE WHEN moeda_codigo IS NOT NULL THEN feed || '|' || moeda_codigo END) AS DOUBLE)
           AS approx_pairs
FROM quotes_staged GROUP BY data_fechamento"""

LATE_ARRIVALS_SQL = """
SELECT feed, load_date, count(*) AS n_late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days,
       min(data_fechamento) AS oldest_date
FROM (SELECT feed, data_fechamento, CAST(data_processamento AS DATE) AS load_date,
             CAST(data_processamento AS DATE) - data_fechamento AS lag FROM quotes_staged)
WHERE lag > 3 GROUP BY feed, load_date"""

DUPLICATE_LINES_REPORT_SQL = """
WITH per_row AS (
    SELECT seq, feed, data_fechamento, moeda_codigo, moeda_tipo, moeda_descricao, taxa_compra, taxa_venda,
           paridade_compra, paridade_venda, data_processamento, count(*) AS c
    FROM quotes_staged GROUP BY ALL),
per_day AS (
    SELECT feed, data_fechamento, CAST(sum(c) - count(*) AS BIGINT) AS n_exact_repeats,
           CAST(coalesce(sum(c) FILTER (WHERE moeda_codigo IS NOT NULL), 0) - count(DISTINCT moeda_codigo) AS BIGINT)
               AS n_key_repeats
    FROM per_row GROUP BY feed, data_fechamento)
SELECT * FROM per_day WHERE n_exact_repeats > 0 OR n_key_repeats > 0"""

CURRENCY_COVERAGE_SQL = """
WITH days AS (
    SELECT feed, data_fechamento, count(*) AS n_lines, count(DISTINCT moeda_codigo) AS n_codes
    FROM quotes_staged GROUP BY feed, data_fechamento),
prev AS (SELECT *, lag(data_fechamento) OVER (PARTITION BY feed ORDER BY data_fechamento) AS prev_date FROM days),
codes AS (SELECT DISTINCT feed, data_fechamento, moeda_codigo FROM quotes_staged WHERE moeda_codigo IS NOT NULL),
dropped AS (
    SELECT p.feed, p.data_fechamento, count(c.moeda_codigo) AS n FROM prev p
    JOIN codes c ON c.feed = p.feed AND c.data_fechamento = p.prev_date
    WHERE NOT EXISTS (SELECT 1 FROM codes c2 WHERE c2.feed = p.feed AND c2.data_fechamento = p.data_fechamento
                      AND c2.moeda_codigo = c.moeda_codigo)
    GROUP BY p.feed, p.data_fechamento)
SELECT p.feed, p.data_fechamento, p.n_lines, p.n_codes,
       CAST(CASE WHEN p.prev_date IS NULL THEN NULL ELSE coalesce(d.n, 0) END AS BIGINT) AS n_dropped
FROM prev p LEFT JOIN dropped d ON d.feed = p.feed AND d.data_fechamento = p.data_fechamento"""

MISSING_BUSINESS_DAYS_SQL = """
WITH spans AS (SELECT feed, min(data_fechamento) AS lo, max(data_fechamento) AS hi FROM quotes_staged GROUP BY feed),
days AS (SELECT s.feed, CAST(g.d AS DATE) AS day FROM spans s,
         LATERAL (SELECT unnest(generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g)
SELECT feed, day,
       EXISTS (SELECT 1 FROM load_runs r WHERE r.feed = days.feed AND r.ds = days.day) AS had_run
FROM days
WHERE dayofweek(day) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM quotes_staged q WHERE q.feed = days.feed AND q.data_fechamento = days.day)"""

QUOTES_WITH_CURRENCY_SQL = f"""
WITH cur AS ({_OPEN_VERSION})
SELECT f.feed, f.data_fechamento, f.moeda_codigo, f.taxa_compra, f.taxa_venda, f.paridade_compra, f.paridade_venda,
       f.data_processamento, c.moeda_tipo, c.moeda_descricao
FROM quote_facts f LEFT JOIN cur c ON c.feed = f.feed AND c.moeda_codigo = f.moeda_codigo"""

POINT_IN_TIME_QUOTES_SQL = """
WITH m AS (
    SELECT f.feed, f.data_fechamento, f.moeda_codigo, c.moeda_id, c.moeda_tipo, c.moeda_descricao,
           row_number() OVER (PARTITION BY f.feed, f.data_fechamento, f.moeda_codigo
                              ORDER BY c.data_inicio DESC, c.moeda_id DESC) AS rn
    FROM quote_facts f JOIN currency_versions c
      ON c.feed = f.feed AND c.moeda_codigo = f.moeda_codigo AND c.data_inicio <= f.data_fechamento
     AND (c.data_fim IS NULL OR (c.data_fim >= f.data_fechamento AND c.data_fim >= c.data_inicio)))
SELECT f.feed, f.data_fechamento, f.moeda_codigo, f.taxa_venda, m.moeda_id, m.moeda_tipo, m.moeda_descricao
FROM quote_facts f LEFT JOIN m ON m.rn = 1 AND m.feed = f.feed AND m.data_fechamento = f.data_fechamento
 AND m.moeda_codigo = f.moeda_codigo"""

AS_OF_CONVERSION_SQL = """
WITH m AS (
    SELECT r.request_id, q.data_fechamento AS rate_date, q.taxa_venda AS rate,
           row_number() OVER (PARTITION BY r.request_id ORDER BY q.data_fechamento DESC) AS rn
    FROM fx_requests r JOIN quote_facts q
      ON q.feed = r.feed AND q.moeda_codigo = r.moeda_codigo AND q.taxa_venda IS NOT NULL
     AND q.data_fechamento <= r.as_of)
SELECT r.request_id, m.rate_date, m.rate, CAST(round(r.amount * m.rate, 2) AS DECIMAL(38,2)) AS local_amount
FROM fx_requests r LEFT JOIN m ON m.request_id = r.request_id AND m.rn = 1"""

CURRENT_VERSIONS_SQL = "SELECT * FROM currency_versions WHERE registro_ativo"

ONE_ACTIVE_ID_SQL = """
SELECT feed, moeda_codigo, moeda_tipo, moeda_descricao, min(moeda_id) AS moeda_id, count(*) AS n_matches
FROM currency_versions WHERE registro_ativo GROUP BY feed, moeda_codigo, moeda_tipo, moeda_descricao"""

DROP_INVALID_KEYS_SQL = "SELECT * FROM quotes_staged WHERE moeda_codigo IS NOT NULL"

PROJECT_FACT_SQL = f"SELECT {_FACT_COLS} FROM quotes_staged WHERE moeda_codigo IS NOT NULL"

STAGING_DAY_SCAN_SQL = """
SELECT * FROM quotes_staged WHERE data_fechamento = (SELECT max(data_fechamento) FROM quotes_staged)"""

FACT_REBUILD_SQL = _LATEST_STAGING_ROW

FACT_UPSERT_SQL = f"""
WITH b AS ({_LATEST_STAGING_ROW})
SELECT * FROM b
UNION ALL
SELECT {_FACT_COLS} FROM quote_facts f WHERE NOT EXISTS (
    SELECT 1 FROM b WHERE b.feed = f.feed AND b.data_fechamento = f.data_fechamento AND b.moeda_codigo = f.moeda_codigo)"""

FACT_INSERT_IGNORE_SQL = f"""
WITH b AS ({_FIRST_STAGING_ROW})
SELECT {_FACT_COLS} FROM quote_facts
UNION ALL
SELECT * FROM b WHERE NOT EXISTS (
    SELECT 1 FROM quote_facts f WHERE b.feed = f.feed AND b.data_fechamento = f.data_fechamento
    AND b.moeda_codigo = f.moeda_codigo)"""

UPSERT_ACTIONS_SQL = """
WITH b AS (SELECT feed, data_fechamento, moeda_codigo, count(*) AS n FROM quotes_staged
           WHERE moeda_codigo IS NOT NULL GROUP BY ALL),
     f AS (SELECT DISTINCT feed, data_fechamento, moeda_codigo FROM quote_facts)
SELECT coalesce(f.feed, b.feed) AS feed, coalesce(f.data_fechamento, b.data_fechamento) AS data_fechamento,
       coalesce(f.moeda_codigo, b.moeda_codigo) AS moeda_codigo,
       CASE WHEN f.feed IS NULL THEN 'insert' WHEN b.feed IS NULL THEN 'keep' ELSE 'update' END AS action,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_batch_rows
FROM f FULL OUTER JOIN b ON f.feed = b.feed AND f.data_fechamento = b.data_fechamento
 AND f.moeda_codigo = b.moeda_codigo"""

LAST_WRITE_WINS_SQL = """
WITH r AS (SELECT DISTINCT run_id, feed, ds, run_at, kind FROM load_runs),
x AS (SELECT *, row_number() OVER (PARTITION BY feed, ds ORDER BY run_at DESC, run_id DESC) AS rn,
             count(*) OVER (PARTITION BY feed, ds) AS n_runs FROM r)
SELECT feed, ds, run_id, run_at, kind, n_runs FROM x WHERE rn = 1"""

LOCAL_LOAD_CLOCK_SQL = """
SELECT run_id, run_at,
       date_trunc('second', timezone('America/Sao_Paulo', run_at)) AS local_time,
       CAST(timezone('America/Sao_Paulo', run_at) AS DATE) AS local_date
FROM (SELECT DISTINCT run_id, run_at FROM load_runs)"""

FEED_LOCATOR_SQL = """
WITH r AS (SELECT DISTINCT run_id, feed, ds FROM load_runs)
SELECT r.run_id, r.feed, r.ds, trim(f.base_uri) || strftime(r.ds, '%Y%m%d') || '.csv' AS uri
FROM r LEFT JOIN feeds f ON f.feed = r.feed"""

EFFECTIVE_FEED_FILES_SQL = f"""
WITH f AS (SELECT feed, ds, file_id, fetched_at, {_LOADABLE} AS ok FROM feed_files),
pick AS (SELECT feed, ds, file_id, fetched_at,
                row_number() OVER (PARTITION BY feed, ds ORDER BY fetched_at DESC, file_id DESC) AS rn
         FROM f WHERE ok),
n AS (SELECT feed, ds, count(*) AS n_fetches FROM feed_files GROUP BY feed, ds)
SELECT p.feed, p.ds, p.file_id, p.fetched_at, n.n_fetches FROM pick p JOIN n ON n.feed = p.feed AND n.ds = p.ds
WHERE p.rn = 1"""

FEED_AVAILABILITY_SQL = f"""
WITH days AS (SELECT DISTINCT feed, ds FROM load_runs),
f AS (SELECT feed, ds, http_status, {_LOADABLE} AS ok FROM feed_files),
agg AS (SELECT feed, ds, bool_or(ok) AS any_ok, bool_or(http_status IS NULL OR http_status >= 500) AS any_error,
               bool_or(coalesce(http_status = 200, false)) AS any_200, count(*) AS n FROM f GROUP BY feed, ds)
SELECT d.feed, d.ds,
       CASE WHEN a.any_ok THEN 'ok' WHEN a.any_error THEN 'error' WHEN a.any_200 THEN 'empty' ELSE 'missing' END
           AS availability,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_fetches
FROM days d LEFT JOIN agg a ON a.feed = d.feed AND a.ds = d.ds"""

SKIP_BLANK_PAYLOADS_SQL = f"SELECT file_id, feed, ds, http_status FROM feed_files WHERE {_PAYLOAD}"

DISTINCT_DIMENSION_ROWS_SQL = f"""
SELECT feed, moeda_codigo, {_trim('moeda_tipo')} AS moeda_tipo, {_trim('moeda_descricao')} AS moeda_descricao,
       min(seq) AS first_seq, count(*) AS n_rows
FROM quotes_staged WHERE moeda_codigo IS NOT NULL GROUP BY ALL"""

CLEAN_SYMBOLS_SQL = f"""
SELECT moeda_descricao AS raw, {_trim('moeda_descricao')} AS clean, count(*) AS n_rows
FROM quotes_staged GROUP BY moeda_descricao"""

PROJECT_DIMENSION_SQL = f"""
SELECT DISTINCT feed, moeda_codigo, {_trim('moeda_tipo')} AS moeda_tipo,
       {_trim('moeda_descricao')} AS moeda_descricao, data_fechamento AS data_inicio,
       CAST(NULL AS DATE) AS data_fim, true AS registro_ativo
FROM quotes_staged WHERE moeda_codigo IS NOT NULL"""

UNCOVERED_FACT_CURRENCIES_SQL = f"""
WITH pit AS ({POINT_IN_TIME_QUOTES_SQL}),
per_key AS (
    SELECT feed, moeda_codigo, count(*) AS n_fact_rows, CAST(count_if(moeda_id IS NULL) AS BIGINT) AS n_uncovered,
           min(data_fechamento) FILTER (WHERE moeda_id IS NULL) AS first_uncovered,
           max(data_fechamento) FILTER (WHERE moeda_id IS NULL) AS last_uncovered
    FROM pit GROUP BY feed, moeda_codigo)
SELECT p.*, EXISTS (SELECT 1 FROM currency_versions c WHERE c.feed = p.feed AND c.moeda_codigo = p.moeda_codigo)
           AS has_versions
FROM per_key p WHERE n_uncovered > 0"""

FEED_FRESHNESS_SQL = f"""
SELECT f.feed, f.active,
       (SELECT max(ds) FROM load_runs r WHERE r.feed = f.feed) AS last_run_ds,
       (SELECT max(ds) FROM feed_files x WHERE x.feed = f.feed AND {_LOADABLE}) AS last_loadable_ds,
       (SELECT max(data_fechamento) FROM quotes_staged s WHERE s.feed = f.feed) AS last_staged_date,
       (SELECT max(data_fechamento) FROM quote_facts q WHERE q.feed = f.feed) AS last_fact_date,
       CAST((SELECT max(ds) FROM load_runs r WHERE r.feed = f.feed)
            - (SELECT max(data_fechamento) FROM quote_facts q WHERE q.feed = f.feed) AS INTEGER) AS fact_lag_days
FROM feeds f"""

_TRIMMED_STAGING = f"""
    SELECT seq, feed, data_fechamento, moeda_codigo, {_trim('moeda_tipo')} AS tipo,
           {_trim('moeda_descricao')} AS descr
    FROM quotes_staged WHERE moeda_codigo IS NOT NULL"""

DIMENSION_REBUILD_SQL = f"""
WITH s AS ({_TRIMMED_STAGING}),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, moeda_codigo, data_fechamento
                                                  ORDER BY seq DESC) AS rn FROM s) WHERE rn = 1),
k AS (SELECT *, lag(tipo) OVER w AS prev_tipo, lag(descr) OVER w AS prev_descr, row_number() OVER w AS pos
      FROM b WINDOW w AS (PARTITION BY feed, moeda_codigo ORDER BY data_fechamento)),
v AS (SELECT * FROM k WHERE pos = 1 OR prev_tipo IS DISTINCT FROM tipo OR prev_descr IS DISTINCT FROM descr),
n AS (SELECT *, lead(data_fechamento) OVER (PARTITION BY feed, moeda_codigo ORDER BY data_fechamento) AS next_start
      FROM v)
SELECT CAST(row_number() OVER (ORDER BY data_fechamento, seq) AS BIGINT) AS moeda_id, feed, moeda_codigo,
       tipo AS moeda_tipo, descr AS moeda_descricao, data_fechamento AS data_inicio,
       next_start - 1 AS data_fim, next_start IS NULL AS registro_ativo
FROM n"""

SCD2_SEQUENCE_REPLAY_SQL = f"""
WITH s AS ({_TRIMMED_STAGING}),
e AS (SELECT feed, moeda_codigo, data_fechamento, tipo, descr, min(seq) AS first_seq FROM s
      GROUP BY feed, moeda_codigo, data_fechamento, tipo, descr),
k AS (SELECT *, lag(tipo) OVER w AS prev_tipo, lag(descr) OVER w AS prev_descr, row_number() OVER w AS pos
      FROM e WINDOW w AS (PARTITION BY feed, moeda_codigo ORDER BY data_fechamento, first_seq)),
v AS (SELECT * FROM k WHERE pos = 1 OR prev_tipo IS DISTINCT FROM tipo OR prev_descr IS DISTINCT FROM descr),
n AS (SELECT *, lead(data_fechamento) OVER (PARTITION BY feed, moeda_codigo ORDER BY data_fechamento, first_seq)
          AS next_start FROM v)
SELECT CAST(row_number() OVER (ORDER BY data_fechamento, first_seq) AS BIGINT) AS moeda_id, feed, moeda_codigo,
       tipo AS moeda_tipo, descr AS moeda_descricao, data_fechamento AS data_inicio,
       next_start - 1 AS data_fim, next_start IS NULL AS registro_ativo
FROM n"""

SCD2_INTEGRITY_SQL = """
WITH d AS (SELECT *, count_if(registro_ativo) OVER (PARTITION BY feed, moeda_codigo) AS n_active
           FROM currency_versions),
spans AS (SELECT * FROM currency_versions WHERE data_fim IS NULL OR data_fim >= data_inicio)
SELECT DISTINCT rule, moeda_id FROM (
    SELECT 'multiple_active' AS rule, moeda_id FROM d WHERE registro_ativo AND n_active > 1
    UNION ALL SELECT 'open_inactive', moeda_id FROM d WHERE data_fim IS NULL AND NOT registro_ativo
    UNION ALL SELECT 'closed_active', moeda_id FROM d WHERE data_fim IS NOT NULL AND registro_ativo
    UNION ALL SELECT 'empty_interval', moeda_id FROM d WHERE data_fim < data_inicio
    UNION ALL SELECT 'null_text', moeda_id FROM d
        WHERE moeda_tipo IN ('None', 'nan') OR moeda_descricao IN ('None', 'nan')
    UNION ALL SELECT 'overlap', a.moeda_id FROM spans a JOIN spans b
        ON a.feed = b.feed AND a.moeda_codigo = b.moeda_codigo AND a.moeda_id <> b.moeda_id
       AND a.data_inicio <= coalesce(b.data_fim, DATE '9999-12-31')
       AND b.data_inicio <= coalesce(a.data_fim, DATE '9999-12-31'))"""

REPORTS_SQL: dict[str, str] = {
    "active_dimension_count": ACTIVE_DIMENSION_COUNT_SQL,
    "daily_volume": DAILY_VOLUME_SQL,
    "null_zero_profile": NULL_ZERO_PROFILE_SQL,
    "load_validation_report": LOAD_VALIDATION_REPORT_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "monthly_average_rates": MONTHLY_AVERAGE_RATES_SQL,
    "bid_ask_spread_profile": BID_ASK_SPREAD_PROFILE_SQL,
    "rate_jumps": RATE_JUMPS_SQL,
    "stale_rates": STALE_RATES_SQL,
    "approx_rate_quantiles": APPROX_RATE_QUANTILES_SQL,
    "approx_daily_currency_counts": APPROX_DAILY_CURRENCY_COUNTS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "duplicate_lines_report": DUPLICATE_LINES_REPORT_SQL,
    "currency_coverage": CURRENCY_COVERAGE_SQL,
    "missing_business_days": MISSING_BUSINESS_DAYS_SQL,
    "quotes_with_currency": QUOTES_WITH_CURRENCY_SQL,
    "point_in_time_quotes": POINT_IN_TIME_QUOTES_SQL,
    "as_of_conversion": AS_OF_CONVERSION_SQL,
    "current_versions": CURRENT_VERSIONS_SQL,
    "one_active_id": ONE_ACTIVE_ID_SQL,
    "drop_invalid_keys": DROP_INVALID_KEYS_SQL,
    "project_fact": PROJECT_FACT_SQL,
    "staging_day_scan": STAGING_DAY_SCAN_SQL,
    "fact_rebuild": FACT_REBUILD_SQL,
    "fact_upsert": FACT_UPSERT_SQL,
    "fact_insert_ignore": FACT_INSERT_IGNORE_SQL,
    "upsert_actions": UPSERT_ACTIONS_SQL,
    "last_write_wins": LAST_WRITE_WINS_SQL,
    "local_load_clock": LOCAL_LOAD_CLOCK_SQL,
    "feed_locator": FEED_LOCATOR_SQL,
    "effective_feed_files": EFFECTIVE_FEED_FILES_SQL,
    "feed_availability": FEED_AVAILABILITY_SQL,
    "skip_blank_payloads": SKIP_BLANK_PAYLOADS_SQL,
    "distinct_dimension_rows": DISTINCT_DIMENSION_ROWS_SQL,
    "clean_symbols": CLEAN_SYMBOLS_SQL,
    "project_dimension": PROJECT_DIMENSION_SQL,
    "uncovered_fact_currencies": UNCOVERED_FACT_CURRENCIES_SQL,
    "feed_freshness": FEED_FRESHNESS_SQL,
    "dimension_rebuild": DIMENSION_REBUILD_SQL,
    "scd2_sequence_replay": SCD2_SEQUENCE_REPLAY_SQL,
    "scd2_integrity": SCD2_INTEGRITY_SQL,
}
