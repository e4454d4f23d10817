"""Reference SQL (DuckDB dialect) for conversions and the rate tables built for dashboards.

Written for clarity: they pair requests with quotations, which the Spark jobs avoid.
"""

from rateplane.operators.reports_sql import AS_OF_CONVERSION_SQL, POINT_IN_TIME_QUOTES_SQL

_USABLE = f"""
    SELECT p.feed, p.data_fechamento, p.moeda_codigo, p.moeda_tipo, q.paridade_compra,
           CASE p.moeda_tipo WHEN 'A' THEN 1 / CAST(q.paridade_compra AS DOUBLE) ELSE CAST(q.paridade_compra AS DOUBLE) END AS worth
    FROM ({POINT_IN_TIME_QUOTES_SQL}) p JOIN quote_facts q USING (feed, data_fechamento, moeda_codigo)
    WHERE q.paridade_compra > 0 AND p.moeda_tipo IN ('A', 'B')"""

TYPE_AWARE_CONVERSION_SQL = f"""
WITH u AS ({_USABLE}),
m AS (SELECT r.request_id, arg_max(u, u.data_fechamento) AS q
      FROM fx_requests r JOIN u ON u.feed = r.feed AND u.moeda_codigo = r.moeda_codigo AND u.data_fechamento <= r.as_of
      GROUP BY r.request_id)
SELECT r.request_id, m.q.data_fechamento AS rate_date, m.q.moeda_tipo AS moeda_tipo, m.q.paridade_compra AS paridade_compra,
       CAST(r.amount AS DOUBLE) * m.q.worth AS converted
FROM fx_requests r LEFT JOIN m ON m.request_id = r.request_id"""

CROSS_RATE_CONVERSION_SQL = f"""
WITH u AS ({_USABLE}),
m AS (SELECT r.request_id, max(a.data_fechamento) AS rate_date, arg_max(a.worth / b.worth, a.data_fechamento) AS cross_rate
      FROM cross_requests r
      JOIN u a ON a.feed = r.feed AND a.moeda_codigo = r.de_codigo AND a.data_fechamento <= r.as_of
      JOIN u b ON b.feed = r.feed AND b.moeda_codigo = r.para_codigo AND b.data_fechamento = a.data_fechamento
      GROUP BY r.request_id)
SELECT r.request_id, m.rate_date, m.cross_rate, CAST(r.amount AS DOUBLE) * m.cross_rate AS converted
FROM cross_requests r LEFT JOIN m ON m.request_id = r.request_id"""

QUOTATION_TYPE_CHECK_SQL = f"""
WITH q AS (
    SELECT f.feed, f.data_fechamento, f.moeda_codigo, p.moeda_tipo, f.taxa_compra, d.taxa_compra AS taxa_61, f.paridade_compra,
           sign(f.taxa_compra - d.taxa_compra) * sign(f.paridade_compra - 1) AS same_side
    FROM quote_facts f JOIN ({POINT_IN_TIME_QUOTES_SQL}) p USING (feed, data_fechamento, moeda_codigo)
    JOIN quote_facts d ON d.feed = f.feed AND d.data_fechamento = f.data_fechamento AND d.moeda_codigo = 61
    WHERE f.taxa_compra > 0 AND d.taxa_compra > 0 AND f.paridade_compra > 0)
SELECT feed, data_fechamento, moeda_codigo, moeda_tipo, taxa_compra, taxa_61, paridade_compra FROM q
WHERE (moeda_tipo = 'A' AND same_side = 1) OR (moeda_tipo = 'B' AND same_side = -1)"""

RATE_CALENDAR_SQL = """
WITH q AS (SELECT * FROM quote_facts WHERE taxa_venda IS NOT NULL),
days AS (SELECT c.feed, c.moeda_codigo, CAST(unnest(generate_series(c.first_day, f.last_day, INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT feed, moeda_codigo, min(data_fechamento) AS first_day FROM q GROUP BY ALL) c
         JOIN (SELECT feed, max(data_fechamento) AS last_day FROM q GROUP BY ALL) f USING (feed))
SELECT d.feed, d.moeda_codigo, d.day, q.data_fechamento AS rate_date, q.taxa_compra, q.taxa_venda,
       CAST(d.day - q.data_fechamento AS INT) AS days_carried
FROM days d ASOF JOIN q ON q.feed = d.feed AND q.moeda_codigo = d.moeda_codigo AND q.data_fechamento <= d.day"""

_BASE_COST = AS_OF_CONVERSION_SQL.replace("q.data_fechamento <= r.as_of", "q.data_fechamento < date_trunc('month', r.as_of)")

IMPORT_COST_IMPACT_SQL = f"""
WITH p AS (
    SELECT r.feed, r.moeda_codigo, CAST(date_trunc('month', r.as_of) AS DATE) AS month, r.amount, a.local_amount AS actual, b.local_amount AS base,
           a.local_amount IS NOT NULL AND b.local_amount IS NOT NULL AS priced
    FROM fx_requests r JOIN ({AS_OF_CONVERSION_SQL}) a USING (request_id) JOIN ({_BASE_COST}) b USING (request_id))
SELECT feed, moeda_codigo, month, count_if(priced) AS n_priced, count_if(NOT priced) AS n_unpriced,
       sum(amount) FILTER (priced) AS amount, sum(actual) FILTER (priced) AS actual_cost, sum(base) FILTER (priced) AS base_cost,
       sum(actual - base) FILTER (priced) AS rate_effect
FROM p GROUP BY ALL"""

RATE_TRENDS_SQL = f"""
WITH q AS (SELECT * FROM quote_facts WHERE taxa_venda > 0),
t AS (SELECT feed, data_fechamento, moeda_codigo, taxa_venda,
             last(taxa_venda) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 30 DAY PRECEDING) AS rate_30d,
             CAST(sum(taxa_venda) OVER month_to AS DOUBLE) / count(*) OVER month_to AS avg_30d,
             min(taxa_venda) OVER (w RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW) AS low_90d,
             max(taxa_venda) OVER (w RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW) AS high_90d
      FROM q WINDOW w AS (PARTITION BY feed, moeda_codigo ORDER BY data_fechamento),
          month_to AS (PARTITION BY feed, moeda_codigo ORDER BY data_fechamento RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW))
SELECT t.feed, t.data_fechamento, t.moeda_codigo, p.moeda_descricao, t.taxa_venda, t.rate_30d,
       CAST(t.taxa_venda AS DOUBLE) / CAST(t.rate_30d AS DOUBLE) - 1 AS change_30d, t.avg_30d, t.low_90d, t.high_90d
FROM t JOIN ({POINT_IN_TIME_QUOTES_SQL}) p USING (feed, data_fechamento, moeda_codigo)"""

CURRENCY_CORRELATIONS_SQL = """
WITH m AS (SELECT feed, moeda_codigo, data_fechamento, lag(data_fechamento) OVER w AS since,
                  ln(CAST(taxa_venda AS DOUBLE) / lag(CAST(taxa_venda AS DOUBLE)) OVER w) AS move
           FROM quote_facts WHERE taxa_venda > 0 WINDOW w AS (PARTITION BY feed, moeda_codigo ORDER BY data_fechamento))
SELECT a.feed, a.moeda_codigo AS codigo_a, b.moeda_codigo AS codigo_b, count(*) AS n_moves,
       CASE WHEN bool_or(a.move <> 0) AND bool_or(b.move <> 0) THEN corr(a.move, b.move) END AS correlation
FROM m a JOIN m b ON b.feed = a.feed AND b.data_fechamento = a.data_fechamento AND b.since = a.since AND b.moeda_codigo > a.moeda_codigo
GROUP BY ALL HAVING count(*) >= 20"""

CONVERSIONS_SQL: dict[str, str] = {
    "type_aware_conversion": TYPE_AWARE_CONVERSION_SQL,
    "cross_rate_conversion": CROSS_RATE_CONVERSION_SQL,
    "quotation_type_check": QUOTATION_TYPE_CHECK_SQL,
    "rate_calendar": RATE_CALENDAR_SQL,
    "import_cost_impact": IMPORT_COST_IMPACT_SQL,
    "rate_trends": RATE_TRENDS_SQL,
    "currency_correlations": CURRENCY_CORRELATIONS_SQL,
}
