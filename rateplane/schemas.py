"""Declared schemas and column names of the warehouse tables.

Types are declared once and never inferred.  Column names follow the
warehouse's column names (Portuguese, as published by the feeds).
"""

from pyspark.sql import types as T

# Natural key of the quotation fact.
FACT_KEY = ["feed", "data_fechamento", "moeda_codigo"]
# Natural key of a currency in the dimension.
CURRENCY_KEY = ["feed", "moeda_codigo"]
# Attributes the SCD2 dimension tracks.
TRACKED = ["moeda_tipo", "moeda_descricao"]
# The four measures of a quotation.
RATES = ["taxa_compra", "taxa_venda", "paridade_compra", "paridade_venda"]

RATE_TYPE = T.DecimalType(15, 6)

# Staging: one row per parsed feed line, as loaded.
STAGING_COLUMNS = [
    "seq", "feed", "data_fechamento", "moeda_codigo", "moeda_tipo", "moeda_descricao",
    *RATES, "data_processamento",
]
STAGING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("data_fechamento", T.DateType()),
    T.StructField("moeda_codigo", T.IntegerType()),
    T.StructField("moeda_tipo", T.StringType()),
    T.StructField("moeda_descricao", T.StringType()),
    *[T.StructField(c, RATE_TYPE) for c in RATES],
    T.StructField("data_processamento", T.TimestampNTZType()),
])

# Fact: one row per (feed, business date, currency code).
FACT_COLUMNS = [*FACT_KEY, *RATES, "data_processamento"]
FACT_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("data_fechamento", T.DateType()),
    T.StructField("moeda_codigo", T.IntegerType()),
    *[T.StructField(c, RATE_TYPE) for c in RATES],
    T.StructField("data_processamento", T.TimestampNTZType()),
])

# Stored beside the rows of both tables: the fetch that wrote a row, and in the fact the staging row. They tell which of
# two writes is the later one, in whatever order they arrive. Rows older than the warehouse's own loads have nulls.
WRITER = [T.StructField("fetched_at", T.TimestampType()), T.StructField("file_id", T.LongType())]
STORED_STAGING_SCHEMA = T.StructType([*STAGING_SCHEMA, *WRITER])
STORED_FACT_SCHEMA = T.StructType([*FACT_SCHEMA, *WRITER, T.StructField("seq", T.LongType())])

# SCD2 currency dimension: one row per version of a currency.
DIM_COLUMNS = [
    "moeda_id", "feed", "moeda_codigo", "moeda_tipo", "moeda_descricao",
    "data_inicio", "data_fim", "registro_ativo",
]
DIM_SCHEMA = T.StructType([
    T.StructField("moeda_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("moeda_codigo", T.IntegerType()),
    T.StructField("moeda_tipo", T.StringType()),
    T.StructField("moeda_descricao", T.StringType()),
    T.StructField("data_inicio", T.DateType()),
    T.StructField("data_fim", T.DateType()),
    T.StructField("registro_ativo", T.BooleanType()),
])

# Landed fetch attempts: one row per HTTP GET of a daily file.
FEED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("uri", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

# Parsed lines of accepted files, before they are stamped for staging.
PARSED_LINE_COLUMNS = [
    "file_id", "feed", "ds", "line_no", "data_fechamento", "moeda_codigo",
    "moeda_tipo", "moeda_descricao", *RATES,
]

# Rejected files kept for inspection.
REJECT_COLUMNS = ["file_id", "feed", "ds", "reason", "line_no"]
