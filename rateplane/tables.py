"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table name (``<folder>/<name>.parquet``).
Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path from which a table streams whether it is one file or a folder of part files.

    A stream takes folders or patterns but not a plain file, so this is a pattern that only the table matches.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quotes_staged")


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_facts")


def read_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "currency_versions")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")


def read_load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_runs")


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feeds")
