"""JDBC: read and append warehouse tables in a relational database.

Reads are split into parallel range queries on a numeric or date partition
column, so a large table is not pulled through one connection.  Appends use
batched inserts from every partition.
"""

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Reads ``table``; with ``partition_column`` the read runs as parallel ranges.

    The bounds are asked of the database itself (one small MIN/MAX query), so
    the split follows the data.
    """
    def reader(**options: str):
        # A new one each time: Spark refuses a reader that holds both query and dbtable.
        return spark.read.format("jdbc").options(url=url, **(properties or {}), **options)

    if partition_column is None:
        return reader(dbtable=table).load()
    bounds = reader(query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}").load().first()
    if bounds is None or bounds[0] is None:
        return reader(dbtable=table).load()
    return reader(dbtable=table, partitionColumn=partition_column, lowerBound=str(bounds[0]),
                  upperBound=str(bounds[1]), numPartitions=str(num_partitions)).load()


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                properties: dict | None = None) -> None:
    """Appends rows with batched inserts, one connection per partition."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .option("batchsize", str(batch_size)).options(**(properties or {}))
       .mode("append").save())
