"""Consecutive numbering of rows in a global order, without a one-task window.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Here rows are range-partitioned on the order columns, numbered within
each range, and shifted by the sizes of the ranges before them.  Only one small
row per range reaches the final offset window, so the work stays spread over
the cluster however many rows are numbered.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateplane.plans.warehouse import materialize

_BUCKET = "__range_bucket"
_LOCAL = "__local_number"
_OFFSET = "__range_offset"


def number_in_order(df: DataFrame, order: list, out: str, start=0, weight=None,
                    buckets: int | None = None) -> DataFrame:
    """Adds ``out`` = start + 1, 2, 3 ... following ``order``.

    ``order`` must be a total order (unique per row) for the numbers to be
    repeatable.  ``start`` may be a number or a scalar ``Column`` (for example
    the current maximum id).  With ``weight`` (a column of non-negative counts)
    the row receives start + the running sum of weights up to and including it,
    which reserves a block of numbers per row.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = F.lit(1).cast("bigint") if weight is None else (
        F.col(weight) if isinstance(weight, str) else weight).cast("bigint")
    # Stored once: every range exchange samples its own boundaries, so sizes and
    # running numbers computed from two of them would not fit together.
    ranged = materialize(df.repartitionByRange(buckets, *order_cols)
                         .withColumn(_BUCKET, F.spark_partition_id())
                         .withColumn("__w", w))
    local = ranged.withColumn(
        _LOCAL,
        F.sum("__w").over(Window.partitionBy(_BUCKET).orderBy(*order_cols)
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sizes = ranged.groupBy(_BUCKET).agg(F.sum("__w").alias("__size"))
    offsets = sizes.select(
        _BUCKET,
        F.coalesce(F.sum("__size").over(Window.orderBy(_BUCKET)
                                        .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias(_OFFSET))
    start_col: Column = start if isinstance(start, Column) else F.lit(start)
    # One row per range: a size bound that does not grow with the data.
    return (local.join(F.broadcast(offsets), _BUCKET)
                 .withColumn(out, (start_col + F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint"))
                 .drop(_BUCKET, _LOCAL, _OFFSET, "__w"))
