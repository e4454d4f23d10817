"""Mixing the sources of a corpus to target weights.

The documents of each source get hash-random keys and are taken in key order until the source's budget of
words is spent; a source with a budget above its size is repeated. Running totals are computed in two
levels (key ranges, then rows within a range), so a source of any size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateplane.plans.warehouse import materialize
from rateplane.tables import read_table

#: Key ranges of each source.
RANGES = 1024

#: Weights of the sources in code point order, repeating.
CYCLE = (3.0, 1.0, 2.0)


def count_words(text: Column) -> Column:
    """Number of runs of bytes other than space and \\x09 to \\x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(totals: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """(source, weight): the weights of ``cycle`` in turn for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return totals.select("source", F.element_at(weights, (place % len(cycle) + 1).cast("int")).alias("weight"))


def source_targets(totals: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size) and (source, weight), one row per source.

    The targets share ``share`` of all words by weight. None goes over ``most`` times its source's size;
    what that cuts off is shared by the others. If sources are ordered by the level (words per unit of
    weight) at which they fill up, the level that spends the whole budget is the largest of those
    reached when all earlier sources are full.
    """
    every = Window.partitionBy()
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    known = (
        totals.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .drop("named")
        .withColumns({"most": F.col("source_size") * most, "full_at": F.col("source_size") * most / F.col("weight")})
    )
    before = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * share - before) / left
    return known.withColumn("level", level).select(
        "source", "source_size", F.least("most", F.max("level").over(every) * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    cycle: tuple[float, ...] = CYCLE,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    ranges: int = RANGES,
) -> DataFrame:
    """How much of each document a weighted mix of the sources takes.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns a row for each row given:
    doc_id, source, size (words), source_size, target, taken (words the mix takes, repeats counted: the
    source's budget is met to the word, so at most one document of a source is cut) and copies (whole
    copies nearest to that). ``share`` of all words are taken, at most ``most`` times the size of a source.

    The same rows always give the same mix. Repeated rows count as documents of their own. Null sources
    are one source; null texts have no words, and a source without words has target 0.
    The number of sources must fit one task; the number of documents need not.
    """
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = materialize(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), key.alias("key"))
        .withColumn("range", F.floor(F.shiftrightunsigned("key", 11) / F.lit(float(2**53)) * ranges).cast("int"))
    )
    parts = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    totals = parts.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(totals, cyclic_weights(totals, cycle), share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("source").alias("named"), F.col("range").alias("part"),
        F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("part_start"),
    )
    starts = starts.join(targets, F.col("named").eqNullSafe(F.col("source"))).drop("source")

    # A hash of doc_id alone is random only if taken from its high bits, compared as unsigned.
    order = Window.partitionBy("source", "range").orderBy(F.shiftrightunsigned("key", 1), "key", "doc_id", "size")
    within = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size, whole = F.col("size"), F.col("source_size")
    budget = F.round("target").cast("long")
    epochs = F.when(whole > 0, F.floor(budget / whole)).otherwise(0).cast("long")
    left = budget - epochs * whole - F.col("start")
    return (
        sized.withColumn("start", within)
        .join(starts, F.col("source").eqNullSafe(F.col("named")) & (F.col("range") == F.col("part")))
        .withColumn("start", F.col("start") + F.col("part_start"))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (epochs * size + F.greatest(F.lit(0), F.least(size, left))).alias("taken"),
            (epochs + F.when((left > 0) & (2 * left >= size), 1).otherwise(0)).alias("copies"),
        )
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents: words taken of each, with its source's size and target."""
    return mix_sources(read_table(spark, sf_dir, "documents")).drop("source", "copies")
