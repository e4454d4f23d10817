"""The quotation fact: one row per (feed, business date, currency code).

A batch of staging rows is reduced to one row per key before it meets the
fact, with partial aggregation on the map side, so repeated intraday lines of a
busy currency never travel through the shuffle one by one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateplane.operators.transforms import drop_invalid_keys
from rateplane.schemas import FACT_COLUMNS, FACT_KEY

_VALUES = [c for c in FACT_COLUMNS if c not in FACT_KEY]


def _pick_per_key(staging: DataFrame, latest: bool) -> DataFrame:
    rows = drop_invalid_keys(staging)
    pick = F.max_by if latest else F.min_by
    picked = pick(F.struct("seq", *_VALUES), "seq")
    return (rows.groupBy(*FACT_KEY).agg(picked.alias("r"))
                .select(*FACT_KEY, *[F.col(f"r.{c}").alias(c) for c in _VALUES],
                        F.col("r.seq").alias("seq")))


def latest_per_key(staging: DataFrame) -> DataFrame:
    """The last written staging row per fact key (highest seq), with its seq."""
    return _pick_per_key(staging, latest=True)


def first_per_key(staging: DataFrame) -> DataFrame:
    """The first written staging row per fact key (lowest seq), with its seq."""
    return _pick_per_key(staging, latest=False)


def fact_rebuild(staging: DataFrame) -> DataFrame:
    """The fact as all of staging defines it: the last written row per key."""
    return latest_per_key(staging).select(*FACT_COLUMNS)


def fact_upsert(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """New keys inserted; existing keys take the batch values, nulls included.

    One full outer join on the key: each side is shuffled once, and the batch
    side is already reduced to one row per key.
    """
    batch = latest_per_key(staging).select(*FACT_COLUMNS).withColumn("_in_batch", F.lit(True))
    old = fact.select(*FACT_COLUMNS)
    j = old.alias("o").join(batch.alias("b"), FACT_KEY, "full_outer")
    in_batch = F.col("b._in_batch").isNotNull()
    return j.select(*FACT_KEY, *[F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
                                 for c in _VALUES])


def latest_writes(rows: DataFrame) -> DataFrame:
    """Of all writes of a key, the last one: by fetch (time, then id), then staging row.

    Rows that no fetch is known for come before all others. The outcome is the same for any order and any repeats of the
    writes, and for any that are merged before.
    """
    order = ["fetched_at", "file_id", "seq"]
    last = F.max_by(F.struct(*_VALUES, *order), F.struct(*order))
    return rows.groupBy(*FACT_KEY).agg(last.alias("_last")).select(*FACT_KEY, *[f"_last.{c}" for c in [*_VALUES, *order]])


def fact_insert_ignore(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Only keys new to the fact are inserted, from their first written row."""
    batch = first_per_key(staging).select(*FACT_COLUMNS)
    new = batch.join(fact.select(*FACT_KEY), FACT_KEY, "left_anti")
    return fact.select(*FACT_COLUMNS).unionByName(new)


def upsert_actions(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Per key: 'insert' (batch only), 'update' (both) or 'keep' (fact only)."""
    batch = (drop_invalid_keys(staging).groupBy(*FACT_KEY)
             .agg(F.count(F.lit(1)).alias("n_batch_rows")))
    old = fact.select(*FACT_KEY).distinct().withColumn("_in_fact", F.lit(True))
    j = old.join(batch, FACT_KEY, "full_outer")
    action = (F.when(F.col("_in_fact").isNull(), "insert")
               .when(F.col("n_batch_rows").isNull(), "keep")
               .otherwise("update"))
    return j.select(*FACT_KEY, action.alias("action"),
                    F.coalesce("n_batch_rows", F.lit(0)).cast("bigint").alias("n_batch_rows"))
