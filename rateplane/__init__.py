"""rateplane: a Spark-native warehouse loader for daily exchange-rate feeds.

Publishers release one closing-rate CSV per business day.  rateplane fetches
those files, parses the locale-formatted lines, replaces each feed day in a
date-partitioned staging table, keeps a type-2 (SCD2) currency dimension and an
upserted quotation fact, and reports on the volume and quality of each load.

Every operator is a ``DataFrame -> DataFrame`` function, so the same code runs
for a single day, a long backfill or a Structured Streaming micro-batch.
"""

__version__ = "0.1.0"
