"""Incremental loading with Structured Streaming.

Landed fetches (or staging rows) are read as a file stream with a declared
schema; each micro-batch is applied with ``foreachBatch`` by the same set-based
load plans as a batch run.  The stream's checkpoint saves progress, so a
stopped job resumes where it stopped.  ``foreachBatch`` may replay the last
micro-batch after a failure, so every apply is idempotent:

* files already applied are skipped; a file counts as applied only once all
  steps of its load are done;
* the rows of staging and fact keep which fetch wrote them, so applying a file
  again doubles nothing;
* the dimension merge changes nothing when applied twice.

Nothing is dropped for lateness: a file for any past day is applied whenever it
arrives, so there is no watermark.  A file that arrives after a newer one
overwrites nothing of it, neither in staging nor in the fact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateplane.plans.loads import apply_files, load_staging_into_warehouse, upsert_fact
from rateplane.plans.warehouse import Warehouse, intermediates_removed, path_exists
from rateplane.schemas import FEED_FILES_SCHEMA, STAGING_SCHEMA
from rateplane.sources.feed_files import annotate_files, parsed_lines

# Marks that what staging held when the stream first started has reached the warehouse.
_STAGING_APPLIED = "_staging_applied"


def _file_stream(spark: SparkSession, schema, source: str, file_glob: str | None,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def read_landed_files(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Landed fetches as a stream of the Parquet files in folder ``source``.

    ``file_glob`` restricts the stream to matching file names.
    """
    return _file_stream(spark, FEED_FILES_SCHEMA, source, file_glob, max_files_per_trigger)


class FeedFileBatches:
    """The ``foreachBatch`` function of the incremental load.

    The first micro-batch also applies the staging rows that were already there.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.marker = wh.path(_STAGING_APPLIED)

    def __call__(self, fetches: DataFrame, epoch_id: int) -> None:
        started = path_exists(self.wh.spark, self.marker)
        # A file may land twice at once.
        apply_files(self.wh, fetches.dropDuplicates(["file_id"]), all_staging=not started)
        if not started:
            _touch(self.wh.spark, self.marker)

    def catch_up(self) -> None:
        """Applies all of staging if no micro-batch has done it yet."""
        if not path_exists(self.wh.spark, self.marker):
            load_staging_into_warehouse(self.wh, self.wh.staging(writers=True))
            _touch(self.wh.spark, self.marker)


def incremental_load(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                     max_files_per_trigger: int | None = None, until_caught_up: bool = True,
                     file_glob: str | None = None):
    """Keeps staging, dimension and fact current from landed files.

    With ``until_caught_up`` the query processes everything available and
    stops (``availableNow``); otherwise it keeps running and the caller owns
    the returned ``StreamingQuery``.
    """
    wh.create_tables()
    batches = FeedFileBatches(wh)
    writer = (read_landed_files(spark, source, max_files_per_trigger, file_glob)
              .writeStream.foreachBatch(batches)
              .option("checkpointLocation", checkpoint))
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        # With nothing new to read, the existing staging still reaches the warehouse.
        batches.catch_up()
        return query
    return writer.start()


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


# -- daily volume of parsed lines -------------------------------------------

def daily_volume_stream(fetches: DataFrame) -> DataFrame:
    """Parsed lines per feed and business date from a stream of fetches.

    Replayed files count once (``dropDuplicates`` on the file id keeps the
    seen ids in the state store); per-date groups keep a set of file ids,
    which is bounded by the fetches of one feed day.
    """
    unique = fetches.dropDuplicates(["file_id"])
    lines = parsed_lines(annotate_files(unique), with_fetched_at=True)
    return (lines.groupBy("feed", "data_fechamento")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.size(F.collect_set("file_id")).cast("bigint").alias("n_files"),
                      F.max("fetched_at").alias("last_fetched_at")))


def streaming_daily_volume(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           file_glob: str | None = None) -> DataFrame:
    """Runs the daily-volume stream until caught up; the running result is a table.

    Each micro-batch emits the groups it changed (update mode) and they
    replace their old rows in a new snapshot of the result table.
    """
    counts = daily_volume_stream(read_landed_files(spark, source, max_files_per_trigger, file_glob))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        target = f"{result_path}/v{epoch_id:08d}"
        previous = _latest_snapshot(spark, result_path, below=epoch_id)
        if previous is not None:
            batch = previous.join(batch.select("feed", "data_fechamento"),
                                  ["feed", "data_fechamento"], "left_anti").unionByName(batch)
        batch.write.mode("overwrite").parquet(target)

    query = (counts.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return _latest_snapshot(spark, result_path)


def _latest_snapshot(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    from rateplane.plans.warehouse import list_folders
    versions = [int(n[1:]) for n in list_folders(spark, root)
                if n.startswith("v") and path_exists(spark, f"{root}/{n}/_SUCCESS")]
    if below is not None:
        versions = [v for v in versions if v < below]
    if not versions:
        return None
    return spark.read.parquet(f"{root}/v{max(versions):08d}")


# -- fact kept current from staging rows -------------------------------------

def streaming_fact_upsert(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          file_glob: str | None = None) -> DataFrame:
    """Upserts each micro-batch of staging rows into the fact.

    A key's values come from its highest-seq row: a micro-batch row never
    overwrites a fact row written from a higher seq, so any arrival order and
    any replay give the same fact.
    """
    wh.create_tables()
    stream = _file_stream(spark, STAGING_SCHEMA, source, file_glob, max_files_per_trigger)

    @intermediates_removed()
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        upsert_fact(wh, batch)

    query = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return wh.fact()
