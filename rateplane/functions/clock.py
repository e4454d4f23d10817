"""Clock conversions that do not depend on the session time zone.

Stored timestamps are zoneless wall-clock values (``timestamp_ntz``).  Instants
(``timestamp`` columns such as ``fetched_at``) are converted through their epoch
microseconds, so the result is the same whatever ``spark.sql.session.timeZone``
is set to.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the publishers' and the loader's wall clock.
LOADER_ZONE = "America/Sao_Paulo"

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(instant) -> Column:
    """An instant as its UTC wall-clock time, zoneless, to the microsecond."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch())


def local_wall_clock(instant, zone: str = LOADER_ZONE) -> Column:
    """An instant as wall-clock time in ``zone``, truncated to whole seconds."""
    seconds = F.floor(F.unix_micros(_col(instant)) / F.lit(1_000_000))
    utc_seconds = F.timestamp_add("SECOND", seconds, _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_seconds)


def date_epoch_millis(d) -> Column:
    """Epoch milliseconds of a date at midnight, read as UTC."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(86_400_000)


def wall_clock_epoch_millis(ts) -> Column:
    """Epoch milliseconds of a zoneless wall-clock timestamp, read as UTC."""
    return F.floor(F.timestamp_diff("MICROSECOND", _epoch(), _col(ts)) / F.lit(1000)).cast("bigint")


def millis_to_wall_clock(ms) -> Column:
    """Epoch milliseconds to a zoneless UTC wall-clock timestamp."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def truncate_to_day(ts) -> Column:
    """Drops the time of day: the business date of a timestamp."""
    return _col(ts).cast("date")


def previous_day(d) -> Column:
    """The day before: where a closed SCD2 version ends (``data_fim`` is inclusive)."""
    return F.date_sub(_col(d), 1)


def loader_today(spark, zone: str = LOADER_ZONE):
    """Today's calendar date on the loader's wall clock (one value, for a load's parameters)."""
    return spark.range(1).select(truncate_to_day(local_wall_clock(F.current_timestamp(), zone))).first()[0]
