"""Downloading the daily files over HTTP, on the executors.

Each run's URI is fetched once by an executor task (``mapInPandas``), and the
response status, raw bytes and fetch instant are landed as rows for later
parsing, so later steps never download again.  A 404 is a normal answer (no file
that day); a timeout or connection failure lands with a null status.
"""

import datetime as dt
import sys
import urllib.error
import urllib.request

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Seconds to wait for one daily file.
DEFAULT_TIMEOUT = 10.0

# Downloaded files that a task holds in memory at once.
FILES_HELD = 16

FETCH_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("uri", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def http_get(uri: str, timeout: float = DEFAULT_TIMEOUT):
    """Returns (status or None, body bytes or None, error text or None)."""
    if uri is None:
        return None, None, "no uri"
    try:
        with urllib.request.urlopen(uri, timeout=timeout) as resp:
            return resp.status, resp.read(), None
    except urllib.error.HTTPError as e:
        return e.code, e.read(), None
    except Exception as e:  # timeouts, DNS and connection failures land as rows
        return None, None, f"{type(e).__name__}: {e}"


def fetch_files(requests: DataFrame, timeout: float = DEFAULT_TIMEOUT, getter=None,
                partitions: int | None = None) -> DataFrame:
    """Fetches ``uri`` for every (run_id, feed, ds, uri) row on the executors.

    ``getter(uri, timeout)`` may replace the HTTP call, for example to read
    from object storage.  Rows are spread over ``partitions`` tasks so that
    downloads run in parallel across the cluster.
    """
    get = getter or http_get
    # Ship this module's code with the task, so executors need no install of it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def fetch_batches(batches):
        for pdf in batches:
            # Bodies are handed on a few at a time, so a task never holds those of a whole batch.
            for start in range(0, len(pdf), FILES_HELD):
                some = pdf.iloc[start:start + FILES_HELD]
                out = []
                for run_id, feed, ds, uri in zip(some["run_id"], some["feed"], some["ds"], some["uri"]):
                    status, body, error = get(uri, timeout)
                    out.append((run_id, feed, ds, uri, status, pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                                body, error))
                yield pd.DataFrame(out, columns=FETCH_SCHEMA.fieldNames()).astype(
                    {"http_status": "Int32"})

    src = requests.select("run_id", "feed", "ds", "uri")
    if partitions:
        src = src.repartition(partitions, "run_id")
    return src.mapInPandas(fetch_batches, FETCH_SCHEMA)
