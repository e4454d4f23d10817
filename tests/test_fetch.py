"""Downloading on the executors, with the HTTP call replaced by a fake."""

import datetime as dt

from rateplane.sources.feed_files import feed_availability
from rateplane.sources.fetch import FETCH_SCHEMA, fetch_files


def test_fetch_lands_status_and_bytes(spark):
    # Made-up responses for made-up URIs: a file, a missing day and a timeout.
    responses = {"u/ok.csv": (200, b"23/06/2025;220;A;USD;5,5;5,5;1;1\n", None),
                 "u/missing.csv": (404, b"<html>no</html>", None),
                 "u/slow.csv": (None, None, "TimeoutError: timed out")}

    def fake_get(uri, timeout):
        return responses[uri]

    requests = spark.createDataFrame(
        [(1, "FX", dt.date(2025, 6, 23), "u/ok.csv"), (2, "FX", dt.date(2025, 6, 24), "u/missing.csv"),
         (3, "FX", dt.date(2025, 6, 25), "u/slow.csv")], "run_id long, feed string, ds date, uri string")
    landed = fetch_files(requests, getter=fake_get, partitions=2)
    assert landed.schema == FETCH_SCHEMA
    got = {r.run_id: (r.http_status, r.body, r.error) for r in landed.collect()}
    assert got == {1: (200, bytearray(b"23/06/2025;220;A;USD;5,5;5,5;1;1\n"), None),
                   2: (404, bytearray(b"<html>no</html>"), None),
                   3: (None, None, "TimeoutError: timed out")}
    files = landed.withColumn("file_id", landed.run_id)
    availability = {r.ds: r.availability for r in feed_availability(requests, files).collect()}
    assert availability == {dt.date(2025, 6, 23): "ok", dt.date(2025, 6, 24): "missing",
                            dt.date(2025, 6, 25): "error"}
