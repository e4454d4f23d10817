"""Random small inputs: the set-based SCD2 merge equals the row-by-row walk."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rateplane.operators import scd2
from rateplane.schemas import DIM_COLUMNS, DIM_SCHEMA, STAGING_SCHEMA
from tests import brute_force as bf

DAY0 = dt.date(2024, 1, 1)
# Invented attribute values, including padding, a no-break space and nulls.
TYPES = st.sampled_from(["A", "B", " A", None])
SYMBOLS = st.sampled_from(["USD", "USD ", "EUR", "usd", "X Y", " EUR", None])

staging_row = st.tuples(st.sampled_from(["F1", "F2"]), st.sampled_from([1, 2, 3, None]), st.integers(0, 6),
                        TYPES, SYMBOLS)
dim_row = st.tuples(st.sampled_from(["F1", "F2"]), st.sampled_from([1, 2, 3]), st.sampled_from(["A", "B", None]),
                    st.sampled_from(["USD", "EUR", None]), st.integers(0, 5), st.booleans())


def versions_of(rows):
    return Counter(tuple(r[c] for c in DIM_COLUMNS) for r in rows)


def to_staging(spark, items):
    rows = [(i + 1, feed, DAY0 + dt.timedelta(days=d), code, tipo, sym, None, None, None, None,
             dt.datetime(2024, 1, 1)) for i, (feed, code, d, tipo, sym) in enumerate(items)]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def to_dim(spark, items):
    rows = []
    for i, (feed, code, tipo, sym, start, active) in enumerate(items):
        begin = DAY0 + dt.timedelta(days=start)
        rows.append((i + 1, feed, code, tipo, sym, begin, None if active else begin + dt.timedelta(days=1), active))
    return spark.createDataFrame(rows, DIM_SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(staging_row, min_size=1, max_size=14), st.lists(dim_row, max_size=5))
def test_merge_matches_walk(spark, staging_items, dim_items):
    staging = to_staging(spark, staging_items)
    dim = to_dim(spark, dim_items)
    got = [r.asDict() for r in scd2.scd2_merge(dim, staging).collect()]
    want = bf.scd2_merge([r.asDict() for r in dim.collect()], [r.asDict() for r in staging.collect()])
    key = versions_of
    assert key(got) == key(want)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(staging_row, min_size=1, max_size=14))
def test_sequence_replay_matches_walk(spark, staging_items):
    staging = to_staging(spark, staging_items)
    got = [r.asDict() for r in scd2.scd2_sequence_replay(staging).collect()]
    want = bf.sequence_replay([r.asDict() for r in staging.collect()])
    key = versions_of
    assert key(got) == key(want)
