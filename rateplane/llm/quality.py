"""Quality filtering by importance resampling.

Two generative models of hashed n-grams are counted, one over target texts known to be good and one over the
whole raw corpus. A document's log weight is how much likelier the target model makes its average n-gram than the raw one, times
a standard length: long documents would otherwise get extreme weights from small differences such as language.
Gumbel noise added to the log weights turns taking the k largest into sampling k documents without
replacement in proportion to their weights.

The n-grams are runs of four bytes, which tell prose from symbol junk and shouting, and pairs of
neighbouring words, which count only as "the same word again" or not and so tell prose from loops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateplane.llm.columns import spare_name
from rateplane.llm.text_hashing import blocks, word_hashes
from rateplane.plans.warehouse import materialize
from rateplane.tables import read_table

#: Buckets of the hashed byte runs; two more hold the word pairs.
BYTE_BUCKETS = 2**14
REPEATED, CHANGED = BYTE_BUCKETS, BYTE_BUCKETS + 1
BUCKETS = BYTE_BUCKETS + 2

#: n-grams of each kind that every document counts as.
STANDARD_LENGTH = 50.0

#: Log weight from which documents count as good: e**-0.3 an n-gram.
LEAST_WEIGHT = -0.3 * STANDARD_LENGTH

#: Bytes of text handled at once; these counts take the most memory for each byte.
BLOCK = 500_000

#: Most good documents that the target model is counted over.
TARGET_DOCUMENTS = 20_000


def byte_runs(data: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes that start at each position."""
    if len(data) < 4:
        return np.zeros(0, dtype=np.int64)
    x = data.astype(np.uint32)
    runs = x[:-3] | x[1:-2] << np.uint32(8) | x[2:-1] << np.uint32(16) | x[3:] << np.uint32(24)
    return (runs * np.uint32(0x9E3779B1) >> np.uint32(18)).astype(np.int64)


def sums_by_text(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of values[start:end] for each text; ends before starts count as none."""
    total = np.r_[0.0, np.cumsum(values, dtype=np.float64)]
    starts = np.minimum(starts, len(values))
    return total[np.clip(ends, starts, len(values))] - total[starts]


def repeats(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pairs of equal neighbouring words, pairs of different ones) in each text."""
    words, bounds = word_hashes(data, offsets)
    same = sums_by_text(words[1:] == words[:-1], bounds[:-1], bounds[1:] - 1)
    return same, np.maximum(np.diff(bounds) - 1, 0) - same


def count_ngrams(docs: DataFrame, is_target: Column) -> np.ndarray:
    """Counts of every bucket over all rows and over the target rows, as a (2, BUCKETS) array."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            wanted = np.asarray(batch["is_target"].to_numpy(zero_copy_only=False), dtype=bool)
            for row, data, offsets in blocks(batch["text"], BLOCK):
                runs, same = byte_runs(data), repeats(data, offsets)
                place = np.arange(len(runs))
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(runs)]
                whole = place + 4 <= offsets[text + 1]
                targets = wanted[row : row + len(offsets) - 1]
                for k, used in ((0, whole), (1, whole & targets[text])):
                    counts[k, :BYTE_BUCKETS] += np.bincount(runs[used], minlength=BYTE_BUCKETS)
                for k, used in ((0, slice(None)), (1, targets)):
                    counts[k, REPEATED] += int(same[0][used].sum())
                    counts[k, CHANGED] += int(same[1][used].sum())
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], names=["bucket", "every", "target"])

    rows = docs.select("text", F.coalesce(is_target, F.lit(False)).alias("is_target")).mapInArrow(count, "bucket long, every long, target long")
    out = np.zeros((2, BUCKETS), dtype=np.int64)
    for bucket, every, target in rows.groupBy("bucket").agg(F.sum("every"), F.sum("target")).collect():  # BUCKETS rows at most
        out[:, bucket] = every, target
    return out


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """log(target probability / raw probability) of each bucket among its kind, with one added to every count."""

    def log_probability(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 1.0) / (counts.sum() + len(counts)))

    kinds = counts[:, :BYTE_BUCKETS], counts[:, BYTE_BUCKETS:]
    return np.concatenate([log_probability(target) - log_probability(raw) for raw, target in kinds])


def log_weights(ratios: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    same, changed = repeats(data, offsets)
    runs = sums_by_text(ratios[byte_runs(data)], offsets[:-1], offsets[1:] - 3) / np.maximum(np.diff(offsets) - 3, 1)
    pairs = (same * ratios[REPEATED] + changed * ratios[CHANGED]) / np.maximum(same + changed, 1)
    return STANDARD_LENGTH * (runs + pairs)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log of how much likelier the target model makes each whole text than the raw one; 0 for no text."""

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            column = pa.array(texts, type=pa.large_string(), from_pandas=True)
            yield pd.Series(np.concatenate([np.zeros(0), *[log_weights(ratios, data, offsets) for _, data, offsets in blocks(column, BLOCK)]]))

    return weigh(text)


def gumbel(key: Column, seed: int = 0) -> Column:
    """Gumbel noise that depends on the key and the seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(2**53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, steps: int = 4096) -> float:
    """The k-th largest value of a one-column frame, by counting in ever narrower ranges.

    With fewer than k values it is minus infinity. Each pass brings ``steps`` counts to the driver.
    """
    name = values.columns[0]
    low, high, n = values.agg(F.min(name), F.max(name), F.count(name)).first()
    if k > n or k < 1:
        return float("-inf") if k > n else float("inf")
    while low < high:
        width = (high - low) / steps
        step = F.least(F.floor((F.col(name) - low) / width), F.lit(steps - 1)) if width > 0 else F.lit(0)
        found = values.filter(F.col(name).between(low, high)).groupBy(step.alias("step")).agg(F.count("*"), F.min(name), F.max(name)).collect()
        if len(found) == 1:  # neighbouring floating-point numbers
            return values.filter(F.col(name).between(low, high)).select(name).distinct().orderBy(F.desc(name)).first()[0]
        for _, count, least, most in sorted(found, reverse=True):
            if k <= count:
                low, high = least, most
                break
            k -= count
    return low


def resample(docs: DataFrame, is_target: Column, least_weight: float = LEAST_WEIGHT, seed: int = 0) -> DataFrame:
    """The documents that importance resampling keeps, with log_weight added.

    Reads ``doc_id`` and ``text``; all other columns pass through, but an own log_weight column is replaced.
    ``is_target`` marks known good rows. As many rows are sampled as have a log weight of ``least_weight``
    or more, so noise only decides between documents near that bound. Texts too short for an n-gram
    weigh 0 and so do null and empty ones. Rows with the same doc_id get the same noise; ties with the last one sampled stay.
    """
    ratios = log_ratios(count_ngrams(docs, is_target))
    weight = log_weight(F.col("text"), ratios)
    scored = materialize(docs.select("doc_id", weight.alias("log_weight")))
    k = scored.filter(F.col("log_weight") >= least_weight).count()
    noise = gumbel(F.col("doc_id"), seed)
    bound = kth_largest(scored.select((F.col("log_weight") + noise).alias("key")), k)
    return docs.withColumn("log_weight", weight).filter(F.col("log_weight") + noise >= bound)


def good_documents(spark: SparkSession, sf_dir: str, limit: int = TARGET_DOCUMENTS) -> DataFrame:
    """doc_id of at most ``limit`` documents labelled good, the same ones each time."""
    labels = read_table(spark, sf_dir, "labels").filter(F.col("quality") == 1)
    return labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def keep_good(docs: DataFrame, good: DataFrame) -> DataFrame:
    """``resample`` with the rows of ``docs`` that ``good`` (a bounded list of doc_id) names as target."""
    name = spare_name(docs, "good_id")
    marked = docs.join(F.broadcast(good.withColumnsRenamed({"doc_id": name})), F.col("doc_id") == F.col(name), "left")
    return resample(marked, F.col(name).isNotNull()).drop(name)


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of good quality, with their importance weights."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return keep_good(docs, good_documents(spark, sf_dir)).select("doc_id", "log_weight")
