"""Removing passages that already occurred, found by sorting suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier in the corpus. Sorting the suffixes
at every byte would take many times the corpus in space, so only some are taken: each window of that length
has an anchor, the run of ``KMER`` bytes in it with the least hash. Equal windows have equal anchors in the
same place, so only windows with a common anchor need comparing.

Neighbouring windows with one anchor form a stretch. A stretch that occurred before as a whole is settled by
its hash. What remains are the edges of repeated passages, where stretches share an anchor but differ further
out. Each task sorts the suffixes that start at these anchors into runs, front-coded (every suffix without the
prefix it shares with the one before), and a loser tree merges the runs. The tree knows how long a prefix each waiting
suffix shares with the last one that left, and never compares those bytes again. Suffixes with a common
anchor leave it side by side, and their windows are then compared byte for byte.

An anchor in a line that very many texts share has too many contexts for one task. Its windows are spread by a hash of
their bytes instead, so that equal ones still meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateplane.llm.text_hashing import blocks, mix, window_hashes
from rateplane.plans.warehouse import materialize
from rateplane.tables import read_table

LENGTH, KMER = 100, 32

#: Longest piece of a text whose windows are hashed at once, and bits for a place in it.
PIECE, PLACE_BITS = 8_000_000, 24

#: Most differing stretches with a common anchor that are compared in one task.
CROWD = 4096

#: Bits of the filter that keeps texts without edges from being shuffled; it only saves work.
FILTER_BITS = 2**22


def stretches(data: np.ndarray, ends: np.ndarray, length: int, k: int) -> tuple[np.ndarray, ...]:
    """(first start, last start, anchor, anchor hash, stretch hash) of the windows of texts that lie side by side.

    ``ends`` has the end of the text that each byte belongs to.
    """
    n = len(data) - length + 1
    if n < 1:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    hashes = mix(window_hashes(data, k))
    # Hash above, place below: the least value is the least hash, and the leftmost of equal ones.
    least = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, size = length - k + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if width > size:
        least = np.minimum(least[: size - width], least[width - size :])
    anchors = (least[:n] & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)
    anchors[np.arange(n) + length > ends[:n]] = -1
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    last = np.r_[first[1:], n] - 1
    real = anchors[first] >= 0
    first, last = first[real], last[real]
    at = anchors[first]
    windows = window_hashes(data, length)
    shape = ((at - first) * length + last - first).astype(np.uint64)
    return first, last, at, hashes[at], mix(mix(windows[first]) + windows[last] * np.uint64(3) + shape)


def find_stretches(docs: DataFrame, length: int, k: int) -> DataFrame:
    """All stretches: key, whole, doc_id, start, last, anchor and known.

    ``key`` is the anchor's hash and ``whole`` that of the stretch. Of equal stretches in one block of texts only
    the first keeps them; the others are ``known`` to be repeats and get a key of their own, so even a
    passage found everywhere comes but once from each block.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, data, offsets in blocks(batch["text"]):
                for start in range(0, max(len(data), 1), PIECE):
                    piece = data[start : start + PIECE + length - 1]
                    text = np.searchsorted(offsets, np.arange(start, start + len(piece)), side="right") - 1
                    first, last, at, key, whole = stretches(piece, offsets[text + 1] - start, length, k)
                    begin, doc = offsets[text[first]] - start, ids[row + text[first]]
                    order = np.lexsort((first - begin, doc, whole, key))
                    fields = [x[order] for x in (key, whole, doc, first - begin, last - begin, at - begin)]
                    same = np.r_[False, (fields[0][1:] == fields[0][:-1]) & (fields[1][1:] == fields[1][:-1])] if len(order) else np.zeros(0, dtype=bool)
                    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(order)))) if len(order) else order
                    known = same & ((fields[2] != fields[2][leader]) | (fields[3] != fields[3][leader]))
                    fields[0] = np.where(known, mix(fields[0] + np.arange(len(order), dtype=np.uint64) + np.uint64(start + row)), fields[0])
                    arrays = [fields[0].view(np.int64), fields[1].view(np.int64), *fields[2:3], *[x.astype(np.int32) if len(data) < 2**31 else x for x in fields[3:]], known]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["key", "whole", "doc_id", "start", "last", "anchor", "known"])

    schema = "key long, whole long, doc_id long, start int, last int, anchor int, known boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share the first ``known`` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    low, high = known, end
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """(shared, rest) of each of some sorted strings: the prefix it shares with the one before, and what follows."""
    shared = [0, *map(common_prefix, suffixes[:-1], suffixes[1:])] if suffixes else []
    return shared, [s[n:] for n, s in zip(shared, suffixes, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """(run, place, suffix, prefix shared with the suffix before) of all suffixes in order, by a loser tree.

    Each waiting suffix knows the prefix it shares with the last winner. Of two, the one that shares more comes
    first; only if they share equally much are bytes compared, from there on. On its way up, each match
    leaves the loser with the prefix that it shares with the winner.
    """
    n = len(runs)
    places, heads = [0] * n, [rests[0] if rests else None for _, rests in runs]
    shares = [0] * n

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser)"""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        both = common_prefix(x, y, shares[a])
        winner, loser = (a, b) if x[both : both + 1] <= y[both : both + 1] else (b, a)
        shares[loser] = both
        return winner, loser

    losers = [-1] * n

    def build(node: int) -> int:
        if node >= n:
            return node - n
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1) if n else -1
    while n and heads[winner] is not None:
        suffix = heads[winner]
        yield winner, places[winner], suffix, shares[winner]
        shared, rests = runs[winner]
        places[winner] += 1
        if places[winner] < len(rests):
            shares[winner] = shared[places[winner]]
            heads[winner] = suffix[: shares[winner]] + rests[places[winner]]
        else:
            heads[winner] = None
        node = (winner + n) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(alike: list[tuple[int, int, bytes, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, end) of the repeats among stretches (doc_id, start, bytes, anchor) with a common anchor."""
    seen: dict[tuple[int, bytes], tuple[int, int]] = {}
    for doc_id, start, text, anchor in sorted(alike):
        end = -1
        for i in range(len(text) - length + 1):
            here = (doc_id, start + i)
            if seen.setdefault((anchor - i, text[i : i + length]), here) != here:
                if end < i:
                    if end > 0:
                        yield doc_id, start + begin, start + end
                    begin = i
                end = i + length
        if end > 0:
            yield doc_id, start + begin, start + end


def edge_runs(edges: DataFrame, length: int, ranges: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at the anchors of ``edges`` (doc_id, text, stretches), one a range and batch.

    Suffixes are in order of a hash of their first ``KMER`` bytes, then of themselves, so all ranges are equally full.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, own in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "stretches")), strict=True):
                data = text.encode()
                for s in own:
                    start, at = s["start"], s["anchor"]
                    key = (s["key"] % 2**64).to_bytes(8, "big")
                    found.append((key + data[at : s["last"] + length], data[start:at], doc_id, start))
            found.sort()
            for part, own in groupby(found, key=lambda x: int.from_bytes(x[0][:4], "big") * ranges >> 32):
                suffixes, before, ids, starts = map(list, zip(*own, strict=True))
                yield pa.RecordBatch.from_pylist([dict(zip(RUN_COLUMNS, (part, *front_code(suffixes), before, ids, starts), strict=True))], schema=RUN_SCHEMA)

    return edges.mapInArrow(make, "part int, shared array<int>, rests array<binary>, before array<binary>, ids array<long>, starts array<long>")


RUN_COLUMNS = ("part", "shared", "rests", "before", "ids", "starts")
RUN_SCHEMA = pa.schema([
    ("part", pa.int32()), ("shared", pa.list_(pa.int32())), ("rests", pa.list_(pa.binary())),
    ("before", pa.list_(pa.binary())), ("ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
])


def edge_repeats(runs: DataFrame, length: int, k: int) -> DataFrame:
    """(doc_id, start, end) of the repeated windows at the edges, from merging all runs of each range."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        alike: list[tuple[int, int, bytes, int]] = []
        columns = [[x.tolist() for x in rows[c]] for c in RUN_COLUMNS[1:]]
        for run, place, suffix, shared in merge_runs(list(zip(columns[0], columns[1], strict=True))):
            if shared < 8 + k:
                if len(alike) > 1:
                    found += repeated_windows(alike, length)
                alike = []
            before = columns[2][run][place]
            alike.append((int(columns[3][run][place]), int(columns[4][run][place]), before + suffix[8:], len(before)))
        if len(alike) > 1:
            found += repeated_windows(alike, length)
        return pd.DataFrame(found, columns=["doc_id", "start", "end"], dtype="int64")

    return runs.groupBy("part").applyInPandas(merge, "doc_id long, start long, end long")


def crowded_repeats(edges: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end) of the repeated windows of ``edges`` (doc_id, text, stretches), spread by anchor and hash."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "stretches")), strict=True):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                hashes = [mix(window_hashes(data[s["start"] : s["last"] + length], length)).view(np.int64) for s in own]
                sizes = [len(h) for h in hashes]
                starts = np.concatenate([np.arange(s["start"], s["last"] + 1, dtype=np.int64) for s in own])
                keys = np.repeat(np.array([s["key"] for s in own], dtype=np.int64), sizes)
                arrays = [keys, np.concatenate(hashes), np.full(len(starts), doc_id, dtype=np.int64), starts]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["key", "window", "doc_id", "start"])

    windows = materialize(edges.mapInArrow(make, "key long, window long, doc_id long, start long"))
    place = F.struct("doc_id", "start")
    first = windows.groupBy("key", "window").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    again = windows.join(first, ["key", "window"]).filter(place > F.col("first"))
    return again.select("doc_id", "start", (F.col("start") + length).alias("end"))


def maybe_in(ids: DataFrame) -> np.ndarray:
    """A bitmap in which every id of a one-column frame has its bit set."""
    places = ids.select(F.pmod(F.xxhash64(ids.columns[0]), F.lit(FILTER_BITS)).alias("bit"))
    words = places.groupBy(F.floor(F.col("bit") / 32).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))"))
    bits = np.zeros(FILTER_BITS // 32, dtype=np.int64)
    for word, found in words.collect():  # FILTER_BITS / 32 rows at most
        bits[word] = found
    return bits


def repeated_spans(docs: DataFrame, length: int = LENGTH, k: int = KMER, crowd: int = CROWD) -> DataFrame:
    """doc_id and spans (start and end in bytes, ordered, apart) of what is to be removed from each document.

    Reads ``doc_id`` and ``text``; other columns are ignored. Earlier means a smaller doc_id or, in the same text, an
    earlier start. Matches never cross texts and are judged on the texts as given. Documents without
    repeats, such as null, empty and short ones, have no row. Rows that repeat a doc_id count as one document.
    """
    every = find_stretches(docs, length, k)
    by_anchor, by_whole = Window.partitionBy("key"), Window.partitionBy("key", "whole")
    place = F.struct("doc_id", "start")
    marked = every.withColumns({
        "repeated": F.col("known") | (place > F.min(place).over(by_whole)),
        "edge": F.min("whole").over(by_anchor) != F.max("whole").over(by_anchor),
    })
    shared = materialize(marked.filter("repeated or edge").select("key", "doc_id", "start", "last", "anchor", "repeated"))
    edges = shared.filter("not repeated")
    crowds = materialize(edges.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > crowd).select("key"))
    bits = maybe_in(edges.select("doc_id"))

    @F.pandas_udf("boolean")
    def may_have_edges(bit: pd.Series) -> pd.Series:
        return pd.Series(bits[bit // 32] >> bit % 32 & 1 == 1)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("text is not null")
    texts = texts.filter(may_have_edges(F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def with_texts(some: DataFrame) -> DataFrame:
        by_doc = some.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "last", "anchor")).alias("stretches"))
        return texts.join(by_doc, "doc_id").select("doc_id", "text", "stretches")

    if crowds.isEmpty():
        at_edges = edge_repeats(edge_runs(with_texts(edges), length, ranges), length, k)
    else:
        few, many = (edges.join(F.broadcast(crowds), "key", how) for how in ("left_anti", "left_semi"))
        at_edges = edge_repeats(edge_runs(with_texts(few), length, ranges), length, k).unionByName(crowded_repeats(with_texts(many), length))
    whole = shared.filter("repeated").select("doc_id", F.col("start").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end"))
    # Spans that touch become one.
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = whole.unionByName(at_edges).withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    spans = spans.withColumn("span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def cut(data: bytes, spans: list) -> bytes:
    """The bytes outside the spans."""
    if spans is None or not len(spans):
        return data
    edges = [0, *[x for s in spans for x in (s["start"], s["end"])], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of ``text``; a character cut in two goes as well."""

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else cut(t.encode(), s).decode(errors="ignore") for t, s in zip(texts, spans, strict=True)], dtype=object)

    spans = repeated_spans(docs, length).withColumnsRenamed({"doc_id": "_doc_id", "spans": "_spans"})
    joined = docs.join(spans, F.col("doc_id") == F.col("_doc_id"), "left")
    return joined.withColumn("text", remaining("text", "_spans")).select(*docs.columns)


def repeat_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that occurred before: sizes, spans and a digest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    @F.pandas_udf("binary")
    def remaining(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut(t.encode(), s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    size, spans = F.octet_length("text").cast("long"), F.col("spans")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    joined = docs.join(repeated_spans(docs), "doc_id", "left")
    whole = F.sha2(F.col("text").cast("binary"), 256)
    return joined.select(
        "doc_id", size.alias("n_bytes"), F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.when(spans.isNull(), 0).otherwise(F.size(spans)).cast("long").alias("n_spans"),
        F.when(spans.isNull(), whole).otherwise(F.sha2(remaining("text", "spans"), 256)).alias("kept_sha256"),
    )
