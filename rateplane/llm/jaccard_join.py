"""Joining documents whose sets of word n-grams are alike.

Equal sets are handled once. For the others, a prefix filter finds who may meet whom: if two sets are alike
enough, the first quarter or so of their shingles in hash order must have several in common. Sets whose
first shingles occur nowhere else are out at once. The rest are put in blocks, families side by side, and
each visits the blocks that share enough of its first shingles.

In a block the shingles are hashed into groups, and the counts by group make each set a point in an R-tree. Two sets
cannot share more shingles in a group than the smaller count, so summed minima bound the overlap of two
points, or of two boxes of points; only pairs that pass are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateplane.llm.components import connected_components
from rateplane.llm.text_hashing import blocks, mix, shingle_sets
from rateplane.plans.warehouse import materialize
from rateplane.tables import read_table

#: Words in a shingle, and least likeness in hundredths.
WORDS, LEAST = 5, 80

#: Groups that shingles are hashed into, points in a leaf of the tree, and sets in a block.
GROUPS, LEAF, BLOCK = 64, 32, 2048

#: Shingles in more blocks than this are common; sets do without them where others suffice.
COMMON_BLOCKS = 16


def shared_firsts(n: int, least: int = LEAST) -> int:
    """How many of their first shingles two sets must share if the smaller has n."""
    return max(1, n * least // 1600)


def first_shingles(n: int, least: int = LEAST) -> int:
    """How many of n shingles, in hash order, count as the first."""
    return min(n, n - -(-n * least // 100) + shared_firsts(n, least))


def sketch(docs: DataFrame, words: int = WORDS, least: int = LEAST) -> DataFrame:
    """doc_id, n_shingles, fingerprint of the set, its first shingles, how many of them a partner shares, and a place.

    Sets that are alike mostly have places side by side.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, data, offsets in blocks(batch["text"]):
                sizes, marks, firsts, needs, places = [], [], [], [], []
                for doc_id, found in zip(ids[row:], shingle_sets(data, offsets, words)):
                    n = len(found)
                    other = mix(found + np.uint64(1))
                    sizes.append(n)
                    marks.append(np.array([found.sum(dtype=np.uint64), other.sum(dtype=np.uint64)]).tobytes() if n else None)
                    firsts.append(found[: first_shingles(n, least)].view(np.int64) if n else found.view(np.int64))
                    needs.append(shared_firsts(-(-n * least // 100), least))
                    # Mostly the least of another hash of the shingles, so that a very large family has many places.
                    places.append((int(other.min()) >> 25 << 24 | int(mix(np.array([doc_id]).astype(np.uint64))[0]) >> 40) if n else 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row : row + len(sizes)], pa.int64()), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                     pa.array(firsts, pa.list_(pa.int64())), pa.array(needs, pa.int32()), pa.array(places, pa.int64())],
                    names=["doc_id", "n_shingles", "mark", "firsts", "need", "place"],
                )

    schema = "doc_id long, n_shingles long, mark binary, firsts array<long>, need int, place long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, schema)


class Boxes:
    """The leaves of an R-tree over count vectors, packed in order of set size."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.counts = np.array([np.bincount((s >> np.uint64(58)).astype(np.int64) ^ (s & np.uint64(63)).astype(np.int64), minlength=GROUPS) for s in sets], dtype=np.int32).reshape(len(sets), GROUPS)
        order = np.argsort(self.sizes, kind="stable")
        self.leaves = [order[i : i + LEAF] for i in range(0, len(order), LEAF)]
        self.tops = np.array([self.counts[leaf].max(axis=0) for leaf in self.leaves])
        self.least = np.array([self.sizes[leaf[0]] for leaf in self.leaves])
        self.most = np.array([self.sizes[leaf[-1]] for leaf in self.leaves])


def needed(a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """Shingles that sets of these sizes must share."""
    return -(-(a + b) * least // (100 + least))


def similar(sets: list[np.ndarray], visitors: np.ndarray, members: np.ndarray, least: int = LEAST) -> list[tuple[int, int]]:
    """Links that connect all alike pairs of a visitor and a member; pairs connected already are not compared."""
    if not len(visitors) or not len(members):
        return []
    root, links = list(range(len(sets))), []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    guests, hosts = Boxes([sets[i] for i in visitors]), Boxes([sets[i] for i in members])
    for leaf, tops, low, high in zip(guests.leaves, guests.tops, guests.least, guests.most, strict=True):
        close = (hosts.least * least <= high * 100) & (hosts.most * 100 >= low * least)
        close &= np.minimum(hosts.tops, tops).sum(axis=1) >= needed(low, hosts.least, least)
        if not close.any():
            continue
        others = np.concatenate([hosts.leaves[i] for i in np.flatnonzero(close)])
        for i in leaf:
            bound = np.minimum(hosts.counts[others], guests.counts[i]).sum(axis=1)
            passed = others[bound >= needed(guests.sizes[i], hosts.sizes[others], least)]
            a = int(visitors[i])
            for b in map(int, members[passed]):
                if top(a) == top(b):
                    continue
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * both >= least * (len(sets[a]) + len(sets[b]) - both):
                    links.append((a, b))
                    root[top(a)] = top(b)
    return links


def in_blocks(places: DataFrame, block: int, first: int = 0) -> DataFrame:
    """doc_id and own: documents in order of place, about ``block`` to a block, numbered from ``first`` on."""
    n = max(1, -(-places.count() // block))
    bounds = places.agg(F.percentile_approx("place", [i / n for i in range(1, n)], 100 * n)).first()[0] if n > 1 else []
    bounds = np.array(sorted(set(bounds or [])), dtype=np.int64)

    @F.pandas_udf("int")
    def block_of(place: pd.Series) -> pd.Series:
        return pd.Series((np.searchsorted(bounds, place.to_numpy(), side="left") + first).astype("int32"))

    return places.select("doc_id", block_of("place").alias("own"))


def sharing(rows: DataFrame) -> DataFrame:
    """(doc_id, own, visited) of blocks with enough of a set's shingles, from (doc_id, own, least, blocks) a shingle."""
    counted = rows.select("doc_id", "own", "least", F.explode("blocks").alias("visited")).groupBy("doc_id", "own", "visited")
    return counted.agg(F.count("*").alias("n"), F.first("least").alias("least")).filter("n >= least").select("doc_id", "own", "visited")


def visits(sketches: DataFrame, block: int = BLOCK) -> DataFrame:
    """(doc_id, own, visited): the blocks in which each set may find a partner, and the one it is kept in.

    Shingles found in many blocks, as those of a line that many texts hold, would send sets everywhere. A set with
    fewer of them than it must share finds all partners by its other shingles. The rest, mostly made of common
    shingles, are found by those sets, and find each other in blocks of their own, ordered by common shingle.
    """
    placed = in_blocks(sketches, block)
    rows = sketches.select("doc_id", "need", F.explode("firsts").alias("shingle"))
    shared = rows.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).filter("n > 1").drop("n")
    # Too few shared shingles rule out every partner.
    shared = shared.withColumn("n", F.count("*").over(Window.partitionBy("doc_id"))).filter("n >= need").drop("n")
    shared = materialize(shared.join(placed, "doc_id"))
    found = shared.groupBy("shingle").agg(F.collect_set("own").alias("blocks"))
    common = F.size("blocks") > COMMON_BLOCKS
    met = shared.join(found, "shingle").withColumn("n_common", F.count(F.when(common, 1)).over(Window.partitionBy("doc_id")))
    met = materialize(met.withColumn("common", common).withColumn("blocks", F.when(~common, F.col("blocks"))))
    rare = met.filter("n_common < need and not common").withColumn("least", F.col("need") - F.col("n_common"))

    plain = met.filter("n_common >= need").select("doc_id", "need", "shingle", "common", F.col("own").alias("kept"))
    spread = F.shiftrightunsigned(F.xxhash64("doc_id"), 40)
    places = plain.filter("common").groupBy("doc_id").agg(F.min("shingle").alias("place"))
    places = materialize(places.withColumn("place", F.shiftleft(F.shiftright("place", 24), 24) + spread))
    own = in_blocks(places, block, first=placed.agg(F.coalesce(F.max("own"), F.lit(0)) + 1).first()[0])
    plain = materialize(plain.join(own, "doc_id"))
    among = plain.groupBy("shingle").agg(F.collect_set("own").alias("blocks"))
    often = plain.join(among, "shingle").withColumn("least", F.col("need"))
    kept = plain.select("doc_id", F.col("kept").alias("own"), F.col("kept").alias("visited")).distinct()
    return sharing(rare).unionByName(sharing(often)).unionByName(kept)


def meetings(met: DataFrame, block: int = BLOCK) -> DataFrame:
    """(visited, part, doc_id, visitor, member): who meets in which task, from the visits.

    Each set visits the blocks it has to and is a member of its own. Where more than a block of sets visit one, as in a
    large family of near copies, they are dealt out to several parts. All members are in each part, so every visitor
    still meets every member, and a task holds about two blocks at most.
    """
    crowds = met.groupBy("visited").agg(F.ceil(F.count("*") / block).cast("int").alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    visitors = met.select("doc_id", "visited", F.lit(True).alias("visitor"), (F.col("own") == F.col("visited")).alias("member"))
    members = met.select("doc_id", F.col("own").alias("visited"), F.lit(False).alias("visitor"), F.lit(True).alias("member")).distinct()
    both = visitors.unionByName(members).join(F.broadcast(crowds), "visited", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # A member visits its own block in one part only.
    dealt = both.filter("visitor").withColumn("part", part).unionByName(both.filter("not visitor").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return dealt.groupBy("visited", "part", "doc_id").agg(F.max("visitor").alias("visitor"), F.max("member").alias("member"))


def similar_documents(docs: DataFrame, words: int = WORDS, least: int = LEAST, block: int = BLOCK) -> DataFrame:
    """One row for each row given: doc_id, n_shingles and component_id.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are separated by white space and A-Z count as
    a-z. Two documents link if their sets share at least ``least`` hundredths of their union, and
    component_id is the smallest doc_id reachable by links. A text with fewer words than ``words`` has one
    shingle, the whole of it; a null text or one without words has none and links with nothing. doc_id should be unique:
    rows that repeat one are linked with each other's partners.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(sketch(texts, words, least))
    classes = materialize(
        sketches.filter("n_shingles > 0").groupBy("mark").agg(F.min("doc_id").alias("first_id"), F.min_by(F.struct("firsts", "need", "place"), "doc_id").alias("of"))
    )
    met = materialize(visits(classes.select(F.col("first_id").alias("doc_id"), "of.*"), block))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").reset_index(drop=True)
        column = pa.array(rows["text"], type=pa.large_string(), from_pandas=True)
        sets = [s for _, data, offsets in blocks(column) for s in shingle_sets(data, offsets, words)]
        visitors = np.flatnonzero(rows["visitor"])
        links = similar(sets, visitors, np.flatnonzero(rows["member"]), least)
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": [ids[a] for a, _ in links], "b": [ids[b] for _, b in links]}, dtype="int64")

    links = meetings(met, block).join(texts, "doc_id").groupBy("visited", "part").applyInPandas(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("id", "first_id")
    named = classes.select("mark", "first_id").join(groups, "first_id", "left").select("mark", F.coalesce("component_id", "first_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "mark").join(named, "mark", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def alike_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The groups of near copies among all documents."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
