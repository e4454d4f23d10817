"""Exact near-duplicates among embeddings, by traversing cover trees in pairs.

Equal vectors are handled once. The others are dealt to cells around a few centres, the top level of a
cover tree, and large cells are split into blocks. Pairs of cells that their covering radii keep further apart
than the threshold are never compared. For every other pair of blocks one task builds the lower levels,
whose radii halve from level to level, and walks both trees together: node pairs too far apart are dropped,
node pairs wholly within the threshold link all at once, and the rest are opened down to single vectors.

Only link counts and a spanning set of links leave a task, so a large group of copies never becomes
all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateplane.llm.components import connected_components, roots
from rateplane.plans.warehouse import materialize
from rateplane.tables import read_table

#: Top cells, vectors from which their centres are chosen, and vectors in a block.
CELLS, SAMPLE, BLOCK = 8, 4096, 8192

#: Nodes with fewer vectors are not split.
LEAF = 64

#: Rows compared with a whole block at once.
STRIP = 1024

#: Rounding that distances between unit vectors may have.
SLACK = 1e-7


def unit(vectors: list[bytes] | pd.Series) -> np.ndarray:
    found = np.frombuffer(b"".join(vectors), dtype="<f8").reshape(len(vectors), -1)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2.0 - 2.0 * (a @ b.T), 0.0))


@dataclass
class Node:
    """Vectors within ``radius`` of ``centre``, with child nodes of at most half the radius unless it is a leaf."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, members: np.ndarray, centre: np.ndarray | None = None) -> Node:
    """The tree over ``vectors[members]``.

    A node stays a leaf if it is small, or if most of a few of its vectors lie further apart than its
    children would reach: then splitting it would only list the vectors.
    """
    centre = vectors[members[0]] if centre is None else centre
    away = distances(vectors[members], centre[None])[:, 0]
    node = Node(members, centre, float(away.max()) + SLACK)
    reach = node.radius / 2
    if len(members) <= LEAF or node.radius < 1e-6:
        return node
    few = vectors[members[:: max(1, len(members) // LEAF)][:LEAF]]
    if (distances(few, few) <= reach).sum() < 2 * len(few):
        return node
    left = members
    while len(left):
        near = distances(vectors[left], vectors[left[:1]])[:, 0] <= reach
        node.children.append(cover_tree(vectors, left[near], vectors[left[0]]))
        left = left[~near]
        if len(node.children) >= LEAF and len(left):  # what is left is scattered
            node.children.append(Node(left, centre, node.radius))
            break
    return node


def near_pairs(a: Node, b: Node, x: np.ndarray, y: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Linked members of two trees: (rows of x, rows of y, mask), the mask being None if all of them link."""
    reach = float(np.sqrt(2.0 - 2.0 * least))
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        apart = float(distances(a.centre[None], b.centre[None])[0, 0])
        if apart > a.radius + b.radius + reach + SLACK:
            continue
        if apart + a.radius + b.radius < reach - SLACK:
            yield a.members, b.members, None
        elif a.children and (a.radius >= b.radius or not b.children):
            stack += [(child, b) for child in a.children]
        elif b.children:
            stack += [(a, child) for child in b.children]
        else:
            for start in range(0, len(a.members), STRIP):
                rows = a.members[start : start + STRIP]
                near = x[rows] @ y[b.members].T >= least
                if near.any():
                    yield rows, b.members, near


def link_blocks(first: pd.DataFrame, second: pd.DataFrame | None, least: float) -> pd.DataFrame:
    """Links between two blocks, or within one: vec_id, links (copies counted) and root for each linked vector."""
    x = unit(first["vector"])
    y, other = (x, first) if second is None else (unit(second["vector"]), second)
    shift = 0 if second is None else len(first)
    ids = first["vec_id"].to_numpy() if second is None else np.r_[first["vec_id"], second["vec_id"]]
    links = np.zeros(len(ids), dtype=np.int64)
    tree = cover_tree(x, np.arange(len(x)))
    edges = []
    for rows, columns, near in near_pairs(tree, tree if second is None else cover_tree(y, np.arange(len(y))), x, y, least):
        weight, back = other["copies"].to_numpy()[columns], first["copies"].to_numpy()[rows]
        if near is None:
            links[rows] += weight.sum()
            if second is not None:
                links[columns + shift] += back.sum()
            edges += [(rows, np.full(len(rows), columns[0] + shift)), (columns + shift, np.full(len(columns), rows[0]))]
        else:
            links[rows] += near @ weight
            if second is not None:
                links[columns + shift] += back @ near
            i, j = np.nonzero(near)
            edges.append((rows[i], columns[j] + shift))
        if sum(len(a) for a, _ in edges) > 2_000_000:
            edges = [(np.arange(len(ids)), roots(*map(np.concatenate, zip(*edges, strict=True)), len(ids)))]
    if second is None:  # every vector met itself
        links -= first["copies"].to_numpy()
    root = roots(*map(np.concatenate, zip(*edges, strict=True)), len(ids)) if edges else np.arange(len(ids))
    linked = links > 0
    return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, size, copies): equal usable vectors once, under their smallest id, as 64-bit floats."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed, sizes = [], [], []
            for vec_id, values in zip(batch["vec_id"].to_pylist(), batch["embedding"], strict=True):
                found = values.values.to_numpy(zero_copy_only=False).astype("<f8") if values.is_valid else np.zeros(0)
                if np.isfinite(found).all() and found.any():
                    ids.append(vec_id)
                    packed.append((found / np.abs(found).max() + 0.0).tobytes())
                    sizes.append(len(found))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary()), pa.array(sizes, pa.int32())], names=["vec_id", "vector", "size"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(pack, "vec_id long, vector binary, size int")


def top_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Vectors of the sample that lie far apart, each the furthest from those before it."""
    chosen = [0]
    away = distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(cells, len(sample)) and away.max() > 1e-6:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def near_duplicates(vectors: DataFrame, least: float = 0.95, cells: int = CELLS, block: int = BLOCK) -> DataFrame:
    """Links all vectors with a cosine of ``least`` or more, computed in double precision.

    Reads ``vec_id`` and ``embedding`` (array of numbers); other columns are ignored. Returns one row for each row
    given: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable) and kept (whether it is
    that one). Vectors that are null, empty, all zero or hold nulls or non-finite numbers link with nothing, nor do
    vectors of different lengths. Rows that repeat a vec_id count as copies of one another if their vectors are equal.
    The centres come from ``SAMPLE`` vectors at most; they only decide how the work is divided.
    """
    stored = materialize(distinct_vectors(vectors))
    single = materialize(stored.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.first("size").alias("size"), F.count("*").alias("copies")))
    parts = []
    sizes = [row[0] for row in single.select("size").distinct().collect()]  # the lengths that vectors have
    for size in sizes:
        alike = single.filter(F.col("size") == size)
        sample = alike.select("vector").limit(SAMPLE).collect()
        parts.append(link_alike(alike, top_centres(unit([bytes(row[0]) for row in sample]), cells), least, block))
    links = stored.sparkSession.createDataFrame([], "vec_id long, links long, root long")
    for part in parts:
        links = links.unionByName(part)
    links = materialize(links)
    groups = connected_components(links.select("vec_id", "root")).withColumnRenamed("id", "first_id")
    counts = links.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    classes = (
        single.withColumnRenamed("vec_id", "first_id").join(counts, "first_id", "left").join(groups, "first_id", "left")
        .select("vector", "copies", "links", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    usable = stored.join(classes, "vector").select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    odd = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).exceptAll(usable.select("vec_id"))
    every = usable.unionByName(odd.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return every.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_alike(single: DataFrame, centres: np.ndarray, least: float, block: int) -> DataFrame:
    """Links among distinct vectors of one length, from all pairs of blocks that may hold any."""

    @F.pandas_udf("cell int, away double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        away = distances(unit(vectors), centres)
        return pd.DataFrame({"cell": away.argmin(axis=1).astype("int32"), "away": away.min(axis=1)})

    celled = single.withColumn("near", nearest("vector")).select("vec_id", "vector", "copies", "near.cell", "near.away")
    found = celled.groupBy("cell").agg(F.max("away"), F.count("*")).collect()  # one row a cell
    blocks, n = {}, 0
    for cell, radius, count in sorted(found):
        blocks[cell] = (radius, range(n, n := n + -(-count // block)))
    reach, apart = float(np.sqrt(2.0 - 2.0 * least)), distances(centres, centres)
    partners = {
        a: [j for b, (other, numbers) in blocks.items() if apart[a, b] <= radius + other + reach + SLACK for j in numbers]
        for a, (radius, _) in blocks.items()
    }
    by_cell = F.create_map(*[F.lit(x) for a, (_, own) in blocks.items() for x in (a, own.start)])
    widths = F.create_map(*[F.lit(x) for a, (_, own) in blocks.items() for x in (a, len(own))])
    lists = F.create_map(*[x for a, js in partners.items() for x in (F.lit(a), F.array(*map(F.lit, js)))])
    own = F.col("own")
    dealt = (
        celled.withColumn("own", F.element_at(by_cell, F.col("cell")) + F.pmod(F.xxhash64("vec_id"), F.element_at(widths, F.col("cell"))).cast("int"))
        .withColumn("other", F.explode(F.element_at(lists, F.col("cell"))))
        .select("vec_id", "vector", "copies", own, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        first, second = rows[rows["own"] == low], rows[rows["own"] == high]
        if low != high and not (len(first) and len(second)):
            return pd.DataFrame({"vec_id": [], "links": [], "root": []})
        return link_blocks(first.reset_index(drop=True), None if low == high else second.reset_index(drop=True), least)

    return dealt.groupBy("low", "high").applyInPandas(link, "vec_id long, links long, root long")


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_duplicates(read_table(spark, sf_dir, "embeddings"))
