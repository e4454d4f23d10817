"""Ranked lexical search that scores equal bags of words once.

A document's score depends on how often it holds the words of the items searched for, and on its length. Documents restricted
to those words are often equal: copies, texts that differ in other words only, and above all texts with few or none of them. Such
documents form a class, found by a hash of the counts and the length figure and held apart by these themselves. Each class is
scored once against all items. Its documents take their places by ascending doc_id.

Items are searched in blocks whose words fit in the memory of each task. More items mean more passes over the documents, whose
words are then counted anew; each pass holds all documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateplane.plans.warehouse import materialize
from rateplane.tables import read_table

#: A term: letters A to Z are lower-cased before, others stay.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Terms of the items searched for in one pass, repeats in an item left out; about 100 bytes each in every task.
TERMS_IN_A_PASS = 500_000

#: Scores of classes held at once: items times classes.
SCORES = 4_000_000


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(text.encode().lower().decode()) if text else []  # lower() of bytes changes A to Z alone


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, times): rows with equal ids and texts count once; ids with several texts take the terms of all."""

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(terms_of)

    rows = items.select(F.col("item_id").cast("long"), "text").filter("item_id is not null").distinct().withColumn("term", F.explode(split("text")))
    return rows.groupBy("item_id", "term").agg(F.count("*").alias("times"))


def blocks_of_items(terms: DataFrame, largest: int) -> list[pd.DataFrame]:
    """The items' terms in blocks of about ``largest`` rows, read one at a time by the caller's loop."""
    sizes = terms.groupBy("item_id").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    n = -(-total // largest)
    return (terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i).toPandas() for i in range(n))


def bags(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of terms, and the numbers of those in the vocabulary with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                found = terms_of(text.as_py())
                known = sorted((vocabulary[t], k) for t, k in Counter(found).items() if t in vocabulary)
                sizes.append(len(found))
                terms.append([t for t, _ in known])
                counts.append([k for _, k in known])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "counts"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


class Index:
    """A block of items: for each term, the items that hold it and its weight times its repeats there."""

    def __init__(self, items: pd.DataFrame, vocabulary: dict[str, int], weights: dict[int, int]) -> None:
        self.ids, places = np.unique(items["item_id"].to_numpy(), return_inverse=True)
        numbers = items["term"].map(vocabulary).to_numpy()
        order = np.argsort(numbers, kind="stable")
        self.places, self.starts = places[order], np.searchsorted(numbers[order], np.arange(len(vocabulary) + 1))
        self.values = (items["times"].to_numpy() * items["term"].map(lambda t: weights.get(vocabulary[t], 0)).to_numpy())[order].astype(np.int64)

    def scores(self, m: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
        """Scores of all items (rows) for some classes (columns)."""
        out = np.zeros((len(self.ids), len(m)), dtype=np.int64)
        sizes = [len(t) for t in terms]
        if not sum(sizes):
            return out
        term, tf, column = np.concatenate(terms), np.concatenate(counts), np.repeat(np.arange(len(m)), sizes)
        gain = (1_000_000_000 * tf) // (1000 * tf + 8 * m[column])
        order = np.argsort(term, kind="stable")
        term, gain, column = term[order], gain[order], column[order]
        for part in np.split(np.arange(len(term)), np.flatnonzero(np.diff(term)) + 1):
            held = slice(self.starts[term[part[0]]], self.starts[term[part[0]] + 1])
            # A term stands once in an item's rows and once in a class, so no place is added to twice.
            out[self.places[held][:, None], column[part]] += self.values[held][:, None] * gain[part]
        return out


def best_classes(classes: DataFrame, index: Index, top: int) -> DataFrame:
    """Each task's best classes for each item, by falling score, then smallest doc_id."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, SCORES // max(1, len(index.ids)))
        best = pd.DataFrame({"item": [], "score": [], "first_id": [], "hash": []}, dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                terms, counts = ([np.asarray(x.values) for x in part[c]] for c in ("terms", "counts"))
                first_ids, hashes = part["first_id"].to_numpy(), part["hash"].to_numpy()
                scores = index.scores(part["m"].to_numpy(), terms, counts)
                # Only classes that reach an item's best, in this part and so far, can take a place.
                least = np.ones(len(index.ids), dtype=np.int64)
                if len(part) > top:
                    least = np.maximum(least, np.partition(scores, -top, axis=1)[:, -top])
                full = best.groupby("item")["score"].agg(["size", "min"])
                full = full[full["size"] == top]
                least[full.index] = np.maximum(least[full.index], full["min"])
                item, column = np.nonzero(scores >= least[:, None])
                found = pd.DataFrame({"item": item, "score": scores[item, column], "first_id": first_ids[column], "hash": hashes[column]})
                found = pd.concat([best, found]).sort_values(["item", "score", "first_id"], ascending=[True, False, True])
                best = found.groupby("item").head(top)
        yield pa.RecordBatch.from_arrays(
            [pa.array(index.ids[best["item"]], pa.int64()), *(pa.array(best[c], pa.int64()) for c in ("score", "first_id", "hash"))],
            names=["item_id", "score", "first_id", "hash"],
        )

    found = classes.select("first_id", "hash", "m", "terms", "counts").mapInArrow(search, "item_id long, score long, first_id long, hash long")
    return ranked(found, ["item_id"], [F.desc("score"), F.col("first_id")], top)


def ranked(rows: DataFrame, group: list[str], order: list, top: int) -> DataFrame:
    """The first ``top`` rows of each group with their ``rank``; Spark cuts the groups before it shuffles them."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(F.col("rank") <= top)


def search_block(docs: DataFrame, items: pd.DataFrame, top: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set(items["term"])))}
    stored = materialize(bags(docs, vocabulary))
    n_docs, length = stored.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = stored.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect()  # a row for each of the items' terms
    weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in held}
    index = Index(items, vocabulary, weights)

    # Grouping by the bag beside its hash keeps bags apart whose hashes agree. A class goes by its first document and hash.
    bag, name = ["hash", "m", "terms", "counts"], ["first_id", "hash"]
    m = F.expr(f"100 - 75 + (75 * n * {n_docs}) div {max(length, 1)}")
    hashed = stored.filter((F.size("terms") > 0) & F.col("doc_id").isNotNull()).withColumn("m", m).withColumn("hash", F.xxhash64("m", "terms", "counts"))
    classes = materialize(hashed.groupBy(*bag).agg(F.min("doc_id").alias("first_id")))
    best = materialize(best_classes(classes, index, top))
    # The best classes hold the best documents. Of each, as many as are asked for are enough.
    chosen = materialize(classes.join(best.select(*name).distinct(), name, "left_semi"))
    members = ranked(hashed.select("doc_id", *bag).join(chosen, bag), name, [F.col("doc_id")], top).select("doc_id", *name)
    found = best.select("item_id", "score", *name).join(members, name)
    return ranked(found, ["item_id"], [F.desc("score"), F.col("doc_id")], top).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10, terms_in_a_pass: int = TERMS_IN_A_PASS) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank (from 1), doc_id and score, a whole number above 0.

    Reads doc_id and text, and item_id and text; other columns are ignored. Null texts have no terms, and items without any
    get no rows. Equal scores rank by ascending doc_id. Rows that repeat a doc_id count as documents of their own; those
    without one count in the statistics but are never found. Items without an id are left out.
    """
    parts = [search_block(docs, block, top) for block in blocks_of_items(item_terms(items), terms_in_a_pass)]
    nothing = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, parts, nothing)


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
