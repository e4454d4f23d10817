"""Scoring texts for toxicity, disguised words included.

A writer who means ``idiot`` may write ``1d10t``, ``i.d.i.o.t``, ``i d i o t`` or ``idiooot``. This is taken as
noise in a channel: each such word becomes a lattice in which a digit or sign may stand for letters, a
separator may be dropped and repeated letters may be one or two. The Viterbi algorithm finds the path that is
likeliest under a character language model counted over the whole corpus. Where a space or sign was dropped a word may
end, so ``a m o r o n`` and ``up,1d10t`` are then divided into the likeliest words, and each of them is scored.

Words are scored by a prefix tree learned from labelled documents. Every prefix has an estimate of how often
documents with it are toxic, drawn towards that of the next shorter one, so an inflected form that
was never seen is judged by its stem.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateplane.tables import read_table

#: Most labelled documents that the scores are learned from.
TRAINING_DOCUMENTS = 8_000

#: Letters that digits and signs may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i", "µ": "u",
}
SEPARATORS = ".-_*'~^·,/\\"
EDGES = ".,;:?!#%&*\"'()[]{}<>|-_$~"

#: Most letters in a word put together from several parts.
LONGEST_JOINED = 40

#: Marks where a restored text may be divided into words.
GAP = "\0"

#: How many equally likely words a known one is taken to be among, and the length of the longest.
KNOWN_WORDS, LONGEST_KNOWN = 2_000, 20

SPACED = re.compile(r"(?<!\S)\S(?:\s++\S){2,}(?!\S)")
REPEATED = re.compile(r"([^\W\d_])\1\1")
SIGNS = re.compile(r"[\W_]+")

#: Character classes of the language model: the edge of a word, a-z, and the rest by code point.
CLASSES = 64
CLASS_OF = np.array([0 if not chr(c).isalpha() else c - 96 if 97 <= c <= 122 else 27 + c % 37 for c in range(0x250)], dtype=np.int32)

#: Shortest and longest prefix in the tree, what the next shorter prefix counts for, and words that count in a text.
SHORTEST, LONGEST, PRIOR_DOCUMENTS, STRONGEST = 3, 9, 4.0, 3


def character_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(points < 0x250, CLASS_OF[np.minimum(points, 0x24F)], 27 + points % 37).astype(np.int32)


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often each class follows each pair of classes in all texts, as a (CLASSES,) * 3 array."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting = np.zeros(CLASSES**3, dtype=np.int64), []
        for batch in batches:
            for text in batch["text"]:
                for start in range(0, len(text := text.as_py() or ""), 1_000_000):
                    c = character_classes(f"  {text[start : start + 1_000_000]} ")
                    waiting.append((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:])
                    if sum(map(len, waiting)) > CLASSES**3:
                        counts += np.bincount(np.concatenate(waiting), minlength=CLASSES**3)
                        waiting.clear()
        counts += np.bincount(np.concatenate([np.zeros(0, dtype=np.int32), *waiting]), minlength=CLASSES**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["triple", "n"])

    out = np.zeros(CLASSES**3, dtype=np.int64)
    for triple, n in docs.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect():  # CLASSES ** 3 rows at most
        out[triple] = n
    return out.reshape((CLASSES,) * 3)


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a class after two others."""
    return np.log((counts + 0.1) / (counts.sum(axis=2, keepdims=True) + 0.1 * CLASSES))


@cache
def classes_of(letters: str) -> tuple[int, ...]:
    return tuple(character_classes(letters.replace(GAP, "")).tolist())


def restore(word: str, model: np.ndarray, spaced: bool = False) -> str:
    """The likeliest plain text behind a disguised word, by the Viterbi algorithm over its lattice.

    It has a GAP where a sign was dropped, and between all letters if they were ``spaced`` out. Two equal letters
    that were spaced out are both meant.
    """
    after_each = GAP if spaced else ""
    paths = {(0, 0): (0.0, None)}  # by the last two classes: score and (path before, letters)
    i = 0
    while i < len(word):
        c, run = word[i], 1
        while i + run < len(word) and word[i + run] == c:
            run += 1
        if c.isalpha():
            options = [(c, 0.0 if run == 1 else -0.5)] if run != 2 or not spaced else []
            if run > 1:
                options.append((c + after_each + c, 0.0 if run == 2 else -0.5))
        else:
            options = [(after_each.join(x * n), -1.0) for x in DISGUISES.get(c, "") for n in {1, min(run, 2)}]
            if c in SEPARATORS or not options:
                options.append((GAP, -1.0))
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in paths.items():
            for letters, cost in options:
                x, y, total = a, b, score + cost
                for k in classes_of(letters):
                    total += model[x, y, k]
                    x, y = y, k
                if (x, y) not in after or after[x, y][0] < total:
                    after[x, y] = (total, (path, letters))
        paths, i = after, i + run
    _, path = max(((score + model[a, b, 0], path) for (a, b), (score, path) in paths.items()), key=lambda x: x[0])
    found = []
    while path:
        path, letters = path
        found.append(letters)
    return after_each.join(reversed(found))


def divide(text: str, model: np.ndarray, known: Container[str]) -> list[str]:
    """The likeliest words of a text that may be divided at each GAP, by the Viterbi algorithm.

    A word is as likely as its letters or, if it starts with a ``known`` one, as any of KNOWN_WORDS and the letters after it.
    """
    parts = [p for p in text.split(GAP) if p]
    if len(parts) < 2:
        return parts
    letters = "".join(parts)
    c = [0, 0, *classes_of.__wrapped__(letters)]
    # sums[i]: of the letters before i, each after the two before it.
    sums = np.r_[0.0, np.cumsum(model[c[:-2], c[1:-1], c[2:]])].tolist()
    ends = np.cumsum([0, *map(len, parts)]).tolist()
    best: list[tuple[float, int]] = [(0.0, 0)] + [(-math.inf, 0)] * len(parts)
    for i, start in enumerate(ends[:-1]):
        first = c[start + 2]
        second = c[start + 3] if start + 1 < len(letters) else 0
        head = model[0, 0, first]
        lengths = [n for n in range(SHORTEST, LONGEST_KNOWN + 1) if start + n <= len(letters) and letters[start : start + n] in known]
        for j in range(i + 1, len(ends)):
            end = ends[j]
            if end - start > LONGEST_JOINED and j > i + 1:
                break
            if end - start == 1:
                score = head + model[0, first, 0]
            else:
                last = model[c[end], c[end + 1], 0]
                score = head + model[0, first, second] + sums[end] - sums[start + 2] + last
                for n in lengths:
                    if start + n <= end:
                        score = max(score, -math.log(KNOWN_WORDS) + sums[end] - sums[start + n] + last * (start + n < end))
            if best[i][0] + score > best[j][0]:
                best[j] = (best[i][0] + score, i)
    words, j = [], len(parts)
    while j:
        i = best[j][1]
        words.append(letters[ends[i] : ends[j]])
        j = i
    return words[::-1]


def is_disguised(word: str) -> bool:
    """Letters mixed with signs or digits, or the same letter three times."""
    if word.isalpha():
        return REPEATED.search(word) is not None
    return any(map(str.isalpha, word))


def prefixes(word: str) -> list[str]:
    """The prefixes of a word and, marked by a space, the whole word."""
    return [*[word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1)], word + " "]


def shorter(prefix: str) -> str:
    """The node above a prefix in the tree."""
    return prefix[:-1][:LONGEST]


def learn(texts: Iterable[tuple[str, int]]) -> dict[str, float]:
    """Share of toxic documents by prefix, from (text, label) rows; "" has the overall share.

    Prefixes that cannot change whether a word looks toxic are left out.

    A prefix counts in toxic texts only once for each different word before it, so copies of a text do
    not make all of its words look toxic.
    """
    texts = [(text.lower().split(), label) for text, label in texts]
    before, toxic_docs, clean_docs = defaultdict(set), Counter(), Counter()
    n_toxic = sum(label for _, label in texts)
    for words, label in texts:
        if label:
            last, seen = "", set()
            for word in (w.strip(EDGES) for w in words):
                for p in prefixes(word):
                    before[p].add(last)
                    seen.add(p)
                last = word
            toxic_docs.update(seen)
    toxic = {p: n for p, found in before.items() if (n := min(len(found), toxic_docs[p])) > 1}
    counted: dict[str, list[str]] = {}  # by word as written: what it counts for
    for words, label in texts:
        if not label:
            words = set(words)
            for w in words.difference(counted):
                counted[w] = [p for p in prefixes(w.strip(EDGES)) if p in toxic or shorter(p) in toxic]
            clean_docs.update({p for w in words for p in counted[w]})
    shares = {"": (n_toxic + 0.5) / (len(texts) + 1)}
    for p in sorted({*toxic, *clean_docs}, key=len):
        a, b = toxic.get(p, 0), clean_docs[p]
        shares[p] = (a + PRIOR_DOCUMENTS * shares.get(shorter(p), shares[""])) / (a + b + PRIOR_DOCUMENTS)
    # Below a clean node only toxic ones make a difference.
    return {p: share for p, share in shares.items() if not p or share > 0.5 or shares.get(shorter(p), 0) > 0.5}


class Scorer:
    """Scores texts; what it finds for a word is kept for the next time."""

    KEPT_CHARACTERS = 8_000_000

    def __init__(self, shares: dict[str, float], model: np.ndarray, bound: float = 0.0) -> None:
        self.shares, self.model, self.bound = shares, model, bound
        self.toxic_words = {p[:-1] for p, share in shares.items() if p.endswith(" ") and share > 0.5}
        self.known: dict[str, tuple[float, ...]] = {}
        self.kept = 0

    def word(self, word: str) -> float:
        """Log odds that a text with this plain word is toxic; 0 if they speak against it."""
        share = self.shares[""]
        for p in prefixes(word):
            share = self.shares.get(p, share)
        return max(0.0, math.log(share / (1 - share)))

    def restored(self, word: str, spaced: bool = False) -> list[str]:
        """The plain words behind a disguised one, or behind letters that were ``spaced`` out."""
        return divide(restore(word, self.model, spaced), self.model, self.toxic_words)

    def written(self, word: str) -> tuple[float, ...]:
        """Log odds of each toxic word in one as written, perhaps disguised, or in a row of single letters."""
        if len(letters := word.split()) > 1:
            found = set(self.restored("".join(letters), spaced=True)) if any(map(str.isalpha, word)) else set()
            return tuple(filter(None, map(self.word, found)))
        plain = word.strip(EDGES)
        whole = {plain}
        for disguised in {plain, word.strip(".,;:?\"'()")}:
            if is_disguised(disguised):
                whole.update(self.restored(disguised))
        if not plain.isalnum():
            for part in filter(None, SIGNS.split(plain)):
                whole.add(part)
                if is_disguised(part):
                    whole.update(self.restored(part))
        by_stem: dict[str, float] = {}
        for found in whole:
            if score := self.word(found):
                by_stem[found[:SHORTEST]] = max(score, by_stem.get(found[:SHORTEST], 0.0))
        return tuple(by_stem.values())

    def evidence(self, text: str) -> float:
        """Sum of the log odds of the strongest words of a text."""
        text = text.lower()
        words = {*text.split(), *SPACED.findall(text)}
        if self.kept > self.KEPT_CHARACTERS:
            self.known.clear()
            self.kept = 0
        for word in words.difference(self.known):
            self.known[word] = self.written(word)
            self.kept += len(word)
        return sum(sorted((x for word in words for x in self.known[word]), reverse=True)[:STRONGEST])

    def score(self, text: str) -> float:
        """From 0 to 1; 0.7 where the evidence reaches the bound."""
        return 1 / (1 + math.exp(self.bound - self.evidence(text)) * 3 / 7)


def best_bound(scored: list[tuple[float, int]]) -> float:
    """The evidence from which on calling a text toxic makes the fewest mistakes."""
    scored = sorted(scored)
    wrong = sum(1 - label for _, label in scored)
    best, bound = wrong, 0.5
    for (value, label), (following, _) in zip(scored, [*scored[1:], (scored[-1][0] + 2, 0)] if scored else [], strict=True):
        wrong += 2 * label - 1
        if wrong < best and following > value:
            best, bound = wrong, (value + following) / 2
    return max(bound, 0.5)


def learn_scores(labelled: DataFrame, counts: np.ndarray) -> tuple[dict[str, float], float]:
    """(shares by prefix, bound of the evidence) from rows of text and toxic (0 or 1).

    The rows go through one task, so they must be a bounded sample. A quarter of them only serves
    to find the bound.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in zip(batch["text"].fillna(""), batch["toxic"], strict=True)]
        if rows:
            trial = Scorer(learn([row for i, row in enumerate(rows) if i % 4]), language_model(counts))
            bound = best_bound([(trial.evidence(text), label) for text, label in rows[::4]])
            shares = learn(rows)
            yield pd.DataFrame({"prefix": [None, *shares], "share": [bound, *shares.values()]})

    found = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).repartition(1).mapInPandas(fit, "prefix string, share double")
    shares = dict(found.collect())
    return (shares, shares.pop(None)) if shares else ({"": 0.0001}, 0.5)


def toxicity_score(text: Column, shares: dict[str, float], counts: np.ndarray, bound: float) -> Column:
    """Score from 0 to 1 of each whole text; a null text counts as empty and scores like any text without a word that tells."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shares, language_model(counts), bound)
        for texts in batches:
            yield texts.fillna("").map(scorer.score).astype("float64")

    return score(text)


def score_documents(docs: DataFrame, labelled: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Adds score and predicted (1 from ``threshold`` on) to each row of ``docs``.

    Reads ``text`` of ``docs`` and text and toxic of ``labelled``, a bounded sample. Own score and predicted
    columns are replaced. Without labelled rows all texts score alike, below ``threshold``.
    """
    counts = count_characters(docs)
    shares, bound = learn_scores(labelled, counts)
    scored = docs.withColumn("score", toxicity_score(F.col("text"), shares, counts, bound))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxic_documents(spark: SparkSession, sf_dir: str, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels.

    Documents whose crc32 of doc_id leaves 1 when divided by 3 are held out. Of the others, at most
    ``limit`` labelled ones are learned from, always the same.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, sf_dir, "labels").filter(~held_out & F.col("toxic").isNotNull())
    chosen = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    scored = score_documents(docs, docs.join(F.broadcast(chosen), "doc_id"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
