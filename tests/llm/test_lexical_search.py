"""Ranked search against scoring every document for every item, on small texts made up here."""

import math
import random
import re
from collections import Counter

from rateplane.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def every_score(docs, items, top):
    """Scores by the formula itself, document by document."""
    bags = [(i, Counter(terms_of(t))) for i, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n_docs, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for (doc, bag), size in zip(bags, sizes, strict=True):
            m = 25 + 75 * size * n_docs // length if length else 0
            gain = {t: (1_000_000_000 * k) // (1000 * k + 8 * m) for t, k in bag.items()}
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * gain[t] for t in terms_of(text) if t in bag)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def made_up(n=260):
    r = random.Random(6)
    words = ["".join(r.choices("abcÀé1", k=r.randint(1, 4))) for _ in range(120)]
    docs = [(0, None), (1, ""), (2, " .,;"), (3, "ÀÀ ÀÀ"), (None, "abc a b c"), (4, "A" * 3000)]
    while len(docs) < n:
        text = r.choice(docs[6:])[1] if r.random() < 0.4 and len(docs) > 20 else r.choice(" ,\n").join(r.choices(words, k=r.randint(1, 60)))
        docs.append((len(docs) * 7 % 1000, text))
    items = [(i, " ".join(r.choices(words + ["unheard"], k=r.randint(1, 12)))) for i in range(25)] + [(30, None), (31, "?!"), (32, "unheard of")]
    return docs, items


def test_search_equals_scoring_everything(spark):
    docs, items = made_up()
    found = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, terms string").repartition(4)
    wanted = spark.createDataFrame([(i, t, 2) for i, t in items + items[:3]], "item_id long, text string, rank int")
    expected = every_score(docs, items, 10)
    assert len(expected) > 200
    assert sorted(tuple(r) for r in search(found, wanted).collect()) == expected
    # More items than fit in one pass, and fewer places.
    assert sorted(tuple(r) for r in search(found, wanted, top=3, terms_in_a_pass=40).collect()) == every_score(docs, items, 3)


def test_copies_take_places_by_doc_id(spark):
    docs = [(i, "the same text") for i in range(100, 40, -1)] + [(i, "others are here") for i in range(9)] + [(50, "twice")]
    found = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, "same")], "item_id long, text string"))
    assert [r["doc_id"] for r in found.orderBy("rank").collect()] == list(range(41, 51))


def test_nothing_to_find(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some, item = spark.createDataFrame([(1, "a b"), (2, None)], docs), spark.createDataFrame([(1, "a"), (None, "a")], items)
    assert search(spark.createDataFrame([], docs), item).collect() == []
    assert search(some, spark.createDataFrame([], items)).collect() == []
    assert [tuple(r)[:3] for r in search(some, item).collect()] == [(1, 1, 1)]
