"""Each stage of the corpus pipeline on a small corpus made up here, with nulls, copies and columns of clashing names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rateplane.plans.warehouse import materialize

CLASHES = {"copy": 1, "copies": 2, "times": 3, "good_id": 4, "kept_id": 5, "mixed_id": 6, "row": 7, "_row": 8}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(2)
    syllables = ["the", "ren", "ou", "st", "ing", "an", "ti", "on", "er", "al"]
    words = ["".join(r.choices(syllables, k=r.randint(1, 3))) for _ in range(500)]
    texts = [" ".join(r.choices(words, k=r.randint(60, 200))) for _ in range(80)]
    passage = " ".join(r.choices(words, k=60))
    texts += [texts[0], texts[1] + " more", f"{texts[2][:300]} {passage}", f"{passage} {texts[3][:300]}", "$$$ !!! " * 60, None, ""]
    rows = [(i, t, "en", ["b", "a", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(rows + rows[5:7], "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit(v) for c, v in CLASHES.items()}).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(84, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        left[name] = docs.collect()
        if name != "sequence packing":
            assert docs.columns == given
            assert all(r[c] == v for r in left[name] for c, v in CLASHES.items())
    ids = {name: [r["doc_id"] for r in rows] for name, rows in left.items()}
    assert {*range(80)} <= {*ids["quality classifier"]} and 84 not in ids["quality classifier"]
    alone = ids["near duplicates"]
    assert len(alone) == len({*alone}) and {*range(80)} <= {*alone} and not {80, 81} & {*alone}
    assert sorted(ids["repeated passages"]) == sorted(alone)
    cut = {r["doc_id"]: r for r in left["repeated passages"]}
    whole = {r["doc_id"]: r["text"] for r in left["near duplicates"]}
    # Both start or end with a part of an earlier text, and the second has the passage again.
    assert all(len(cut[i]["text"]) < len(whole[i]) - 250 for i in (82, 83)) and cut[83]["text"].strip() == ""
    assert all(r["n_chars"] == len(r["text"]) for r in cut.values() if r["text"] is not None)
    assert {*ids["source mixing"]} <= {*alone} and len(ids["source mixing"]) > len({*ids["source mixing"]})
    pieces = left["sequence packing"]
    assert {r["doc_id"] for r in pieces} == {*ids["source mixing"]}
    ends = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024


def test_an_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
