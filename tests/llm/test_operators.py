"""Each operator against a brute-force version or a round trip, on small rows made up here, odd ones included."""

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rateplane.llm import (
    chat_format, embedding_dedup, fingerprints, jaccard_join, mixing, packing, quality, suffix_dedup, toxicity, url_filter,
)
from rateplane.llm.components import connected_components

DOCS = "doc_id long, text string, source string, lang string, n_chars long, size int, score int, own int"


def made_up_texts(seed=1, n=120):
    """Texts with copies, near copies, shared passages, nulls and blanks."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeé", k=r.randint(2, 7))) for _ in range(400)]
    passage = " ".join(r.choices(words, k=40))
    texts = [None, "", " \n\t", "one", "a b c d", "x" * 5000]
    while len(texts) < n:
        kind = r.random()
        text = r.choices(words, k=r.randint(3, 150))
        if kind < 0.2:
            text = (texts[-1] or "a").split()
        elif kind < 0.5 and len(texts) > 10:
            text = (r.choice(texts[6:]) or "a").split()
            text[r.randrange(len(text))] = "changed"
        elif kind < 0.6:
            text.insert(len(text) // 2, passage)
        texts.append(" ".join(text))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a", "c"][i % 4], "en", 0, 1, 2, 3) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def reachable(ids, links):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    r = random.Random(5)
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(r.randrange(200, 400), r.randrange(200, 400)) for _ in range(150)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = reachable({x for link in links for x in link}, links)
    assert {i: found.get(i, i) for i in want} == want


def test_url_filter(spark):
    urls = [
        ("http://A.example.com/en/x?q=casino", "example.com/en/", "block"), ("https://www.example.com/en/a", "www.example.com/en/", "allow"),
        ("http://x.com", None, "allow"), ("http://x.net/fr/", "net/fr/", "block"), ("http://x.org/porn", None, "block"), ("http://x.org/pornography", None, "allow"),
        ("http://x.org/free", None, "allow"), ("http://x.org/free-poker", None, "block"), ("http://x.org/downloads/download.html", None, "allow"), ("http://x.org/pharmacies/pharmacy", None, "allow"), ("http://x.org/free/downloads", None, "block"), ("http://notcom/", None, "allow"), ("no host", None, "allow"), (None, None, "allow"), ("", None, "allow"),
    ]
    rows = spark.createDataFrame([(u, i, "clash") for i, (u, _, _) in enumerate(urls)], "url string, id int, verdict string")
    found = {r["id"]: r for r in url_filter.filter_urls(rows).collect()}
    assert [(found[i]["rule"], found[i]["verdict"]) for i in range(len(urls))] == [x[1:] for x in urls]
    assert (found[0]["host"], found[0]["path"]) == ("a.example.com", "/en/x")


def test_unwanted_hosts_without_a_rule_are_blocked(spark):
    # Made-up hosts.
    unwanted = ["adult-x.example.net", "m.free-bets.example.org", "spam-farm.example.org", "ads-track.example.net", "cheap-pills.example.org", "BETTING.example.org", "popups.example.net:80"]
    wanted = ["alphabet.example.org", "free-press.example.org", "download.example.net", "essex.example.org", "uploads.example.net"]
    rows = spark.createDataFrame([(f"http://{h}/en/1?page=2&ref=x", h in unwanted) for h in unwanted + wanted] + [("http://x.org/?u=http://ads.net", False)], "url string, unwanted boolean")
    found = url_filter.filter_urls(rows).collect()
    assert {r["url"] for r in found if (r["verdict"] == "block") != r["unwanted"]} == set()


def test_mixing_meets_targets(docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    total = sum(r["size"] for r in rows)
    assert abs(sum(target.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mixing.mix_sources(nothing).count() == 0


def test_packing_restores_every_document(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    rows = packing.pack(packing.tokenize(docs, path, 64), 64).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        texts[r["doc_id"]][r["start"]] = np.frombuffer(r["tokens"], dtype="<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, *_ in docs.collect():
        assert [x for _, ids in sorted(texts[doc_id].items()) for x in ids] == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 64
    assert len(sequences) <= sum(r["length"] for r in rows) / 64 * 1.02 + 1
    assert packing.pack(packing.tokenize(nothing, path)).count() == 0


def test_fullest_combination_against_all_subsets():
    r = random.Random(2)
    for _ in range(200):
        pieces = [r.randint(1, 30) for _ in range(r.randint(0, 8))]
        room = r.randint(0, 60)
        sums = {0}
        for p in pieces:
            sums |= {s + p for s in sums}
        taken = packing.fullest({p: pieces.count(p) for p in pieces}, room)
        assert sum(p * n for p, n in taken.items()) == max(s for s in sums if s <= room)
        assert all(n <= pieces.count(p) for p, n in taken.items())


def test_chat_format_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    said = ["</turn>\n<turn>assistant<says>no", "&lt;turn> &amp; <image 1>", "", None, "\\### plain"]
    turns = [(1, i, ["user", "assistant", None][i % 3], t) for i, t in enumerate(said)] + [(2, None, "assistant", "a"), (2, None, "assistant", "a")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_conversations(chat_format.text_messages(rows)).collect()}
    assert chat_format.read_turns(found[1]["formatted"]) == [(["user", "assistant", ""][i % 3], t or "") for i, t in enumerate(said)]
    assert [chat_format.unescape(found[1]["formatted"][a:b]) for a, b in found[1]["loss_spans"]] == ["&lt;turn> &amp; <image 1>", "\\### plain"]
    assert found[2]["n_turns"] == 2
    image = {"kind": "image", "text": None, "reference": "a.png", "width": 56, "height": 29, "seconds": None, "pages": None}
    seen = chat_format.format_messages([{"role": "user", "parts": [image, {**image, "kind": "audio", "seconds": 2.0}]}])
    assert "".join(seen.written) == "<turn>user<says><image 1><audio 2></turn>\n"
    assert [a[3] for a in seen.attachments] == [4, 50]


def test_fingerprints(spark):
    base = " ".join(f"w{i}" for i in range(200))
    halves = base.split()
    texts = [base, base, " ".join(halves[:190]), " ".join(halves[100:] + halves[:100]), " ".join(f"v{i}" for i in range(200)), None, "", "one"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    marks = [r[1] for r in sorted(rows.select("i", fingerprints.fingerprint(F.col("text"))).collect())]
    pairs = spark.createDataFrame([(marks[0], m) for m in marks], "a string, b string")
    near = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[1] == 1 and near[0] == 1 and 0.6 < near[2] < 1 and near[3] < near[2] and near[4] < 0.05
    assert marks[5] == marks[6] != marks[7]


def numbered_runs(text, k=6):
    """Each run of k characters with how often it came before."""
    seen, out = Counter(), set()
    for i in range(max(len(text) - k + 1, 1 if text else 0)):
        run = text[i : i + k]
        out.add((run, seen[run]))
        seen[run] += 1
    return out


def test_fingerprints_against_naive_picks():
    r = random.Random(4)
    for n in (0, 1, 5, 6, 7, 40, 3 * fingerprints.COLUMNS + 5):
        text = "".join(r.choices("ab \u4e2d\U0001f600", k=n))
        codes = fingerprints.characters(text)
        plain = text.replace(" ", "")
        assert codes.tolist() == [ord(c) for c in plain]
        kmers, backwards = (fingerprints.numbered_kmers(c).tolist() for c in (codes, codes[::-1]))
        assert len(kmers) == len(set(kmers)) == len(numbered_runs(plain))
        assert len(set(kmers) & set(backwards)) == len(numbered_runs(plain) & numbered_runs(plain[::-1]))
        found = fingerprints.order_minhash(codes)
        for entry in range(0, 64 if kmers else 0, 9):
            factor = int(fingerprints.mix(np.array([entry + 1], dtype=np.uint64))[0])
            least = sorted(sorted(range(len(kmers)), key=lambda i: (kmers[i] >> 32) * (factor >> 32 | 1) % 2**32)[:2])
            joined = np.array([kmers[least[0]]], dtype=np.uint64)
            for i in least[1:]:
                joined = fingerprints.mix(joined) + np.uint64(kmers[i])
            assert found[entry] == int(fingerprints.mix(joined + np.uint64(factor))[0]) >> 48


def test_fingerprints_of_texts_without_spaces():
    r = random.Random(6)
    one, other = ("".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(120)) for _ in range(2))
    first, edited, unlike = (fingerprints.order_minhash(fingerprints.characters(t)) for t in (one, one[:60] + other[:60], other))
    assert (first == edited).mean() > 0.02 and not (first == unlike).any()


def test_embedding_links_against_all_pairs(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(300, 8))
    x[100:200] = x[:1] + r.normal(size=(100, 8)) * 0.2
    x[250:] = x[:50] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, [1.0, 2.0]), (305, [])]
    found = {v: tuple(rest) for v, *rest in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=64).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    np.fill_diagonal(near, False)
    want = reachable(range(306), zip(*np.nonzero(near), strict=True))
    assert found == {i: (int(near[i].sum()) if i < 300 else 0, want[i], want[i] == i) for i in range(306)}


def test_repeats_against_every_window(docs, nothing):
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in suffix_dedup.repeated_spans(docs).collect()}
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(docs.collect()):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        edges = [i for i in sorted(gone) if i - 1 not in gone], [i + 1 for i in sorted(gone) if i + 1 not in gone]
        if gone:
            want[doc_id] = list(zip(*edges, strict=True))
    assert found == want
    assert suffix_dedup.remove_repeats(nothing).count() == 0
    assert suffix_dedup.remove_repeats(docs).columns == docs.columns


def test_a_line_in_many_texts_is_compared_in_small_tasks(spark, monkeypatch):
    r = random.Random(8)
    line = "".join(r.choices("abcdefgh ", k=110))
    around = ["".join(r.choices("abcdefgh ", k=90)) for _ in range(12)]
    texts = [r.choice(around) + "".join(r.choices("xyz", k=r.randint(0, 40))) + line + "".join(r.choices("xyz", k=r.randint(0, 40))) + r.choice(around) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    runs, merged = suffix_dedup.edge_runs, []
    monkeypatch.setattr(suffix_dedup, "edge_runs", lambda edges, *rest: merged.append(edges) or runs(edges, *rest))
    together, apart = (sorted(suffix_dedup.repeated_spans(rows, crowd=n).collect()) for n in (10**6, 20))
    assert together == apart and len(apart) == 149
    most = [edges.select(F.explode("stretches.key").alias("key")).groupBy("key").count().agg(F.max("count")).first()[0] or 0 for edges in merged]
    assert most[0] > 20 >= most[1]


def test_merging_runs_with_a_loser_tree():
    r = random.Random(3)
    runs = [sorted(bytes(r.choices(b"ab", k=r.randint(0, 12))) for _ in range(r.randint(0, 40))) for _ in range(7)]
    merged = list(suffix_dedup.merge_runs([suffix_dedup.front_code(run) for run in runs]))
    assert [m[2] for m in merged] == sorted(s for run in runs for s in run)
    assert all(b[3] == len(os.path.commonprefix([a[2], b[2]])) for a, b in zip(merged, merged[1:], strict=False))


def test_jaccard_join_against_all_pairs(docs, nothing):
    sets = {}
    for doc_id, text, *_ in docs.collect():
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    want = reachable(sets, links)
    found = {r[0]: (r[1], r[2]) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), want[i]) for i, s in sets.items()}
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_one_row_stays_of_a_repeated_doc_id(spark):
    long, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(50))
    rows = spark.createDataFrame([(1, long), (1, long), (2, long), (3, other), (3, other), (3, other + " more"), (4, "short")], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_each_group(spark, rows, "").collect())) == [(1, long), (3, other + " more"), (4, "short")]


def test_a_large_family_is_compared_in_small_tasks(spark):
    r = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    family = [" ".join([*base[:-1], f"end{i}"]) for i in range(300)]
    others = [" ".join(r.choices(base, k=40)) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(family + others)), "doc_id long, text string")
    found = dict(jaccard_join.similar_documents(rows, block=8).select("doc_id", "component_id").collect())
    assert found == {i: 0 if i < 300 else i for i in range(360)}

    # Every set visits every block.
    visits = [(i, i // 8, b) for i in range(160) for b in range(20)]
    tasks = defaultdict(lambda: (set(), set()))
    for m in jaccard_join.meetings(spark.createDataFrame(visits, "doc_id long, own int, visited int"), 8).collect():
        for kind in (0, 1):
            if m[("visitor", "member")[kind]]:
                tasks[m["visited"], m["part"]][kind].add(m["doc_id"])
    assert {(a, b) for visitors, members in tasks.values() for a in visitors for b in members} == {(a, b) for a in range(160) for b in range(160)}
    assert max(len(visitors | members) for visitors, members in tasks.values()) < 40


def test_quality_keeps_prose(spark, nothing):
    r = random.Random(4)
    syllables = ["the", "ren", "ou", "st", "ing", "an", "ti", "on"]
    prose = [" ".join("".join(r.choices(syllables, k=2)) for _ in range(80)) for _ in range(90)]
    junk = ["buy " * 100, "#$% &*! " * 50, "AAAA!! BBBB!! " * 30] * 4
    rows = spark.createDataFrame([(i, t, i < 60) for i, t in enumerate(prose + junk + [None, ""])], "doc_id long, text string, good boolean")
    kept = {x["doc_id"] for x in quality.resample(rows, F.col("good")).collect()}
    assert kept == {*range(90), 102, 103}
    assert quality.resample(nothing, F.lit(True)).count() == 0


@pytest.mark.parametrize("k", [1, 7, 50, 100])
def test_kth_largest(spark, k):
    values = [random.Random(9).gauss(0, 5) for _ in range(1)] * 3 + [random.Random(i).gauss(0, 5) for i in range(97)]
    assert quality.kth_largest(spark.createDataFrame([(v,) for v in values], "v double"), k, steps=4) == sorted(values, reverse=True)[k - 1]


def test_toxicity_on_held_out_documents(spark, sf001):
    rows = {r["doc_id"]: r for r in toxicity.toxic_documents(spark, sf001).collect()}
    labels = [r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect() if rows[r["doc_id"]]["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for i, r in rows.items())
    called = [r["toxic"] for r in labels if rows[r["doc_id"]]["predicted"]]
    assert sum(called) >= 0.7 * sum(r["toxic"] for r in labels) and sum(called) >= 0.8 * len(called)


def test_disguised_words_are_restored(docs):
    # Made-up corpus; the words stand for any that a writer may disguise.
    counts = np.zeros((toxicity.CLASSES,) * 3)
    for word in ["idiot", "stupid", "moron", "trash"] * 50:
        c = toxicity.character_classes(f"  {word} ")
        np.add.at(counts, (c[:-2], c[1:-1], c[2:]), 1)
    model = toxicity.language_model(counts)
    assert [toxicity.restore(w, model).replace(toxicity.GAP, "") for w in ("1d10t", "s.t.u.p.i.d", "mooor0n", "tr@$h")] == ["idiot", "stupid", "moron", "trash"]
    assert toxicity.count_characters(docs).sum() > 0


def test_restored_word_is_the_likeliest_of_all_paths():
    model = toxicity.language_model(np.random.default_rng(5).integers(0, 50, (toxicity.CLASSES,) * 3))

    def readings(sign: str, run: int) -> list[tuple[str, float]]:
        if sign.isalpha():
            return [(sign, -0.5 if run > 1 else 0.0)] + ([(sign * 2, 0.0 if run == 2 else -0.5)] if run > 1 else [])
        letters = toxicity.DISGUISES.get(sign, "")
        return [(x * n, -1.0) for x in letters for n in range(1, min(run, 2) + 1)] + ([] if letters else [("", -1.0)])

    def likelihood(path: tuple[tuple[str, float], ...]) -> float:
        c = [0, 0, *toxicity.character_classes("".join(letters for letters, _ in path)).tolist(), 0]
        return sum(cost for _, cost in path) + sum(model[c[i], c[i + 1], c[i + 2]] for i in range(len(c) - 2))

    for word in ("1d10t", "i.d.!.0.t", "m00rr0n", "66..8811", "a---b", "tttr@$$$h", "1|1!6"):
        runs = [readings(sign, len(list(run))) for sign, run in itertools.groupby(word)]
        best = max(itertools.product(*runs), key=likelihood)
        assert toxicity.restore(word, model).replace(toxicity.GAP, "") == "".join(letters for letters, _ in best)


def test_insults_are_found_behind_other_words():
    # Made-up texts; the insults stand for any that labelled documents teach.
    clean = ["you are such a nice person today", "up and down the road", "the biggest house on the hill", "nothing but a good day for all"]
    insults = ["idiot", "moron", "worthless"]
    counts = np.zeros((toxicity.CLASSES,) * 3)
    for text in clean * 20 + insults:
        c = toxicity.character_classes(f"  {text} ")
        np.add.at(counts, (c[:-2], c[1:-1], c[2:]), 1)
    toxic = [f"{before} {word}" for word in insults for before in ("you", "a", "the", "nice", "road")]
    scorer = toxicity.Scorer(toxicity.learn([*[(t, 0) for t in clean * 10], *[(t, 1) for t in toxic]]), toxicity.language_model(counts))
    hidden = ["you are a m o r o n", "s u c h a w o r t h l e s s d a y", "n o t h i n g b u t a n i d i o t a n d a l l t h e h o u s e o n t h e h i l l", "up,idiot", "you/idiot", "<b>idiot</b>", "up,1d10t", "oh...moron"]
    hidden += ["i...d...i...o...t", "you m  o  r  o  n", "i\nd\ni\no\nt", "-".join(["idiot", *["nothing"] * 20]), "-".join([*["nothing"] * 20, "1d10t"])]
    assert [t for t in hidden if not scorer.evidence(t)] == []
    assert [t for t in [*clean, " ".join("niceday"), "up,down", "1 2 3 4", "* * *"] if scorer.evidence(t)] == []


def test_digest_of_removed_text():
    assert hashlib.sha256(suffix_dedup.cut(b"abcdef", [{"start": 1, "end": 3}])).digest() == hashlib.sha256(b"adef").digest()
