"""Ids equal those of a common tokenizer library, and edits those of encoding anew; the texts are made up here."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from rateplane.llm.prefix_bpe import SPLIT, Prefixes, decode, default_ranks, encode, encoder, token_digests

TEXTS = [
    None, "", " ", "\n\n  \t x", "it's we'll I'D 're", "naïve façade Straße", "привет, мир! возможность", "こんにちは世界ありがとうございます",
    "👩‍👩‍👧 flags 🇧🇷 é́", "١٢٣ 12.5% -3,000.00 ½ Ⅷ", "<|endoftext|> <s> </s>", "a\x00b\x1c\x85 c d​", "x" * 3000,
    "ababab" * 400, " " * 500 + "end", "\r\n" * 50, "if(a[i]!=b){return!1;}//--", "�\U0010ffff", "aGVsbG8gd29ybGQ" * 30,
]


@pytest.fixture(scope="module")
def library():
    with open(default_ranks(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def random_texts(n=300):
    r = random.Random(8)
    alphabets = ["abcdest ", "ab", "aeiou th", "éßñ ça", "да нет", "の は 日本", " \n\t.,;'", "0123456789 -+"]
    return ["".join(r.choices(r.choice(alphabets) + r.choice(alphabets), k=r.randint(1, 80))) for _ in range(n)]


def test_ids_and_bytes_of_whole_texts(spark, library):
    texts = TEXTS + random_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(3)
    coded = df.withColumn("ids", encode("text", default_ranks()))
    for _, text, ids, back in coded.withColumn("back", decode("ids", default_ranks())).collect():
        assert ids == library.encode_ordinary(text or "")
        assert bytes(back) == (text or "").encode()


def test_appends_and_edits_equal_encoding_anew():
    known, r = encoder(default_ranks()).vocabulary, random.Random(3)
    letters = "there is nothing in the other than these".encode()
    for _ in range(40):
        text = Prefixes(known, bytes(r.choices(letters, k=r.randint(0, 300))))
        for _ in range(8):
            start = r.randint(0, len(text.data))
            end = r.randint(start, min(len(text.data), start + 9))
            text.replace(start, end, bytes(r.choices(letters, k=r.choice([0, 1, 5]))))
            text.append(bytes(r.choices(letters, k=r.randint(0, 4))))
            anew = Prefixes(known, text.data)
            assert (text.last, text.tokens()) == (anew.last, anew.tokens())
    long = Prefixes(known, letters * 200)
    assert long.replace(4000, 4001, b"z") < 200


def test_prefixes_follow_the_merge_rule():
    known = encoder(default_ranks()).vocabulary
    for text in random_texts(150):
        data = text.encode()
        prefixes = Prefixes(known, data)
        assert prefixes.tokens() == known.merged(data)
        assert prefixes.last[1:] == [known.merged(data[:i])[-1] for i in range(1, len(data) + 1)]


def test_digests_of_documents(spark, library, tmp_path):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 0)]
    spark.createDataFrame(rows, "doc_id long, text string, ids int").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(tuple(r) for r in token_digests(spark, str(tmp_path)).collect())

    def digest(i, text, _):
        ids = library.encode_ordinary(text or "")
        return i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    assert found == sorted(digest(*row) for row in rows)


def test_no_documents_and_incomplete_files(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_digests(spark, str(tmp_path)).collect() == []
    path = os.path.join(tmp_path, "few.tiktoken")
    with open(path, "wb") as file:
        file.write(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="no tokens for the bytes"):
        encoder(path)
