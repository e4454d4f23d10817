"""Byte-level BPE that remembers the last token of every prefix.

Merging bytes by rank gives each byte string one token sequence. A sequence is the right one if each of its tokens, and each
two neighbours, come out unchanged when merged alone. So a prefix has exactly one possible last token: one that ends there and
stands well beside the last token of the prefix before it. Storing it for each prefix encodes a string in one pass. Appended
bytes only add prefixes. After an edit, only prefixes near it change: once as many in a row as the longest token has bytes agree
with the old ones, so do all that follow.

Texts are first split by a pattern, and the parts encoded on their own, as such tokenizers do. Parts repeat, so each
process keeps those that it has met.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateplane.tables import read_table

#: How texts are split before bytes merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Parts, and pairs of tokens, that a process keeps (about 200 bytes each) before it starts anew; longer parts are not kept.
KEPT, LONG_PART = 300_000, 48


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, which holds a line for each, in base64, with its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


@lru_cache(maxsize=2)
def tokens_by_id(path: str) -> pa.Array:
    words = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([words.get(i) for i in range(max(words) + 1)], pa.binary())


class Vocabulary:
    """The tokens of a rank file, and which may stand side by side; bytes that make tokens of smaller ids merge first."""

    def __init__(self, path: str) -> None:
        self.ranks = read_ranks(path)
        self.words = {rank: token for token, rank in self.ranks.items()}
        missing = [b for b in range(256) if bytes([b]) not in self.ranks]
        if missing:
            raise ValueError(f"{path} has no tokens for the bytes {missing}")
        self.longest, self.no_rank = max(map(len, self.ranks)), max(self.words) + 1
        self.pairs: dict[int, bool] = {}  # by first * no_rank + second
        #: Finds all tokens in a string, by where they end, among those that come out unchanged when merged alone.
        self.finder = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if self.merged(token) == [rank]:
                self.finder.add_word(token.decode("latin-1"), (len(token), rank))
        self.finder.make_automaton()

    def merged(self, data: bytes) -> list[int]:
        """Merges a short string by the rule itself: the first pair of the smallest rank, until none is a token."""
        rank_of, none = self.ranks.get, self.no_rank
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [rank_of(data[i : i + 2], none) for i in range(len(data) - 1)]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def side_by_side(self, first: int, second: int) -> bool:
        """Whether the two tokens come out unchanged when their bytes are merged together."""
        if len(self.pairs) >= KEPT:
            self.pairs.clear()
        found = self.pairs[first * self.no_rank + second] = self.merged(self.words[first] + self.words[second]) == [first, second]
        return found


class Prefixes:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def find_last(self, stop: int) -> None:
        """Adds the last tokens of the prefixes up to the length ``stop`` to those known."""
        v, last = self.vocabulary, self.last
        pairs, n, begin = v.pairs, v.no_rank, max(0, len(last) - v.longest)
        for end, (length, rank) in v.finder.iter(self.data[begin:stop].decode("latin-1")):
            place = begin + end + 1
            if place < len(last):  # its token is known, and only one fits
                continue
            if start := place - length:
                fits = pairs.get(last[start] * n + rank)
                if not (v.side_by_side(last[start], rank) if fits is None else fits):
                    continue
            last.append(rank)

    def append(self, data: bytes) -> None:
        self.data += data
        self.find_last(len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Puts ``data`` in the place of the bytes from ``start`` to ``end``; returns how many prefixes were looked at anew."""
        old, shift, step = self.last, len(data) - (end - start), self.vocabulary.longest
        self.data = self.data[:start] + data + self.data[end:]
        self.last, done = old[: start + 1], start + len(data)
        self.find_last(done)
        while done < len(self.data):
            self.find_last(done + step)
            if self.last[done + 1 :] == old[done + 1 - shift : done + 1 - shift + step]:
                self.last += old[len(self.last) - shift :]
                return min(done + step, len(self.data)) - start
            done += step
        return len(self.data) - start

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.words[self.last[end]])
        return found[::-1]


class Encoder(dict):
    """Parts of texts and their ids, as 32-bit integers; a part not met before is encoded when looked up."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.vocabulary = Vocabulary(path)
        self.split = regex.compile(SPLIT).findall

    def __missing__(self, part: str) -> bytes:
        data = part.encode()
        # A part that is a token as a whole is never merged.
        known = self.vocabulary.ranks.get(data)
        ids = array("i", [known] if known is not None else Prefixes(self.vocabulary, data).tokens()).tobytes()
        if len(part) <= LONG_PART:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) >= KEPT:
            self.clear()
        return b"".join(map(self.__getitem__, self.split(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for a rank file; what it has met lasts over tasks."""
    return Encoder(path)


def default_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(text: Column | str, ranks: str) -> Column:
    """The ids of whole texts as array<int>, by a rank file that executors can read. Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        known, ids, sizes = encoder(ranks), bytearray(), [0]
        for text in texts:  # one at a time, as they may be long
            ids += known.encode(text.as_py())
            sizes.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.Array.from_buffers(pa.int32(), sizes[-1], [None, pa.py_buffer(ids)]))

    return ids_of(F.coalesce(text, F.lit("")))


def decode(ids: Column | str, ranks: str) -> Column:
    """The bytes that arrays of ids stand for; they need not be whole characters. Null arrays give no bytes.

    An id that the file lacks, or a null one, is an error.
    """

    @F.arrow_udf("binary")
    def bytes_of(tokens: pa.Array) -> pa.Array:
        words = tokens_by_id(ranks).take(tokens.flatten())
        if words.null_count:
            raise ValueError(f"{ranks} has no token for some of the ids")
        # The words found lie one after another in one buffer, so a row's bytes are those between its first and last token.
        _, starts, joined = words.buffers()
        ends = np.cumsum(np.r_[0, np.asarray(tokens.value_lengths())])
        places = np.frombuffer(starts, dtype=np.int32)[ends] if len(words) else np.zeros(len(ends), dtype=np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(places), joined])

    return bytes_of(F.coalesce(ids, F.array().cast("array<int>")))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's ids, and of the bytes that they decode to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", encode("text", default_ranks()).alias("ids"))
    decoded = docs.withColumn("decoded", decode("ids", default_ranks()))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
