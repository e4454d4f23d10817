"""Best-fit packing of tokenized documents into training sequences.

Documents longer than a sequence are cut; everything else stays whole. Which pieces share a sequence is
planned by minimum bin slack: for one sequence at a time, dynamic programming over a bitset of reachable sums
finds the fullest combination of the lengths still available, which is then removed. Only the number of
pieces of each length matters for that, so the plan is made from a histogram with one row per
possible length, however many documents there are, and each combination is used as often as its lengths last.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateplane.llm.tokens import encoder
from rateplane.plans.warehouse import materialize
from rateplane.tables import read_table

SEQUENCE_TOKENS = 1024

#: The id that ends every document.
END_ID = 2

#: Characters encoded at once.
BLOCK_CHARS = 4_000_000

#: Parts in which pieces of equal length are numbered.
NUMBERING_PARTS = 256


def tokenize(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and tokens.

    Reads ``doc_id`` and ``text``; a null text is empty and gives just the end id. ``tokens`` holds the ids
    as unsigned little-endian 32-bit numbers. Only the first piece of a cut document may be shorter than a
    sequence. ``tokenizer`` is a tokenizer file that every executor finds under this path.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer).encode
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), [text or "" for text in batch["text"].to_pylist()]
            size = np.cumsum([0, *map(len, texts)])
            row = 0
            while row < len(texts):
                stop = max(row + 1, int(np.searchsorted(size, size[row] + BLOCK_CHARS, side="right")) - 1)
                pieces = []
                for doc_id, found in zip(ids[row:stop], encode_texts(texts[row:stop]), strict=True):
                    found += end
                    n = len(found) // 4
                    cuts = [0, *range(n % sequence_tokens or sequence_tokens, n, sequence_tokens), n]
                    pieces += [(doc_id, i, a, b - a, found[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, type=t) for x, t in zip(zip(*pieces, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "tokens"],
                )
                row = stop

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, tokens binary")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take for the largest sum up to ``room``; long pieces are preferred."""
    reached, steps = 1, []
    fits = (2 << room) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            more = (reached | reached << take * length) & fits
            if more != reached:
                steps.append((length, take, reached))
                reached = more
            left -= take
            take *= 2
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= take * length
            taken[length] = taken.get(length, 0) + take
    return taken


def plan(counts: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """(times, {length: pieces}) of every kind of sequence, using up all ``counts``."""
    left, kinds = {x: n for x, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = {x: n - (x == longest) for x, n in left.items() if n > (x == longest)}
        kind = fullest(rest, room - longest)
        kind[longest] = kind.get(longest, 0) + 1
        times = min(left[x] // n for x, n in kind.items())
        kinds.append((times, kind))
        for x, n in kind.items():
            left[x] -= times * n
            if not left[x]:
                del left[x]
    return kinds


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to pieces of 1 to ``sequence_tokens`` tokens.

    Reads ``doc_id``, ``piece`` and ``length``; all other columns pass through, but own sequence_id and offset
    columns are replaced. The pieces of a sequence lie side by side from offset 0. Repeated rows are
    packed as often as they occur. No pieces give no sequences.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_PARTS)).cast("int")
    stored = materialize(pieces.withColumn("_part", part))
    counted = stored.groupBy("length", "_part").agg(F.count("*").alias("n"))
    histogram = {length: n for length, n in counted.groupBy("length").agg(F.sum("n")).collect()}  # sequence_tokens rows at most
    starts, firsts, bases, each, offsets, used, base = [], [], [], [], [], dict.fromkeys(histogram, 0), 0
    for times, kind in plan(histogram, sequence_tokens):
        offset = 0
        for length, n in sorted(kind.items()):
            starts.append((length, used[length]))
            firsts.append(used[length])
            bases.append(base)
            each.append(n)
            offsets.append(offset)
            used[length] += times * n
            offset += n * length
        base += times
    order = sorted(range(len(starts)), key=starts.__getitem__)
    keys = np.array([starts[i][0] * 2**48 + starts[i][1] for i in order], dtype=np.int64)
    first, base, share, offset = (np.array([x[i] for i in order], dtype=np.int64) for x in (firsts, bases, each, offsets))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted(keys, length * 2**48 + number, side="right") - 1
        turn = number - first[at]
        return pd.DataFrame({"sequence_id": base[at] + turn // share[at], "offset": offset[at] + turn % share[at] * length})

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    numbered = stored.withColumn("_number", within).join(before, ["length", "_part"])
    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_number")))
    return placed.select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], "_place.sequence_id", "_place.offset")


def packed_pieces(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids.

    ``tokenizer`` is by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    pieces = tokenize(read_table(spark, sf_dir, "documents"), tokenizer or default_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
