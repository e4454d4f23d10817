"""Fingerprints that follow edit distance: order MinHash over characters.

A text's k-mers (runs of k characters) are numbered by occurrence, so repeats differ. Each of several hash
functions picks the few k-mers with the least hashes; put back into text order, they are hashed together to
one entry of the fingerprint. Two texts agree in an entry if they share those k-mers in the same order,
so moving passages lowers the likeness as well as changing them. Characters serve every script alike: texts of few words and
texts written without spaces have k-mers enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rateplane.llm.text_hashing import BASE, mix

#: Characters in a k-mer, k-mers picked by each hash function, and hash functions.
KMER, PICKED, ENTRIES = 6, 2, 64

#: Hex digits of an entry.
DIGITS = 4

#: k-mers hashed by all functions at once.
COLUMNS = 2048


def characters(text: str | None) -> np.ndarray:
    """The code points of a text in lower case, without white space (space and \\x09 to \\x0D)."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return codes[(codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))]


def numbered_kmers(codes: np.ndarray, k: int = KMER) -> np.ndarray:
    """A hash of each run of k characters together with how often it came before.

    Fewer characters than k form one k-mer; none form none.
    """
    k = min(k, len(codes))
    if not k:
        return np.zeros(0, dtype=np.uint64)
    codes = codes.astype(np.uint64)
    runs = codes[: len(codes) - k + 1].copy()
    for i in range(1, k):
        runs *= BASE
        runs += codes[i : i + len(runs)]
    # Sorting hashes that carry their place in the low bits is several times as fast as an argsort.
    bits = np.uint64(len(runs).bit_length())
    place = (np.uint64(1) << bits) - np.uint64(1)
    runs = mix(runs)
    ranked = np.sort(runs & ~place | np.arange(len(runs), dtype=np.uint64))
    again = np.r_[False, ranked[1:] >> bits == ranked[:-1] >> bits]
    if again.any():
        at = np.arange(len(runs))
        before = (at - np.maximum.accumulate(np.where(again, 0, at)))[again].astype(np.uint64)
        runs[(ranked[again] & place).astype(np.int64)] += before * np.uint64(0xD1342543DE82EF95)
    return mix(runs)


@cache
def hash_functions(entries: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit factor for each entry, the odd 32-bit ones to pick by, and room for the hashes."""
    factors = mix(np.arange(1, entries + 1, dtype=np.uint64))
    return factors, (factors >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1), np.empty((entries, COLUMNS), dtype=np.uint32)


def order_minhash(codes: np.ndarray, entries: int = ENTRIES, k: int = KMER, picked: int = PICKED) -> np.ndarray:
    """The fingerprint of a text given by its characters, as ``entries`` 16-bit values."""
    kmers = numbered_kmers(codes, k)
    if not len(kmers):
        return np.zeros(entries, dtype=np.uint16)
    factors, by, room = hash_functions(entries)
    # 32 bits are enough to pick by, and halve the time.
    short, rows = (kmers >> np.uint64(32)).astype(np.uint32), np.arange(entries)
    least, places = [], []
    for start in range(0, len(kmers), COLUMNS):
        part = short[start : start + COLUMNS]
        hashed = np.multiply(part, by, out=room[:, : len(part)])
        for _ in range(min(picked, len(part))):
            at = hashed.argmin(axis=1)
            least.append(hashed[rows, at])
            places.append(at + start)
            hashed[rows, at] = np.uint32(2**32 - 1)
    places = np.array(places)
    if len(places) > picked:
        places = places[np.argsort(np.array(least), axis=0, kind="stable")[:picked], rows]
    places.sort(axis=0)
    joined = kmers[places[0]]
    for i in range(1, len(places)):
        joined = mix(joined) + kmers[places[i]]
    return (mix(joined + factors) >> np.uint64(48)).astype(np.uint16)


def fingerprint(text: Column, entries: int = ENTRIES) -> Column:
    """The fingerprint of each whole text, as 4 hex digits an entry.

    Letter case and white space do not count. A null or empty text, or one of white space alone, has a
    fingerprint of zeros. Equal texts have equal fingerprints.
    """

    @F.pandas_udf("string")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([order_minhash(characters(t), entries).astype(">u2").tobytes().hex() for t in texts], dtype=object)

    return sign(text)


def likeness(a: Column, b: Column, entries: int = ENTRIES) -> Column:
    """Share of the entries in which two fingerprints agree, from 0 to 1."""
    places = F.sequence(F.lit(1), F.lit(1 + (entries - 1) * DIGITS), F.lit(DIGITS))
    same = F.filter(places, lambda i: F.substring(a, i, F.lit(DIGITS)) == F.substring(b, i, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(entries))
