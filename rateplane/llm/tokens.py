"""Token ids of whole texts under a byte-level BPE tokenizer file.

Encoding a word anew each time is slow, and words repeat. The split pattern of such tokenizers always ends
a piece where white space follows other text, so a text can be cut before such a space and each part be
looked up in a table of parts encoded before. The ids are the same as those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Parts kept in a process (about 200 bytes each); then the table starts anew.
KEPT_PARTS = 300_000

#: Longer parts are encoded but not kept.
LONG_PART = 40

UNSAFE_CUT = re.compile(r"\s ")
SAFE_CUT = re.compile(r"(?<=\S) ")


#: How a byte-level tokenizer with the usual settings splits a text before merging bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def single_words(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The same vocabulary in a form that encodes single words faster, if the tokenizer has one.

    That takes plain byte-level merging in which earlier merges have smaller ids.
    """
    made = json.loads(tokenizer.to_str())
    model, split = made["model"], made["pre_tokenizer"] or {}
    plain = (
        model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        and not any([made["normalizer"], model["dropout"], model["continuing_subword_prefix"], model["end_of_word_suffix"], model["ignore_merges"]])
    )
    merged = [model["vocab"].get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model["merges"]] if plain else []
    if not plain or sorted(merged) != merged:
        return None
    # The vocabulary writes printable Latin-1 bytes as themselves and the others, in order, from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    added = {t["content"] for t in made["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
    return tiktoken.Encoding("words", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Encodes texts to unsigned little-endian 32-bit ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts: dict[str, bytes] = {}
        self.words = single_words(self.tokenizer)

    def plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        if not self.words:
            return self.plain(parts)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in map(self.words.encode_ordinary, parts)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.parts) > KEPT_PARTS:
            self.parts.clear()
        cut: list[list[str] | None] = []
        for text in texts:
            if any(s in text for s in self.special):  # an added token may take in what stands beside it
                cut.append(None)
                continue
            pieces = SAFE_CUT.split(text) if UNSAFE_CUT.search(text) else text.split(" ")
            # Parts are looked up without the space before them; a text's first part, which has none, is marked.
            pieces[0] = "\0" + pieces[0]
            cut.append(pieces)
        known = self.parts
        new = list({p for pieces in cut if pieces for p in pieces}.difference(known))
        fresh = dict(zip(new, self.encode_parts([p[1:] if p[:1] == "\0" else " " + p for p in new]), strict=True))
        # A part that itself begins with NUL would be taken for a first part.
        odd = {p for p in new if p.startswith("\0")}
        known.update(fresh)
        out = []
        for text, pieces in zip(texts, cut, strict=True):
            if pieces is None or (odd and any(p[:1] == "\0" for p in pieces[1:])):
                out.append(self.plain([text])[0])
            else:
                out.append(b"".join(map(known.__getitem__, pieces)))
        for p in new:
            if len(p) > LONG_PART or p in odd:
                del known[p]
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file; its table lasts over tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
