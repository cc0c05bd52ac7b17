"""Word-level plumbing of BPE tokenizers whose words end in a marker.

A tokenizer file of this kind composes (NFC), lower-cases and splits text at
white space before any merge, so a run without white space always gives the
same ids.  ``ChunkEncoder`` splits texts into such runs, looks at each distinct
run once, keeps the ids of words it has seen, and hands only new words to the
merge routine it is given.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Words that a Python worker keeps, in two generations of half as many: what recurs stays.
CACHE_ENTRIES = 1_000_000

#: Characters of text whose new words are learned together.
BLOCK_CHARS = 4_000_000

#: One id as it is kept: unsigned, little-endian, 32 bits.
ID = struct.Struct("<I")

#: White space beyond ASCII.
ODD_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
SPACE_FREE = regex.compile(r"\S+")

#: Runs whose words are plain to see: composed Latin letters, then perhaps one sign.
SIGNS = ".,;:!?|"
PLAIN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{SIGNS}]?$"


def load_spec(path: str) -> dict:
    """The tokenizer file's parts that encoding needs; other kinds of file are refused."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
        raise ValueError("expected a lower-casing byte-level BPE that splits text into words")
    return {
        "vocab": spec["model"]["vocab"],
        "merges": [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]],
        "word_end": spec["model"]["end_of_word_suffix"] or "",
        "special": {t["content"]: t["id"] for t in spec["added_tokens"]},
        "words": splits[0]["pattern"]["Regex"],
    }


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


def gather(pool: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces ``which`` of a pool in a row, and their sizes; piece i follows piece i - 1 in the pool."""
    lengths = size[which]
    ends = np.cumsum(lengths)
    shift = (np.cumsum(size) - size)[which] - ends + lengths
    return pool[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


class ChunkEncoder:
    """Encodes whole texts; ``merge_words`` gives each distinct word's ids as packed integers."""

    def __init__(self, spec: dict, merge_words: Callable[[list[str]], Iterable[bytes]], entries: int = CACHE_ENTRIES):
        self.merge_words = merge_words
        self.entries = entries
        self.special = spec["special"]
        self.word = regex.compile(spec["words"])
        self.special_re = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def split(self, chunk: str) -> list[str | int]:
        """Words of one run, and the ids of special tokens that it spells out."""
        if self.special_re and "<" in chunk and self.special_re.search(chunk):
            return [y for x in self.special_re.split(chunk) if x for y in ([self.special[x]] if x in self.special else self.split(x))]
        if not chunk.isascii():
            # each letter is lowered on its own, so a final sigma isn't special
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return self.word.findall(chunk.lower())

    def recall(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; those that the cache's two generations lack are merged."""
        if len(self.words) > self.entries // 2:
            self.older, self.words = self.words, {}
        known, older = self.words, self.older
        new = [w for w in words if w not in known]
        merge = [w for w in new if w not in older]
        known.update((w, older[w]) for w in new if w in older)
        known.update(zip(merge, self.merge_words(merge), strict=True))
        return list(map(known.__getitem__, words))

    def encode(self, texts: Iterable[str]) -> Iterable[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers; the words of many texts are merged at once."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARS:
                yield from self.encode_block(block)
                block, size = [], 0
        yield from self.encode_block(block)

    def encode_block(self, block: list[str]) -> Iterable[np.ndarray]:
        if any(map(ODD_SPACE.search, block)):
            runs = pa.array(map(SPACE_FREE.findall, block), pa.large_list(pa.large_string()))
        else:
            runs = pc.ascii_split_whitespace(pa.array(block, pa.large_string()))
        coded = runs.flatten().dictionary_encode()
        chunks = coded.dictionary
        # nearly all runs are a word of Latin letters and at most one sign
        plain = pc.match_substring_regex(chunks, PLAIN)
        low = pc.utf8_lower(chunks)
        word = pc.if_else(plain, pc.utf8_rtrim(low, SIGNS), None).dictionary_encode()
        sign = pc.if_else(plain, pc.index_in(pc.utf8_slice_codeunits(low, -1), pa.array(SIGNS, low.type)), None)
        words = word.dictionary.to_numpy(zero_copy_only=False).tolist()
        plain = plain.to_numpy(zero_copy_only=False)
        odd = [self.split(c) for c in chunks.filter(pa.array(~plain)).to_numpy(zero_copy_only=False)]
        parts = dict.fromkeys([*SIGNS, *(w for c in odd for w in c if w.__class__ is str)])
        parts = dict(zip(parts, self.recall(list(parts)), strict=True))
        pieces = [b"", *map(parts.__getitem__, SIGNS), *self.recall(words),
                  *(b"".join([parts[w] if w.__class__ is str else ID.pack(w) for w in c]) for c in odd)]
        first = pc.fill_null(word.indices, 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1 + len(SIGNS)
        first[~plain] = np.arange(len(odd)) + 1 + len(SIGNS) + len(words)
        second = pc.fill_null(sign, -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        size = np.fromiter(map(len, pieces), np.int64, len(pieces)) // ID.size
        pool, lengths = gather(np.frombuffer(b"".join(pieces), "<u4"), size, np.stack((first, second), 1).ravel())
        ids, lengths = gather(pool, lengths.reshape(-1, 2).sum(1), coded.indices.to_numpy(zero_copy_only=False))
        texts = np.concatenate(([0], np.cumsum(pc.list_value_length(runs).to_numpy(zero_copy_only=False)))).astype(np.int64)
        at = np.concatenate(([0], np.cumsum(lengths)))[texts]
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield ids[a:b]
