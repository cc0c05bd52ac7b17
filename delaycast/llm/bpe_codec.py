"""BPE encoding and decoding with a segment tree over adjacent pair ranks.

Each word's symbols are the leaves of a tree that keeps, per node, the lowest
(rank, position) of the pairs below it.  The root is the leftmost pair of the
lowest rank: it is merged, the three leaves that this touches are updated up
to the root, and the word is done when no pair can merge.  Words of about the
same length go through these steps together as NumPy arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.common import whole_text
from delaycast.llm.wordbpe import ChunkEncoder, byte_letters, load_spec
from delaycast.session import use_small_batches

NONE = np.iinfo(np.int64).max
#: Cells of the tree arrays that are worked on at once.
TREE_CELLS = 1 << 20
#: Tokens of the rows that a task hands back at once.
YIELD_TOKENS = 1 << 18


class SegmentTreeBpe:
    """Merges the bytes of words into ids by pair rank."""

    def __init__(self, spec: dict):
        vocab, end = spec["vocab"], spec["word_end"]
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters])
        self.last = np.array([vocab[x + end] for x in letters])
        self.size = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in spec["merges"]])
        self.merged = np.array([vocab[a + b] for a, b in spec["merges"]])
        self.rank_order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank_order]

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """rank * width + position of each pair, NONE where it can't merge."""
        key = left * self.size + right
        slot = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (left >= 0) & (right >= 0) & (self.pairs[slot] == key)
        return np.where(known, self.rank_order[slot] * width + at, NONE)

    def merge_words(self, words: list[str]) -> list[bytes]:
        raw = [w.encode() for w in words]
        out = [b""] * len(raw)
        by_width: dict[int, list[int]] = {}
        for i, w in enumerate(raw):
            by_width.setdefault(max(2, 1 << (len(w) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, TREE_CELLS // width)
            for a in range(0, len(members), step):
                group = members[a : a + step]
                for i, ids in zip(group, self.merge_group([raw[i] for i in group], width), strict=True):
                    out[i] = ids
        return out

    def merge_group(self, raw: list[bytes], width: int) -> list[bytes]:
        n, lengths = len(raw), np.array([len(w) for w in raw])
        filled = np.arange(width) < lengths[:, None]
        # one more column on the right, and -1 seen from the left, end the links
        symbol = np.full((n, width + 1), -1, np.int64)
        symbol[:, :width][filled] = self.inner[np.frombuffer(b"".join(raw), np.uint8)]
        symbol[np.arange(n), lengths - 1] = self.last[[w[-1] for w in raw]]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = self.leaves(symbol[:, :-1], symbol[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] != NONE)
        while live.size:
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            following = np.minimum(after[live, gone], width)
            symbol[live, at] = self.merged[rank]
            symbol[live, gone] = -1
            after[live, at] = following
            before[live, following] = at
            left = before[live, at]
            tree[live, width + at] = self.leaves(symbol[live, at], symbol[live, following], at, width)
            tree[live, width + gone] = NONE
            has_left = left >= 0
            rows, left, here = live[has_left], left[has_left], at[has_left]
            tree[rows, width + left] = self.leaves(symbol[rows, left], symbol[rows, here], left, width)
            rows, node = np.concatenate((live, live, rows)), width + np.concatenate((at, gone, left))
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            live = live[tree[live, 1] != NONE]
        kept = symbol[:, :width] >= 0
        packed, ends = symbol[:, :width][kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


class Codec:
    def __init__(self, path: str):
        spec = load_spec(path)
        self.encoder = ChunkEncoder(spec, SegmentTreeBpe(spec).merge_words, entries=600_000)
        names = spec["vocab"] | spec["special"]
        self.tokens = np.full(max(names.values()) + 1, "", object)
        for token, i in names.items():
            self.tokens[i] = token
        self.decimals = np.array([str(i) for i in range(len(self.tokens))], object)

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by a space: such files name no decoder that would drop the word ends."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def bpe_round_trip(docs: DataFrame, tokenizer_file: str, digests: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``doc_id``, ``n_tokens`` and either ``token_ids`` (array) and
    ``decoded``, or with ``digests`` the SHA-256 of the decimal ids joined by a
    space (``ids_sha256``) and of the decoded text (``decoded_sha256``).  One row
    per input row: null and empty texts have no tokens, ids may be null or
    repeated, and other columns are not read.  Special tokens that a text spells
    out become their ids, as the tokenizers library has it.
    """
    use_small_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    outputs = "ids_sha256 string, decoded_sha256 string" if digests else "token_ids array<int>, decoded string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = codec(tokenizer_file)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        names = ["doc_id", "n_tokens", *[x.split()[0] for x in outputs.split(", ")]]
        for b in batches:
            rows, size = [], 0
            for doc_id, ids in zip(b["doc_id"], c.encoder.encode(b["text"])):
                decoded = c.decode(ids)
                rows.append((doc_id, len(ids), sha(" ".join(c.decimals[ids].tolist())), sha(decoded)) if digests else (doc_id, len(ids), ids.astype("i4"), decoded))
                size += len(ids)
                if size >= YIELD_TOKENS:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(run, f"doc_id {kind}, n_tokens long, {outputs}")
