"""BPE encoding and token files against the tokenizers library."""

import zlib

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from delaycast.llm.bpe_codec import bpe_round_trip
from delaycast.llm.token_files import read_token_files, write_token_files

# made-up texts with odd characters
TEXTS = [
    "The quick brown fox, isn't it? 12,345 words!!", "", None, "  \n\t ", "ΑΣ ΣΑΣ. İx Ω étude Ångström Å",
    "a\x1cb c　d ​e", "before<|endoftext|>after <|startoftext|>", "aaaaaaaaaaaaaaaaaaaaaaaaa " + "ab" * 500,
    "naïve café 東京タワー 🙂🙂 don't we'll 'S", "word " * 20_000,
]


def test_round_trip_equals_the_library(spark, corpus, tokenizer_path):
    docs = corpus([(i, t, None) for i, t in enumerate(TEXTS)] + [(None, "no id", None), (0, TEXTS[0], None)])
    rows = bpe_round_trip(docs, tokenizer_path).collect()
    library = Tokenizer.from_file(tokenizer_path)
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert (r.token_ids, r.n_tokens) == (ids, len(ids)), text[:50]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe_round_trip(corpus([]), tokenizer_path).count() == 0


def test_files_hold_documents_in_order(spark, corpus, tokenizer_path, tmp_path):
    docs = corpus([(7 * i % 10, t, None) for i, t in enumerate(TEXTS)] + [(None, "no id", None)]).repartition(3)
    out = str(tmp_path / "tokens")
    rows = read_token_files(write_token_files(docs, out, tokenizer_path, 1), out).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(10)]
    library, start = Tokenizer.from_file(tokenizer_path), 0
    texts = {7 * i % 10: t for i, t in enumerate(TEXTS)} | {None: "no id"}
    for r in rows:
        ids = np.array([*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = str(tmp_path / "none")
    assert read_token_files(write_token_files(corpus([]), empty, tokenizer_path, 1), empty).count() == 0


def test_long_texts_come_in_small_batches(spark, corpus, tokenizer_path):
    bpe_round_trip(corpus([]), tokenizer_path)
    texts = spark.range(0, 1000, 1, 1).selectExpr("repeat('x', 40000) AS text")
    sizes = texts.mapInPandas(lambda batches: (pd.DataFrame({"n": [b["text"].str.len().sum()]}) for b in batches), "n long").collect()
    assert sum(r.n for r in sizes) == 40_000_000
    assert max(r.n for r in sizes) < 10_000_000
