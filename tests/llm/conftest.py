import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a documents table from (doc_id, text, source) rows, with columns named like operators' own."""

    def build(rows):
        rows = [(i, t, s, "x", 1, True) for i, t, s in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, size int, kept boolean")

    return build
