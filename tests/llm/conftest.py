"""Fixtures for the corpus steps: small tables of documents."""

from __future__ import annotations

import os

import pytest

# Texts that tend to break text processing.
ODD_TEXTS = [
    None, "", " ", "\n", "a  b", " a ", "it's we'll\t'S", "one two three", "one  two\nthree", "ONE two three",
    "<|endoftext|>", "x<|endoftext|> y<|endoftext|>", "é ½ ² Ω 日本語 😀", "\x00 \x1c a \x85b", "-" * 300, "word " * 3000, "a" * 5000,
    "one two three", "one two three ", None,
]


@pytest.fixture(scope="session")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts or (doc_id, text) pairs; extra
    columns carry names that steps might use themselves."""

    def make(rows):
        pairs = [x if isinstance(x, tuple) else (k, x) for k, x in enumerate(rows)]
        full = [(i, t, None, None, None, "x", 7) for i, t in pairs]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, digest string, row long").repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs([*((k, t) for k, t in enumerate(ODD_TEXTS)), (None, "no id"), (3, "\n")])
