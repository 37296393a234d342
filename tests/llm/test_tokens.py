"""Encoding, decoding and token files against the tokenizers library."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarmac.llm import bpe, token_files


@pytest.fixture(scope="module")
def library(vocabulary_file):
    return Tokenizer.from_file(vocabulary_file)


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library_and_decoding_restores_it(odd_docs, vocabulary_file, library):
    tokens = bpe.encode_texts(odd_docs, vocabulary_file, keep=("doc_id", "text"))
    rows = tokens.collect()
    assert len(rows) == odd_docs.count()
    assert all(r.token_ids == expected(library, r.text) for r in rows)
    for r in bpe.decode_ids(tokens, vocabulary_file, text="back", keep=("doc_id", "text")).collect():
        assert r.back == (r.text or "")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab  \n\t'slre1.,é½日😀<|>\x1c\x85endoftxt")), max_size=5))
def test_any_texts_encode_as_the_library_does(texts):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, offsets = bpe.text_encoder(path).encode(texts)
    library = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [expected(library, t) for t in texts]


def test_decoding_ids_that_are_no_text(spark, vocabulary_file, library):
    ids = [[0, 999_999, 1], [126], None, []]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(ids)], "doc_id long, token_ids array<int>")
    assert [r.text for r in bpe.decode_ids(rows, vocabulary_file).orderBy("doc_id").collect()] == ['!"', library.decode([126]), "", ""]


def test_empty_table_and_clashing_name(make_docs, vocabulary_file):
    assert bpe.encode_texts(make_docs([]), vocabulary_file).count() == 0
    with pytest.raises(ValueError, match="kept"):
        bpe.encode_texts(make_docs(["a"]), vocabulary_file, ids="doc_id")


@given(st.lists(st.integers(0, 2**32 - 1), max_size=70))
def test_bit_planes_round_trip(values):
    ids = np.array(values, np.uint32)
    data, sizes = token_files.pack_ids(ids)
    assert token_files.unpack_ids(memoryview(data), len(ids), sizes).tolist() == values


def test_token_files_give_back_every_document_in_order(spark, odd_docs, vocabulary_file, library, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_docs, path, vocabulary_file)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    texts = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    start = 0
    assert [r.doc_id for r in rows] == [i for i, _ in texts]
    for row, (_, text) in zip(rows, texts):
        ids = [*expected(library, text), 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_token_files_of_an_empty_table(spark, make_docs, vocabulary_file, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(make_docs([]), path, vocabulary_file)
    assert token_files.read_token_files(spark, path).count() == 0


def test_forgetting_pieces_changes_no_ids(vocabulary_file, library):
    words = bpe.vocabulary(vocabulary_file)
    encoder = bpe.TextEncoder(words.encode_pieces, words.special, limit=8)
    for n in range(40):
        texts = [f"the same words {n} {n * 7919}x", "the  same\n words", "", f"{n}"]
        ids, offsets = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [expected(library, t) for t in texts]
        assert encoder.pieces <= 8 + 12
