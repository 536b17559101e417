"""Token ids against the tokenizers library, exact round trips and single-document reads."""

import os
import zlib

import numpy as np
import pytest
from corpus_rows import documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from surveyframe.llm.byte_pairs import BytePairs, decode_tokens, encode_texts
from surveyframe.llm.common import tokenizer_path, written
from surveyframe.llm.token_files import FrameReader, PieceEncoder, read_token_files, write_token_files

TEXTS = [
    None, "", " ", "Hello  world's\n\n\ttest. It's 1234 o'clock,", "日本語のテキスト und Straße ÀÉ", "a b c\x1c d", "🙂🙂 é",
    "<|endoftext|> mid<|endoftext|>x <|startoftext|>", "ab" * 3000, "-" * 700 + "x", "end.Start U.S.A. 3.14, a.,b", " ".join(prose(1, 300)),
]
CHARACTERS = st.text(st.sampled_from("ab.,'’ \n\t ​1é日ßİ🙂<|>-_́ABs"), max_size=30)


def reference(name):
    own = Tokenizer.from_file(tokenizer_path(name))
    own.no_truncation()
    own.no_padding()
    return own


BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoders():
    return {BYTES: (BytePairs(tokenizer_path(BYTES)), reference(BYTES)), WORDS: (PieceEncoder(tokenizer_path(WORDS)), reference(WORDS))}


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_ids_equal_the_library(encoders, name):
    own, library = encoders[name]

    @settings(max_examples=1500, deadline=None)
    @given(CHARACTERS)
    def check(text):
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    check()
    for text, ids in zip(TEXTS, own.encode(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_round_trip(spark):
    path = tokenizer_path(BYTES)
    tokens = encode_texts(documents(spark, TEXTS), path)
    assert [r.text for r in decode_tokens(tokens, path).orderBy("doc_id").collect()] == [t or "" for t in TEXTS]
    assert encode_texts(documents(spark, []), path).count() == 0


def test_files_hold_each_document_in_its_own_frame(spark, tmp_path):
    docs = documents(spark, TEXTS)
    files = written(spark, write_token_files(docs, tokenizer_path(WORDS), str(tmp_path), end_id=2), "token-test")
    library, start = reference(WORDS), 0
    for row, text in zip(read_token_files(files).orderBy("doc_id").collect(), TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    first = files.orderBy("first_doc").first().file
    raw = bytearray(open(first, "rb").read())
    reader = FrameReader(first)
    assert zlib.crc32(reader.document(0)) and reader.doc_ids[0] == 0
    raw[int(reader.starts[1]) - 5] ^= 1  # deliberately damaged for the test
    damaged = os.path.join(tmp_path, "damaged.zst")
    with open(damaged, "wb") as file:
        file.write(raw)
    with pytest.raises(Exception):
        FrameReader(damaged).document(0)


def test_no_documents_no_files(spark, tmp_path):
    files = write_token_files(documents(spark, []), tokenizer_path(WORDS), str(tmp_path), end_id=2)
    assert read_token_files(written(spark, files, "token-test")).count() == 0
