"""Piece encoding against the library that defines the vocabulary."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.llm.pieces import default_model, encode_documents, load_vocabulary

TEXTS = [
    "Hello world", "  two  spaces ", " " * 70, "a" + " " * 40 + "b", "line\nline\n\n\tTab\r\n",
    "mississippi" * 30, "日本語 テスト 😀", "e\u0301 é ﬁ", "", "the the the", "x" * 3000,
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_same_ids_as_the_library(library):
    found = load_vocabulary(default_model()).encode(TEXTS)
    assert [ids.tolist() for ids in found] == [library.encode(text) for text in TEXTS]


@settings(max_examples=150, deadline=None)
@given(st.text("abehirtn T.,\n-é0", max_size=60) | st.text(st.characters(
    exclude_characters="▁\x00", exclude_categories=["Cs"]), max_size=20))
def test_any_text_is_encoded_alike_and_restored(text):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    vocabulary = load_vocabulary(default_model())
    ids = vocabulary.encode([text])[0].tolist()
    assert ids == library.encode(text)
    assert vocabulary.decode(ids) == text


def test_table(spark):
    rows = [(i, text, 0) for i, text in enumerate([*TEXTS, None, TEXTS[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = encode_documents(docs, default_model()).collect()
    assert len(found) == len(rows) and all(row.restored for row in found)
    assert encode_documents(docs.limit(0), default_model()).count() == 0
