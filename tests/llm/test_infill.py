"""Fill-in-the-middle: exact cuts, exact round trip."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillcast.llm.infill import (
    Infill,
    MultibyteIndex,
    rearrange,
    rearrange_documents,
    restored,
    word_ends,
)
from tillcast.llm.jobs import infill_texts

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "one", "  one  two\n", "é日本 𝒳y z \x1cq", "a <P> b", "x<\n<S <M", "ab " * 5000]


@given(st.text(), st.lists(st.integers(0, 50)))
def test_positions_convert_both_ways(text, places):
    data = text.encode("utf-8", "replace")
    text = data.decode()
    chars = np.array([min(place, len(text)) for place in places], np.int64)
    positions = np.array([len(text[:place].encode()) for place in chars], np.int64)
    index = MultibyteIndex(data)
    assert index.to_bytes(chars).tolist() == positions.tolist()
    assert index.to_chars(positions).tolist() == chars.tolist()
    assert len(index.bytes) == sum(ord(c) > 127 for c in text)


@given(st.text(st.sampled_from(" \t\r\x1c aé𝒳")))
def test_words_take_the_space_before_them(text):
    ends = [len(text[:m.end()].encode()) for m in WORD.finditer(text)]
    assert word_ends(text.encode()).tolist() == ends


def by_hand(doc_id, text):
    """The rearranged text with plain string operations."""
    units = WORD.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_documents_equal_plain_string_operations(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS * 12)] + [(3, "one two", "again")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    found = sorted(tuple(row) for row in rearrange_documents(docs).collect())
    expected = sorted((i, *by_hand(i, text or "")) for i, text, _ in rows)
    assert found == expected
    assert {row[2] for row in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("words", [True, False])
def test_texts_are_restored_from_what_was_written(spark, words):
    docs = spark.createDataFrame(
        [(i, text) for i, text in enumerate(TEXTS * 12)], "doc_id long, text string")
    made = rearrange_documents(docs, Infill(rate=100, spm_rate=50, seed=7, words=words))
    back = made.select("doc_id", restored(made.output, made.form).alias("text"))
    assert dict(map(tuple, back.collect())) == {i: t or "" for i, t in enumerate(TEXTS * 12)}


def test_rows_without_an_id_are_cut_alike():
    how = Infill(rate=100)
    assert rearrange(None, b"a b c d", how) == rearrange(None, b"a b c d", how)


def test_digests_of_the_whole_table(spark, small_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = infill_texts(spark, small_dir).collect()
    assert len(found) == len(docs)
    for row in found:
        *head, output = by_hand(row.doc_id, docs[row.doc_id])
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == head
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()


def test_an_empty_table_stays_empty(spark):
    assert rearrange_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
