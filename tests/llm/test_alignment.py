"""Aligned tokens, against the tokenizers' own libraries and plain set operations."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillcast.llm import alignment
from tillcast.llm.alignment import align_documents, common_values, default_ranks, score_links
from tillcast.llm.jobs import align_tokenizers
from tillcast.llm.pieces import default_model

TEXTS = [None, "", " ", "One word.", "  two  spaces \n\n and\ttabs ", "naïve café — 日本語 𝒳", "▁ mark",
         "<|endoftext|> <s> </s>", "a\x00b\x1c", "onetwothree " * 700, "x" * 5000, "it's 12345 2024-09-31"]


@given(st.sets(st.integers(0, 9000)), st.sets(st.integers(0, 9000)), st.sets(st.integers(0, 9000)))
def test_common_values_of_lists_of_any_length(a, b, both):
    a, b = (np.array(sorted(side | both), np.int64) for side in (a, b))
    in_a, in_b = common_values(a, b)
    assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_long_lists_are_searched_in_steps():
    a, b = np.arange(0, 600_000, 7), np.arange(0, 600_000, 3)
    in_a, in_b = common_values(a, b)
    assert a[in_a].tolist() == b[in_b].tolist() == list(range(0, 600_000, 21))
    in_b, in_a = common_values(b, a[:3])
    assert (in_b.tolist(), in_a.tolist()) == ([0], [0])


def byte_values():
    """Bytes behind the characters that byte-level vocabularies are written in."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=default_model()), byte_values()


def by_hand(text, libraries):
    """(ids of a, ids of b, groups) of a text; no groups without a common text."""
    a, b, values = libraries
    if not text:
        return [], [], []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(values[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b_ids, map(b.id_to_piece, b_ids), strict=True)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return [], [], []
    a_ends, b_ends = (np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes))
    groups, start = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append(tuple([i for i, e in zip(ids, ends, strict=True) if start < e <= end]
                            for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))))
        start = end
    return a_ids, b_ids, groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def scores(texts, libraries):
    """The expected row of every text."""
    found = [by_hand(text, libraries) for text in texts]
    counts = Counter((a[-1], b[-1]) for _, _, groups in found for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = []
    for a_ids, b_ids, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        rows.append((len(a_ids), len(b_ids), written(groups), sum(counts[l] == highest[l[1]] for l in links),
                     sum(counts[l] for l in links)))
    return rows


def test_documents_equal_plain_set_operations(spark, libraries, scratch_dir):
    rows = [(i, text, 0) for i, text in enumerate(TEXTS)] + [(None, "One word.", 0), (3, "One word.", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    align_documents(docs, default_ranks(), default_model()).write.parquet(f"{scratch_dir}/aligned")
    found = score_links(spark.read.parquet(f"{scratch_dir}/aligned")).collect()
    expected = scores([text for _, text, _ in rows], libraries)
    assert sorted(map(repr, map(tuple, found))) == sorted(
        repr((row[0], *own)) for row, own in zip(rows, expected, strict=True))


def test_whole_table_equals_plain_set_operations(spark, small_dir, libraries):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = dict(zip([r.doc_id for r in docs], scores([r.text for r in docs], libraries), strict=True))
    found = align_tokenizers(spark, small_dir).collect()
    assert len(found) == len(docs)
    for row in found:
        n_a, n_b, groups, n_best, count_sum = expected[row.doc_id]
        n_groups = len(groups.split(";")) if groups else 0
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(row) == (row.doc_id, n_a, n_b, n_groups, n_groups, n_best, count_sum, digest)


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    align_documents(docs, default_ranks(), default_model()).write.parquet(f"{scratch_dir}/no_tokens")
    assert score_links(spark.read.parquet(f"{scratch_dir}/no_tokens")).count() == 0


def test_every_pair_is_a_token_and_its_end(libraries):
    aligner = alignment.load_aligner(default_ranks(), default_model())
    for text in filter(None, TEXTS):
        for *_, a_links, b_links in aligner.align([text]):
            for a, b in zip(a_links, b_links, strict=True):
                pair = aligner.a.tokens[a], aligner.b.tokens[b]
                assert max(pair, key=len).endswith(min(pair, key=len))
