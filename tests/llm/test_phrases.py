"""Benchmark passages in a corpus, against a plain search of every text."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from tillcast.llm import phrases
from tillcast.llm.jobs import find_benchmark_passages
from tillcast.llm.phrases import contaminated_documents, find_phrases, index_documents

WORD = re.compile(phrases.WORD_PATTERN)


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lower)


def by_search(docs, items, window=10):
    """(words, hit words, items) of every document, trying every place."""
    windows = {}
    for item_id, text in items:
        own = split(text)
        for i in range(max(len(own) - window + 1, min(len(own), 1))):
            windows.setdefault(tuple(own[i:i + window]), set()).add(item_id)
    lengths = {len(w) for w in windows}
    found = []
    for doc_id, text in docs:
        own, hit, ids = split(text), set(), set()
        for length in lengths:
            for i in range(len(own) - length + 1):
                if here := windows.get(tuple(own[i:i + length])):
                    hit.update(range(i, i + length))
                    ids |= here
        found.append((doc_id, len(own), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(found, key=repr)


def invented(seed, n, words, length):
    """Made-up texts from few words, so that phrases repeat by chance."""
    draw = random.Random(seed)
    seps = [" ", ", ", "\n", "--", "_"]
    return ["".join(draw.choice(words) + draw.choice(seps) for _ in range(draw.randint(0, length)))
            for _ in range(n)]


WORDS = ["a", "B", "b", "é", "É", "日本", "x1", "c", "the"]


@pytest.mark.parametrize("segment_words", [1, 300, 1 << 21])
@pytest.mark.parametrize("window", [1, 3])
def test_documents_equal_a_plain_search(spark, segment_words, window):
    docs = list(enumerate(invented(1, 40, WORDS, 40))) + [(7, None), (7, ""), (None, "a b c the"), (8, "...")]
    items = list(enumerate(invented(2, 25, WORDS, 9))) + [(3, None), (3, "the the"), (None, "x1 c é"), (90, "É")]
    items += items[:4]
    corpus = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, places int")
    benchmark = spark.createDataFrame(items, "item_id long, text string").repartition(3)
    index = index_documents(corpus.repartition(3), segment_words)
    found = sorted((tuple(r) for r in contaminated_documents(index, benchmark, window).collect()), key=repr)
    assert found == by_search(docs, items, window)


@pytest.mark.parametrize("slack", [0, 2])
def test_near_matches_keep_every_word_close_to_its_place(spark, slack):
    docs, texts = invented(3, 30, WORDS, 30), ["the a", "b é b", "x1 日本 c a"]
    index = index_documents(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    wanted = spark.createDataFrame([(t, t.split()) for t in texts], "text_id string, words array<string>")
    matches = find_phrases(index, wanted, slack=slack).join(
        phrases.indexed_documents(index), ["segment", "doc"])
    expected = set()
    for doc_id, text in enumerate(docs):
        own = split(text)
        for phrase in texts:
            for start in range(-slack, len(own) + slack):
                if all(word in own[max(0, start + k - slack):max(0, start + k + slack + 1)]
                       for k, word in enumerate(phrase.split())):
                    expected.add((doc_id, phrase, start))
    assert {(r.doc_id, r.text_id, r.start) for r in matches.collect()} == expected
    assert expected


def test_many_texts_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_TEXTS", 3)
    docs, items = list(enumerate(invented(4, 20, WORDS, 30))), list(enumerate(invented(5, 20, WORDS, 5)))
    index = index_documents(spark.createDataFrame(docs, "doc_id long, text string"), 100)
    found = contaminated_documents(index, spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == by_search(docs, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contaminated_documents(index_documents(docs), items).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in contaminated_documents(index_documents(some), items).collect()] == [
        (1, 2, 0, [])]


def test_whole_table_equals_a_plain_search(spark, small_dir):
    docs, items = (list(zip(*(pq.read_table(f"{small_dir}/{name}.parquet")[c].to_pylist()
                              for c in columns), strict=True))
                   for name, columns in (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text"))))
    found = {r.doc_id: r for r in find_benchmark_passages(spark, small_dir).collect()}
    expected = by_search(docs, items)
    assert len(found) == len(expected) and any(hit for _, _, hit, _ in expected)
    for doc_id, n_words, n_hit, ids in expected:
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n_words, n_hit, len(ids), n_hit > 0)
        assert row.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
