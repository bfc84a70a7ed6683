"""Packing: every token once, no sequence beyond its limits."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillcast.llm.jobs import pack_sequences
from tillcast.llm.packing import (
    Example,
    Limits,
    Packer,
    WordTokenizer,
    default_tokenizer,
    pack_documents,
    pack_examples,
)

TEXTS = [
    None, "", "One word.", "it's I'M don't!? a_b", "É è ñ ß İstanbul ΑΣ ǆ", "日本語 12 ½ ² x2",
    "a\x1cb\x85c\u3000d", "<|endoftext|> <|startoftext|>x", "word " * 9000, "e\u0301 \u0301a",
]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(default_tokenizer())


def test_cached_words_give_the_tokenizers_ids(reference):
    tokenizer = WordTokenizer(default_tokenizer())
    for text in filter(None, TEXTS + TEXTS):
        ids = np.frombuffer(tokenizer.ids(text), "<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids


def test_documents_are_packed_whole_and_without_padding(spark, reference):
    rows = [(i, text) for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = pack_documents(docs, default_tokenizer()).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        found[piece.doc_id].append(piece)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        end = 0
        for piece in sorted(found[doc_id], key=lambda piece: piece.start):
            own = np.array(ids[piece.start:piece.start + piece.length], "<u4").tobytes()
            assert (piece.start, piece.doc_tokens) == (end, len(ids))
            assert piece.ids == own
            end += piece.length
        assert end == len(ids)


def test_job_gives_checksums_of_the_ids(spark, scratch_dir, reference):
    docs = spark.createDataFrame([(1, "One word."), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/packing/documents.parquet")
    found = pack_sequences(spark, f"{scratch_dir}/packing")
    assert found.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                             "offset", "sequence_length"]
    ids = [*reference.encode("One word.", add_special_tokens=False).ids, 2]
    pieces = sorted((row.start, row.length, row.ids_crc32) for row in found.where("doc_id = 1").collect())
    assert sum(length for _, length, _ in pieces) == len(ids)
    for start, length, checksum in pieces:
        assert checksum == zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())


@pytest.mark.parametrize("segments", [1, 3, 512])
def test_cut_packing_keeps_all_tokens(segments):
    rng = random.Random(segments)
    sizes = [rng.choice([1, 5, 90, 3000]) for _ in range(2000)]
    packer = Packer(Limits(1024, segments, 1024), cut=True, pool=64)
    sequences = [sequence for i, size in enumerate(sizes) for sequence in
                 packer.add(Example(i, size, size))] + list(packer.finish())
    assert sum(piece.tokens for sequence in sequences for piece in sequence) == sum(sizes)
    for sequence in sequences:
        total = sum(piece.tokens for piece in sequence)
        assert len(sequence) <= segments and total <= 1024 and total & (total - 1) == 0


def test_whole_examples_under_three_limits(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(1, 100), rng.randint(0, 40)) for i in range(3000)]
    rows += [(9000, 101, 1), (9001, 5, 61), (9002, None, None)]
    limits = Limits(tokens=100, segments=6, loss_tokens=60)
    examples = spark.createDataFrame(rows, "example_id long, tokens long, loss_tokens long")
    places = pack_examples(examples.repartition(2), limits).collect()
    assert sorted(place.example_id for place in places) == sorted(row[0] for row in rows)
    sizes = {i: (tokens or 0, min(loss or 0, loss or 0)) for i, tokens, loss in rows}
    used = defaultdict(lambda: [0, 0, 0])
    for place in places:
        if place.sequence_id is None:
            assert place.example_id in (9000, 9001)
            continue
        tokens, loss = sizes[place.example_id]
        room = used[place.sequence_id]
        room[0], room[1], room[2] = room[0] + tokens, room[1] + 1, room[2] + loss
    assert all(a <= 100 and b <= 6 and c <= 60 for a, b, c in used.values())
    assert sum(room[0] for room in used.values()) > 0.95 * 100 * (len(used) - 2)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, default_tokenizer()).count() == 0
    assert os.path.exists(default_tokenizer())
