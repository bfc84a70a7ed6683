"""Alignment of two tokenizations of the same texts.

Both tokenizers cut a text's bytes into pieces.  Where pieces of both end at
the same byte, the text falls into groups: the smallest runs of tokens of the
one that cover the same bytes as a run of the other.  The last tokens of a
group are linked.  How often two ids are linked in the whole corpus tells which
token of one vocabulary stands for which of the other.

Common ends are found by galloping: the shorter list of ends is looked up in
the longer one, where each search starts at the last find, doubles its step
until it has passed the value, and halves the range that is left.

Linked tokens end alike, so one is the end of the other.  The number of pairs
is therefore bounded by the total length of all tokens of both vocabularies,
whatever the corpus, and a table of their counts may go to every task.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.pieces import MARK

# How byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Values that one search takes at once.
_STEP = 1 << 10
# Texts leave a task so many at a time, and links are counted for so many.
_GROUP_TEXTS = 64
_GROUP_LINKED = 512
_PAIR = 32


def common_values(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices in ``a`` and in ``b`` of the values that both rising lists hold."""
    if len(a) > len(b):
        in_b, in_a = common_values(b, a)
        return in_a, in_b
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.empty(len(a), np.int64)
    low = 0
    for at in range(0, len(a), _STEP):
        wanted = a[at:at + _STEP]
        reach = len(wanted)
        while low + reach < len(b) and b[low + reach - 1] < wanted[-1]:
            reach *= 2
        found[at:at + _STEP] = low + np.searchsorted(b[low:low + reach], wanted)
        low = int(found[at + len(wanted) - 1])
    in_a = np.flatnonzero(b[np.minimum(found, len(b) - 1)] == a)
    return in_a, found[in_a]


class Side:
    """One tokenizer: the bytes of its tokens, and their ids as text."""

    def __init__(self, tokens: list[bytes], last: str) -> None:
        self.tokens = tokens
        self.lengths = np.array([len(token) for token in tokens])
        # Followed by another token of the group, or by what comes after it.
        self.names = np.array([[f"{i},", f"{i}{last}"] for i in range(len(tokens))], object)

    def ends(self, ids: np.ndarray, text: bytes) -> np.ndarray | None:
        """Byte positions after each token, or None if the tokens aren't the text."""
        if b"".join(map(self.tokens.__getitem__, ids.tolist())) != text:
            return None
        return np.cumsum(self.lengths[ids])

    def labels(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        closes = np.zeros(len(ids), np.int8)
        closes[last] = 1
        return self.names[ids, closes]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id of a piece vocabulary stands for; control tokens stand for nothing."""
    ids = range(model.get_piece_size())
    return [
        bytes([int(piece[3:-1], 16)]) if model.is_byte(i)
        else b"" if model.is_control(i) or model.is_unknown(i)
        else piece.replace(MARK, " ").encode()
        for i, piece in zip(ids, model.id_to_piece(list(ids)), strict=True)
    ]


class Aligner:
    """Aligns a byte-level vocabulary (ranks file) with a piece vocabulary."""

    def __init__(self, ranks_path: str, model_path: str) -> None:
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding(
            "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.a, self.b = Side(tokens, "|"), Side(piece_bytes(self.model), ";")

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """n_a, n_b, groups, and the linked ids of both sides, for each text."""
        nothing = np.zeros(0, np.int64)
        for text in texts:
            b_ids = np.array(self.model.encode(text, num_threads=1), np.int64)
            a_ids = self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
            data = b" " + text.encode()
            a_ends = self.a.ends(a_ids, data) if text else None
            b_ends = self.b.ends(b_ids, data) if text else None
            if a_ends is None or b_ends is None:
                yield 0, 0, "", nothing, nothing
                continue
            in_a, in_b = common_values(a_ends, b_ends)
            yield (len(a_ids), len(b_ids), self._groups(a_ids, b_ids, in_a, in_b),
                   a_ids[in_a], b_ids[in_b])

    def _groups(self, a_ids: np.ndarray, b_ids: np.ndarray, in_a: np.ndarray,
                in_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: a group's tokens lie before those of the next one."""
        labels = np.empty(len(a_ids) + len(b_ids), object)
        b_before = np.append(0, in_b[:-1] + 1)
        labels[np.arange(len(a_ids)) + np.repeat(b_before, np.diff(in_a, prepend=-1))] = (
            self.a.labels(a_ids, in_a))
        labels[np.arange(len(b_ids)) + np.repeat(in_a + 1, np.diff(in_b, prepend=-1))] = (
            self.b.labels(b_ids, in_b))
        return "".join(labels.tolist())[:-1]


@lru_cache(maxsize=1)
def load_aligner(ranks_path: str, model_path: str) -> Aligner:
    """The aligner of two files, kept for a worker's next task."""
    return Aligner(ranks_path, model_path)


def align_documents(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Aligned tokens of every row (doc_id, text).

    Gives doc_id, the numbers of tokens ``n_a`` and ``n_b``, the ``groups`` as
    text, and the linked ids ``a_links`` and ``b_links``, one pair per group.
    Texts get a space in front, as the piece vocabulary adds one.  Null and
    empty texts have no tokens, and neither have texts that one of the
    vocabularies can't give back unchanged.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(ranks_path, model_path)
        for batch in _parts(batches, _GROUP_TEXTS):
            ids, texts = batch.columns
            n_a, n_b, groups, a_links, b_links = zip(
                *aligner.align([text or "" for text in texts.to_pylist()]), strict=True)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n_a, "int64"), pa.array(n_b, "int64"), pa.array(groups, "string"),
                 *(pa.array(links, pa.list_(pa.int32())) for links in (a_links, b_links))],
                names=["doc_id", "n_a", "n_b", "groups", "a_links", "b_links"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        aligned, f"doc_id {id_type}, n_a long, n_b long, groups string, "
                 "a_links array<int>, b_links array<int>")


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Batches of at most so many rows, which bounds what a task holds at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """All links of a batch as one number each."""
    a, b = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("a_links", "b_links"))
    return b << _PAIR | a


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: a_id, b_id and count."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in _parts(batches, _GROUP_LINKED):
            pairs, counts = np.unique(_pairs(batch), return_counts=True)
            total.update(dict(zip(pairs.tolist(), counts.tolist(), strict=True)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), "int64"), pa.array(total.values(), "int64")],
            names=["pair", "count"])

    return (
        aligned.select("a_links", "b_links").mapInArrow(counted, "pair long, count long")
        .groupBy("pair").agg(F.sum("count").alias("count"))
        .select(F.col("pair").bitwiseAND((1 << _PAIR) - 1).alias("a_id"),
                F.shiftright("pair", _PAIR).alias("b_id"), "count")
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Add to each document how common its links are in the whole table.

    ``n_best`` counts the links whose pair is the most frequent of its ``b``
    id, ties included, and ``count_sum`` adds up the counts of all links.
    ``aligned`` is read twice, so it should be a written table.
    """
    table = link_counts(aligned).toArrow()
    a_ids, b_ids, counts = (table[name].to_numpy() for name in ("a_id", "b_id", "count"))
    highest = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b_ids, counts)
    pairs = b_ids << _PAIR | a_ids
    order = np.argsort(pairs)
    known = aligned.sparkSession.sparkContext.broadcast(
        (pairs[order], counts[order], (counts == highest[b_ids])[order]))
    kept = [name for name in aligned.columns if name not in ("a_links", "b_links")]
    schema = ", ".join(f"`{name}` {aligned.schema[name].dataType.simpleString()}" for name in kept)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in _parts(batches, _GROUP_LINKED):
            at = np.searchsorted(pairs, _pairs(batch))
            ends = np.append(0, np.cumsum(batch["a_links"].value_lengths().to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(values[at]))[ends]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), *map(pa.array, sums)],
                names=[*kept, "n_best", "count_sum"])

    return aligned.mapInArrow(scored, f"{schema}, n_best long, count_sum long")


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
