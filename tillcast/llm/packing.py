"""Packing of tokenised examples into training sequences.

A sequence has three limits at once: tokens, segments (examples or parts of
examples) and loss-bearing tokens.  Each task keeps a pool of waiting examples
and fills one sequence at a time by the dot-product heuristic for vector bin
packing (Panigrahy et al. 2011): of the examples that fit, the one whose
sizes point most in the direction of the room still left is placed next.  So
many short examples go where segments are plentiful, and examples with few
loss-bearing tokens go where the loss limit is nearly reached.

Instruction examples stay whole.  Documents may be cut: the gap that no
waiting document fits is filled with the start of the largest one, and the
last few sequences of a task have a power of two tokens, so nothing is padded.

Tasks pack on their own and need no shuffle.  Sequence ids are unique over
the whole result, and the same input partitions give the same packing again
when a task is repeated.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

SEQUENCE_TOKENS = 4096
SEQUENCE_SEGMENTS = 512
SEQUENCE_LOSS_TOKENS = 4096
POOL = 512
SEPARATOR_ID = 2

# Ids of a task's sequences start at its partition number times this.
_IDS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = SEQUENCE_TOKENS
    segments: int = SEQUENCE_SEGMENTS
    loss_tokens: int = SEQUENCE_LOSS_TOKENS


@dataclass
class Example:
    """A waiting example, or what is left of it after a cut."""

    key: object
    tokens: int
    loss_tokens: int
    start: int = 0


class Packer:
    """Packs a stream of examples with a bounded pool.

    ``add`` and ``finish`` yield sequences as lists of ``Example``.  With
    ``cut``, every token is taken to bear loss.
    """

    def __init__(self, limits: Limits, cut: bool = False, pool: int = POOL) -> None:
        self.limits, self.cut = limits, cut
        self.sizes = np.full((pool, 3), np.inf)
        self.waiting: dict[int, Example] = {}
        self.free = list(range(pool))[::-1]
        bounds = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.scale = 1 / np.maximum(bounds, 1) ** 2
        self.longest = min(limits.tokens, limits.loss_tokens) if cut else limits.tokens

    def add(self, example: Example) -> Iterator[list[Example]]:
        while self.cut and example.tokens > self.longest:
            yield [self._split(example, self.longest)]
        while not self.free:
            yield self._fill(self.longest)
        self._wait(example)

    def finish(self) -> Iterator[list[Example]]:
        while self.waiting:
            left = sum(example.tokens for example in self.waiting.values())
            room = self.longest
            if self.cut and left < room:
                room = 1 << (left.bit_length() - 1)
            yield self._fill(room)

    def _wait(self, example: Example) -> None:
        slot = self.free.pop()
        self.waiting[slot] = example
        self.sizes[slot] = example.tokens, 1, example.loss_tokens

    def _take(self, slot: int) -> Example:
        self.sizes[slot] = np.inf
        self.free.append(slot)
        return self.waiting.pop(slot)

    @staticmethod
    def _split(example: Example, tokens: int) -> Example:
        """Take the first ``tokens`` tokens off an example."""
        head = Example(example.key, tokens, tokens, example.start)
        example.start += tokens
        example.tokens -= tokens
        example.loss_tokens = example.tokens
        return head

    def _fill(self, tokens: int) -> list[Example]:
        room = np.array([tokens, self.limits.segments, self.limits.loss_tokens], float)
        sequence: list[Example] = []
        while self.waiting and room[0] > 0 and room[1] > 0:
            fits = (self.sizes <= room).all(axis=1)
            if fits.any():
                match = np.where(self.sizes < np.inf, self.sizes, 0) @ (room * self.scale)
                placed = self._take(int(np.argmax(np.where(fits, match, -1))))
            elif self.cut:
                largest = int(np.argmax(np.where(self.sizes[:, 0] < np.inf, self.sizes[:, 0], -1)))
                rest = self.waiting[largest]
                placed = self._split(rest, int(room[0]))
                self.sizes[largest] = rest.tokens, 1, rest.loss_tokens
            else:
                break
            sequence.append(placed)
            room -= placed.tokens, 1, placed.loss_tokens
        if self.cut and room[0] > 0:
            self._shorten(sequence)
        return sequence

    def _shorten(self, sequence: list[Example]) -> None:
        """Put tokens back until their number is a power of two: no padding."""
        total = sum(example.tokens for example in sequence)
        excess = total - (1 << (total.bit_length() - 1))
        while excess:
            last = sequence.pop()
            if last.tokens > excess:
                sequence.append(self._split(last, last.tokens - excess))
            excess -= min(excess, last.tokens)
            self._wait(last)


# Byte-level vocabularies write a byte as its Latin-1 character where that is
# printable, and all other bytes, in order, as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))


class WordTokenizer(dict):
    """Token ids of whole texts; the dictionary caches the ids of words.

    The vocabulary drops white space, so a text's ids are the ids of its words
    one after another.  Words of Latin letters and then ASCII signs go straight
    to the merge model; all others, and texts with control characters that only
    some libraries call white space, take the tokenizer's full path.  Ids are
    kept as little-endian unsigned 32-bit numbers.
    """

    CACHE_WORDS = 600_000
    _PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]*)([!-/:-@\[-`{-~]*)")
    _CONTROLS = "\x1c\x1d\x1e\x1f"

    def __init__(self, path: str) -> None:
        super().__init__()
        self.full = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # Without the model's own cache, which is slower than a miss here.
        self.merge = BPE(model["vocab"], merges, cache_capacity=0,
                         end_of_word_suffix=model["end_of_word_suffix"]).tokenize
        self.packed = [i.to_bytes(4, "little") for i in range(self.full.get_vocab_size())]

    def ids(self, text: str) -> bytes:
        """The ids of a text."""
        if any(control in text for control in self._CONTROLS):
            return self._full_ids(text)
        if len(self) > self.CACHE_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: str) -> bytes:
        plain = self._PLAIN.fullmatch(word)
        if plain:
            letters, signs = plain.groups()
            found = self._merged(letters.lower()) + self._merged(signs)
        else:
            found = self._full_ids(word)
        self[word] = found
        return found

    def _full_ids(self, text: str) -> bytes:
        ids = self.full.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _merged(self, run: str) -> bytes:
        if not run.isascii():
            run = run.encode().decode("latin-1").translate(_BYTES)
        return b"".join([self.packed[token.id] for token in self.merge(run)]) if run else b""


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its words for a worker's next task."""
    return WordTokenizer(path)


def _first_sequence_id() -> int:
    return TaskContext.get().partitionId() * _IDS_PER_TASK


PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")
_PIECE_COLUMNS = [part.split()[0] for part in PIECES.split(", ")]

# Pieces leave a task in groups of about so many tokens.
_GROUP_TOKENS = 1 << 20


def pack_documents(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits()) -> DataFrame:
    """Tokenise and pack documents (doc_id, text), cutting them where useful.

    Every document ends with a separator token; a null text is an empty one.
    Gives one row per piece: its document's tokens before it, its length, its
    ids as little-endian unsigned 32-bit numbers, and its place in its sequence.
    The ids of a sequence are those of its pieces in the order of ``offset``.
    A document without a doc_id is packed too, and its pieces have none either.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        packer = Packer(limits, cut=True)
        separator = np.array([SEPARATOR_ID], "<u4").tobytes()
        number = _first_sequence_id()

        def rows(sequences: Iterator[list[Example]]) -> Iterator[tuple]:
            nonlocal number
            for sequence in sequences:
                offset, total = 0, sum(piece.tokens for piece in sequence)
                for piece in sequence:
                    doc_id, ids = piece.key
                    own = ids[4 * piece.start:4 * (piece.start + piece.tokens)]
                    yield (doc_id, piece.start, piece.tokens, own, len(ids) // 4,
                           number, offset, total)
                    offset += piece.tokens
                number += 1

        def found() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    ids = tokenizer.ids(text or "") + separator
                    size = len(ids) // 4
                    yield from rows(packer.add(Example((doc_id, ids), size, size)))
            yield from rows(packer.finish())

        group, tokens = [], 0
        for row in found():
            group.append(row)
            tokens += row[2]
            if tokens >= _GROUP_TOKENS:
                yield pd.DataFrame(group, columns=_PIECE_COLUMNS)
                group, tokens = [], 0
        yield pd.DataFrame(group, columns=_PIECE_COLUMNS)

    # As text, document ids stay exact beside nulls.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        pack, PIECES.replace("doc_id long", "doc_id string")
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


PLACES = "example_id long, sequence_id long, position long"


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack whole examples (example_id, tokens, loss_tokens) into sequences.

    Gives each example's sequence and its position there.  An example beyond
    a limit on its own fits no sequence: it keeps its row, with nulls.  Null
    sizes count as 0, and an example without an id is packed like any other.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(limits)
        number = _first_sequence_id()

        def rows(sequences: Iterator[list[Example]]) -> Iterator[tuple]:
            nonlocal number
            for sequence in sequences:
                yield from ((piece.key, number, i) for i, piece in enumerate(sequence))
                number += 1

        def frame(found: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(found, columns=["example_id", "sequence_id", "position"],
                                dtype=object).astype({"sequence_id": "Int64", "position": "Int64"})

        for batch in batches:
            found = []
            for key, tokens, loss in batch.itertuples(index=False):
                if tokens > limits.tokens or loss > limits.loss_tokens or limits.segments < 1:
                    found.append((key, None, None))
                else:
                    found += rows(packer.add(Example(key, tokens, loss)))
            yield frame(found)
        yield frame(list(rows(packer.finish())))

    # As text, example ids stay exact beside nulls.
    sizes = examples.select(F.col("example_id").cast("string"), *(
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tokens", "loss_tokens")
    ))
    return sizes.mapInPandas(pack, PLACES.replace("example_id long", "example_id string")).withColumn(
        "example_id", F.col("example_id").cast("long"))


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
