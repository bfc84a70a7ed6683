"""Encoding and decoding with a SentencePiece vocabulary of merged pieces.

A text is a sequence of marked words: a word with the spaces before it.  No
piece crosses from one to the next, so each distinct word is encoded once.  The
new words of a batch are sorted, which walks the trie of their characters depth
first: a word starts from the forward table of the one before it, as far as
they share a prefix.

The forward table holds, for each prefix, the last piece of its encoding.  A
piece that ends at a position survives there if it and the last piece before it
stay apart when they are merged on their own; exactly one does (merging order
is total, so a sequence is the merged one if and only if each neighbouring pair
is).  This is the Viterbi recursion with the merge rule deciding between paths:
in this kind of vocabulary a piece's score is the rank of its merge, and a best
sum of ranks would be another segmentation than the vocabulary's own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CACHE_WORDS = 300_000
CACHE_PAIRS = 300_000
# Texts whose words are looked up together.
GROUP_TEXTS = 256

MARK = "▁"
_WORD = re.compile(r"\n| *[^ \n]+| +")


class Vocabulary:
    """Pieces of a model file, the merge order that their scores give, and the
    encoded words so far."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.raw = [b""] * size  # what each id stands for
        self.packed: dict[str, bytes] = {}  # ids of pieces and single characters, 32 bits each
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.raw[i] = bytes([int(piece[3:-1], 16)])
                self.byte_ids[self.raw[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                piece = piece.replace(MARK, " ")
                self.raw[i] = piece.encode()
                self.scores[piece] = model.get_score(i)
                self.packed[piece] = i.to_bytes(4, "little")
        self.longest = max(map(len, self.scores))
        # Some pieces are never the result of merging; they end no path.
        self.reachable = {piece for piece in self.scores if len(self.merged(piece)) == 1}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored and then the leftmost first."""
        parts = list(text)
        after = list(range(1, len(parts) + 1))  # the next part, if any
        before = list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def propose(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if both in self.scores:
                    heappush(waiting, (-self.scores[both], i, both))

        for i in range(len(parts)):
            propose(i)
        while waiting:
            _, i, both = heappop(waiting)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j], after[i] = both, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            propose(before[i])
            propose(i)
        return [part for part in parts if part]

    def apart(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbouring pieces stay as they are when merged."""
        if len(self.pairs) >= CACHE_PAIRS:
            self.pairs.clear()
        found = self.pairs[pair] = self.merged(pair[0] + pair[1]) == [*pair]
        return found

    def ids(self, piece: str) -> bytes:
        """Ids of a piece; a character outside the vocabulary becomes bytes."""
        found = self.packed.get(piece)
        if found is None:
            found = self.packed[piece] = b"".join(
                self.byte_ids[byte].to_bytes(4, "little") for byte in piece.encode("utf-8", "replace")
            )
        return found

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of sorted words, reusing the forward table of shared prefixes."""
        table = [""]  # last piece of the encoding of each prefix
        before = ""
        reachable, pairs, apart = self.reachable, self.pairs, self.apart
        for word in words:
            if word.startswith("  "):  # pieces of spaces have equal scores: merge plainly
                yield b"".join(map(self.ids, self.merged(word)))
                continue
            shared, least = 0, min(len(before), len(word))
            while shared < least and word[shared] == before[shared]:
                shared += 1
            del table[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    piece = word[start:end]
                    if piece not in reachable and start < end - 1:
                        continue
                    if start:
                        pair = (table[start], piece)
                        if not (pairs[pair] if pair in pairs else apart(pair)):
                            continue
                    table.append(piece)
                    break
            before = word
            pieces, end = [], len(word)
            while end:
                piece = table[end]
                pieces.append(piece)
                end -= len(piece)
            yield b"".join(map(self.ids, reversed(pieces)))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        split = [_WORD.findall(" " + text.replace(MARK, " ")) if text else [] for text in texts]
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        new = sorted({word for words in split for word in words}.difference(self.words))
        self.words.update(zip(new, self.encode_words(new), strict=True))
        known = self.words.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), "<i4") for words in split]

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; control tokens have none."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, kept with its words for a worker's next task."""
    return Vocabulary(path)


def encode(text: Column, model_path: str) -> Column:
    """Token ids of a text column, as the model's own library gives them."""

    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = load_vocabulary(model_path)
        for texts in batches:
            ids = []
            for i in range(0, len(texts), GROUP_TEXTS):
                ids += vocabulary.encode(texts.iloc[i:i + GROUP_TEXTS].tolist())
            yield pd.Series(ids, dtype=object)

    return F.pandas_udf(encoded, "array<int>")(text)


def decode(ids: Column, model_path: str) -> Column:
    """Text of a column of token ids; null ids give a null text."""

    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = load_vocabulary(model_path)
        for rows in batches:
            yield pd.Series(
                [None if row is None else vocabulary.decode(row.tolist()) for row in rows],
                dtype=object,
            )

    return F.pandas_udf(decoded, "string")(ids)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids of every row (doc_id, text), decoded again to check them.

    ``restored`` says whether the decoded text equals the original; a null
    text counts as an empty one, and a null doc_id stays null.  Ids leave a task
    a few texts at a time.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(model_path)
        for batch in batches:
            for i in range(0, len(batch), GROUP_TEXTS):
                group = batch.iloc[i:i + GROUP_TEXTS]
                ids = vocabulary.encode(group["text"].tolist())
                yield pd.DataFrame({
                    "doc_id": group["doc_id"].to_numpy(),
                    "n_tokens": [len(own) for own in ids],
                    "ids": ids,
                    "restored": [vocabulary.decode(own.tolist()) == (text or "")
                                 for own, text in zip(ids, group["text"], strict=True)],
                })

    # As text, document ids stay exact beside nulls.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        encoded, "doc_id string, n_tokens long, ids array<int>, restored boolean"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
