"""Fill-in-the-middle training texts.

A text is cut at two places into prefix, middle and suffix, which are put in
another order behind markers, so that a model learns to fill a gap.  Cuts
fall after whole words or after any character.

Texts are handled as UTF-8 bytes.  A sparse index of the characters that take
several bytes converts between character and byte positions: between two of
them positions differ by a constant, so a text in plain ASCII needs no index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

# Texts leave a task so many at a time.
_GROUP_ROWS = 256
# ASCII white space becomes a 1, everything else a 0.
_SPACES = bytes(byte in b" \t\n\v\f\r" for byte in range(256))


@dataclass(frozen=True)
class Infill:
    """How texts are rearranged: shares in per cent, the seed, and the unit of the cuts."""

    rate: int = 50
    spm_rate: int = 80
    seed: int = 42
    words: bool = True


class MultibyteIndex:
    """Where the multibyte characters of a UTF-8 text lie, and their excess bytes."""

    def __init__(self, text: bytes) -> None:
        raw = np.frombuffer(b"" if text.isascii() else text, np.uint8)
        self.bytes = np.flatnonzero(raw >= 0xC0)
        lead = raw[self.bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(excess)))
        self.chars = self.bytes - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """Byte positions of character positions."""
        return chars + self.excess[np.searchsorted(self.chars, chars)]

    def to_chars(self, positions: np.ndarray) -> np.ndarray:
        """Character positions of byte positions between characters."""
        return positions - self.excess[np.searchsorted(self.bytes, positions)]


def word_ends(text: bytes) -> np.ndarray:
    """Byte positions after each word, which takes the white space before it.

    White space at the end of a text is a word of its own.
    """
    spaces = np.frombuffer(text.translate(_SPACES), np.bool_)
    ends = np.flatnonzero(spaces[1:] & ~spaces[:-1]) + 1
    return np.append(ends, len(text)) if text else ends


def rearrange(doc_id: int | None, text: bytes, how: Infill) -> tuple:
    """Units, form, characters of prefix and of middle, and the new text."""
    index = MultibyteIndex(text)
    if how.words:
        ends = word_ends(text)
        units = len(ends)
    else:
        units = len(text) - int(index.excess[-1])
    digest = hashlib.sha256(f"{how.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, chosen, order = (int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
    marked = any(marker.encode() in text for marker in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or chosen % 100 >= how.rate:
        return units, PLAIN, None, None, text
    cuts = np.array(sorted((first % (units + 1), second % (units + 1))))
    if how.words:
        cuts = np.append(0, ends)[cuts]
        start, end = cuts.tolist()
        chars = index.to_chars(cuts)
    else:
        start, end = index.to_bytes(cuts).tolist()
        chars = cuts
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    form = SPM if order % 100 < how.spm_rate else PSM
    parts = [(PREFIX, prefix), (SUFFIX, suffix)]
    if form == SPM:
        parts.reverse()
    output = b"".join(marker.encode() + part for marker, part in [*parts, (MIDDLE, middle)])
    return units, form, int(chars[0]), int(chars[1] - chars[0]), output


def rearrange_documents(docs: DataFrame, how: Infill = Infill()) -> DataFrame:
    """Fill-in-the-middle form of every row (doc_id, text).

    Gives doc_id, the number of units ``n``, ``form``, ``prefix_chars``,
    ``middle_chars`` (null for plain texts) and ``output``.  The choices of a
    row depend on its doc_id and the seed alone: repeated ids are cut alike, as
    are all rows without an id.  A null text is an empty one; empty texts and
    texts that hold a marker stay plain.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, "
              "prefix_chars long, middle_chars long, output string")

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _GROUP_ROWS):
                ids, texts = batch.slice(at, _GROUP_ROWS).columns
                rows = [rearrange(doc_id, text or b"", how)
                        for doc_id, text in zip(ids.to_pylist(), texts.to_pylist(), strict=True)]
                units, forms, prefixes, middles, outputs = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(units, "int64"), pa.array(forms, "string"),
                     pa.array(prefixes, "int64"), pa.array(middles, "int64"),
                     pa.array(outputs, "binary").cast("string")],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        rearranged, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
    return (
        F.when(form == PSM, F.concat(first, middle, second))
        .when(form == SPM, F.concat(second, middle, first))
        .otherwise(output)
    )
