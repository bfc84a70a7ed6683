"""Quality rules that measure how much of a text is repetition.

Words are the runs of characters other than ASCII white space.  Every n-gram
of words gets a 64-bit rolling hash, computed for the whole text at once in
numpy; a character counts as repeated when a word that holds it lies in an
n-gram that occurs earlier in the text.  The share of repeated characters is
taken for several n-gram lengths and for repeated lines, and a text is
rejected when one share exceeds its limit (the limits are those published
with the Gopher corpus, Rae et al. 2021).

A null or empty text has no words: all its counts are 0 and it is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")

# Fewest words of a text, and the share of words (in percent) that may lie in
# 8-word windows occurring twice or more.
MIN_WORDS = 20
WINDOW = 8
MAX_WINDOW_PERCENT = 30

# Largest share of a text's word characters that may lie in repeated n-grams,
# by the length of the n-gram.
MAX_REPEATED_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# The same for characters of lines that repeat an earlier line.
MAX_LINE_SHARE = 0.20

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, dup_line_share double, "
    + ", ".join(f"dup_{n}gram_share double" for n in MAX_REPEATED_SHARE)
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(words: np.ndarray, shorter: np.ndarray | None, n: int) -> np.ndarray:
    """Rolling polynomial hash (mod 2^64) of each run of ``n`` word hashes.

    ``shorter`` holds the hashes of the runs of n - 1 words, if known.
    """
    if shorter is None:
        shorter = words if n <= 2 else ngram_hashes(words, None, n - 1)
    if n == 1:
        return words
    return shorter[:-1] * _MULTIPLIER + words[n - 1:] if len(shorter) else shorter


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of n-grams that occur earlier, and of the first of each such group."""
    values, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    again = np.flatnonzero(later)
    return again, first[np.unique(which[again])]


def covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Marks those of ``total`` words that lie in an n-gram with a given start."""
    edges = np.bincount(starts, minlength=total + 1) - np.bincount(starts + n, minlength=total + 1)
    return np.cumsum(edges[:total]) > 0


def measure(text: str | None) -> tuple:
    """All measures of one text, in the order of ``MEASURES``."""
    text = text or ""
    tokens = WORD.findall(text)
    total = len(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, total)
    words = np.fromiter(map(hash, tokens), np.int64, total).view(np.uint64)
    word_chars = int(lengths.sum())

    seen: set[str] = set()
    repeated_lines = line_chars = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
            line_chars += sum(map(len, WORD.findall(line)))
        elif WORD.search(line):
            seen.add(line)
    line_share = line_chars / max(1, word_chars)

    in_windows, shares = 0, dict.fromkeys(MAX_REPEATED_SHARE, 0.0)
    hashes = None
    for n in range(min(MAX_REPEATED_SHARE), max(MAX_REPEATED_SHARE) + 1):
        hashes = ngram_hashes(words, hashes, n)
        ordered = np.sort(hashes)
        if not (ordered[1:] == ordered[:-1]).any():
            break  # longer n-grams don't repeat either
        again, first = repeats(hashes)
        if n == WINDOW:
            in_windows = int(covered(np.concatenate([again, first]), n, total).sum())
        shares[n] = int(lengths[covered(again, n, total)].sum()) / word_chars

    base_failed = total < MIN_WORDS or 100 * in_windows > MAX_WINDOW_PERCENT * total
    within = line_share <= MAX_LINE_SHARE and all(
        share <= MAX_REPEATED_SHARE[n] for n, share in shares.items()
    )
    return (total, word_chars, len(SYMBOL.findall(text)), repeated_lines, in_windows,
            base_failed, not base_failed and within, line_share, *shares.values())


_COLUMNS = [part.split()[0] for part in MEASURES.split(", ")]


def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure(text) for text in texts], columns=_COLUMNS)


def repetition(text: Column) -> Column:
    """The measures of a text column as one struct; ``kept`` is the verdict."""
    return F.pandas_udf(_measures, MEASURES)(text)


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its measures and verdict."""
    measured = docs.select("doc_id", repetition(F.col("text")).alias("measures"))
    return measured.select("doc_id", "measures.*")


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns."""
    return docs.where(repetition(docs["text"])["kept"])
