"""Language identification by compression.

Each language is known by a raw-content zstandard dictionary: ordinary text
of that language.  A text is compressed with every dictionary, and the
language whose dictionary leaves the fewest bytes wins.  Texts are compressed
in short blocks, each on its own, because a long text would soon serve as its
own dictionary and hide the difference; all blocks of a text count.

Case, digits, punctuation and runs of white space say little about the
language and are removed before compression.  When the two smallest sizes are
almost equal the text is undecided: ``accepted`` is false, though the best
guess is still given.  A null text, or one without a letter, has the language
``und``, score 0, and is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

# A language's dictionary: up to PIECES pieces of PIECE_CHARS characters, each
# from another labelled text.
PIECES = 64
PIECE_CHARS = 2000
BLOCK_BYTES = 1000
LEVEL = 5

# Smallest share by which the runner-up must be larger than the winner.
MIN_MARGIN = 0.01

RESULT = "lang_pred string, score double, accepted boolean"

_NOT_LETTERS = bytes(c for c in range(33, 128) if not chr(c).isalpha())


def plain_bytes(text: str) -> bytes:
    """Lower-case UTF-8 bytes with single spaces, without ASCII signs and digits."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(None, _NOT_LETTERS).split())


def learn_languages(labelled: DataFrame, key: str = "doc_id") -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from rows (key, text, lang).

    Rows are spread over ``PIECES`` slots per language by a hash of their key
    and the smallest hash of each slot is used, so the sample is the same on
    every run and no language is gathered in one task.  At most PIECES texts
    per language reach the driver, each cut to PIECE_CHARS characters.  Rows
    with a null text or language teach nothing.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order = F.xxhash64(F.col(key))
    chosen = (
        usable.select("lang", order.alias("order"))
        .groupBy("lang", F.pmod("order", F.lit(PIECES)).alias("slot"))
        .agg(F.min("order").alias("order"))
    )
    pieces = (
        usable.select("lang", "text", order.alias("order"))
        .join(F.broadcast(chosen.select("lang", "order")), ["lang", "order"])
        .select("lang", "order", F.substring("text", 1, PIECE_CHARS).alias("piece"))
        .distinct()
    )
    texts: dict[str, list[tuple[int, str]]] = {}
    for row in pieces.collect():
        texts.setdefault(row["lang"], []).append((row["order"], row["piece"]))
    return {
        lang: b" ".join(plain_bytes(piece) for _, piece in sorted(found))
        for lang, found in sorted(texts.items())
    }


class Identifier:
    """Compares texts with the dictionaries of all languages."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.compressors = {}
        for lang, content in dictionaries.items():
            # zstandard needs a few bytes to accept a dictionary.
            known = zstandard.ZstdCompressionDict(
                content.ljust(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            known.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False
            )

    def sizes(self, text: str) -> dict[str, int]:
        """Compressed bytes of the whole text under each dictionary."""
        content = plain_bytes(text)
        blocks = [content[i:i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]
        return {
            lang: sum(len(compressor.compress(block)) for block in blocks)
            for lang, compressor in self.compressors.items()
        }

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score (share the runner-up is larger by) and acceptance."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        ranked = sorted((size, lang) for lang, size in self.sizes(text).items())
        if len(ranked) == 1:
            return ranked[0][1], 1.0, True
        best, second = ranked[0][0], ranked[1][0]
        score = (second - best) / max(1, second)
        return ranked[0][1], score, score >= MIN_MARGIN


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Language, score and acceptance of a text column as one struct."""

    @F.pandas_udf(RESULT)
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame(
                [identifier.identify(text) for text in texts],
                columns=["lang_pred", "score", "accepted"],
            )

    return identified(text)


def held_out(key: Column) -> Column:
    """True for the quarter of the documents that never teaches a language."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(4)) == 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out; predict all.

    Takes (doc_id, text, lang) and gives one row per row of ``docs``.
    """
    dictionaries = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        language(F.col("text"), dictionaries).alias("found"),
    ).select("doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is decided, with all their columns."""
    dictionaries = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.where(language(docs["text"], dictionaries)["accepted"])
