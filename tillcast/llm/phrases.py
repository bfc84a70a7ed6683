"""Phrases of benchmark texts found in a corpus by a positional inverted index.

The corpus is indexed once, in segments of bounded size: for every term of a
segment its postings, the sorted places where it occurs.  A place is the
number of the document in the segment times 2^32 plus the word's position, so
places of different documents are far apart.

Phrases meet the segments that hold their terms.  There the postings of a
phrase, shifted by each term's offset, are intersected from the rarest term
on: what is left are the places where the phrase begins.  With some slack
allowed, each word may lie that far from its place, which finds near matches.

Neither side is assumed to be small.  Phrases are dealt into blocks, and one
task holds the postings of one segment for one block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import materialize

WINDOW_WORDS = 10
# Words are runs of letters, digits and all characters beyond ASCII; A-Z count as a-z.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# A segment is closed when it holds so many words.
SEGMENT_WORDS = 1 << 21
# Texts to search for that one task handles together.
BLOCK_TEXTS = 1 << 12

_STRIDE = 32
INDEX = "segment long, term string, places array<long>, doc_ids array<{}>"


class _Segment:
    """Postings of some documents; the empty term holds the ends of all documents."""

    def __init__(self) -> None:
        self.codes: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.end = self.codes[b""]
        self.doc_ids: list = []
        self.terms: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id, text: bytes) -> None:
        words = text.translate(_WORD_BYTES).split()
        codes = np.empty(len(words) + 1, np.int32)
        codes[:-1] = np.fromiter(map(self.codes.__getitem__, words), np.int32, len(words))
        codes[-1] = self.end
        self.terms.append(codes)
        self.places.append(np.arange(len(codes)) + (len(self.doc_ids) << _STRIDE))
        self.doc_ids.append(doc_id)
        self.size += len(codes)

    def batch(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        terms = np.concatenate(self.terms)
        places = np.concatenate(self.places)[np.argsort(terms, kind="stable")]
        ends = np.cumsum(np.bincount(terms, minlength=len(self.codes)))
        offsets = pa.array(np.append(0, ends), "int32")
        ids = [self.doc_ids] + [None] * (len(self.codes) - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(ids), number)), pa.array(list(self.codes), "binary").cast("string"),
             pa.ListArray.from_arrays(offsets, pa.array(places)), pa.array(ids, pa.list_(id_type))],
            names=["segment", "term", "places", "doc_ids"],
        )


def index_documents(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Positional inverted index of all rows (doc_id, text), to be written as a table.

    There is a row per segment and term.  The row of the empty term lists the
    segment's documents: their ids, and places just past their last words.  A
    null text has no words.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << _STRIDE
        segment = _Segment()
        for batch in batches:
            ids, texts = batch.columns
            for doc_id, text in zip(ids, texts, strict=True):
                segment.add(doc_id.as_py(), text.as_py() or b"")
                if segment.size >= segment_words:
                    yield segment.batch(number, ids.type)
                    segment, number = _Segment(), number + 1
        if segment.size:
            yield segment.batch(number, ids.type)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        indexed, INDEX.format(docs.schema["doc_id"].dataType.simpleString()))


def indexed_documents(index: DataFrame) -> DataFrame:
    """Every document of an index: segment, doc (its number there), doc_id and n_words."""
    ends = index.where(F.col("term") == "").select(
        "segment", F.posexplode(F.arrays_zip("doc_ids", "places")).alias("doc", "end"))
    return ends.select("segment", F.col("doc").cast("long").alias("doc"),
                       F.col("end.doc_ids").alias("doc_id"),
                       F.col("end.places").bitwiseAND((1 << _STRIDE) - 1).alias("n_words"))


def words(text: Column) -> Column:
    """The words of a text column, as the index splits them."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD_PATTERN), F.lit(0))


def places_near(postings: list[np.ndarray], slack: int = 0) -> np.ndarray:
    """Places where a phrase begins, from the postings of its words in order.

    Every word must occur at most ``slack`` words from its place.
    """
    order = sorted(range(len(postings)), key=lambda i: len(postings[i]))
    spread = np.arange(-slack, slack + 1)
    starts = np.unique(postings[order[0]][:, None] - order[0] + spread)
    for offset in order[1:]:
        if not len(starts):
            break
        own = postings[offset]
        wanted = starts + offset
        at = np.searchsorted(own, wanted - slack)
        starts = starts[(at < len(own)) & (own[np.minimum(at, len(own) - 1)] <= wanted + slack)]
    return starts


def _search(table: pa.Table, window: int | None, slack: int) -> pa.Table:
    """Matches of a block's texts in a segment; each row holds a term's places and uses."""
    table = table.combine_chunks()
    places, uses = table["places"].combine_chunks(), table["uses"].combine_chunks()
    values, ends = places.flatten().to_numpy(), np.cumsum(places.value_lengths().to_numpy())
    postings = np.split(values, ends[:-1])
    of_term = np.repeat(np.arange(len(postings)), uses.value_lengths().to_numpy())
    number, position, size = (uses.flatten().field(i).to_numpy() for i in range(3))
    order = np.lexsort((position, number))
    texts = np.split(order, np.flatnonzero(np.diff(number[order])) + 1)
    found: list[tuple[int, int, np.ndarray]] = []
    for text in texts:
        length = int(size[text[0]])
        width = min(length, window or length)
        held = position[text]
        # Only windows whose words all occur in the segment.
        last = np.arange(width - 1, len(text))
        first = last - width + 1
        for i in first[held[last] - held[first] == width - 1]:
            terms = [postings[term] for term in of_term[text[i:i + width]]]
            starts = places_near(terms, slack)
            if len(starts):
                found.append((int(number[text[0]]), width, starts))
    sizes = [len(starts) for _, _, starts in found]
    starts = np.concatenate([starts for _, _, starts in found] or [np.zeros(0, np.int64)])
    doc = (starts + slack) >> _STRIDE
    return pa.table({
        "segment": np.full(len(starts), table["segment"][0].as_py()),
        "doc": doc,
        "start": starts - (doc << _STRIDE),
        "length": np.repeat(np.array([width for _, width, _ in found], np.int64), sizes),
        "number": np.repeat(np.array([n for n, _, _ in found], np.int64), sizes),
    })


def find_phrases(index: DataFrame, texts: DataFrame, window: int | None = None,
                 slack: int = 0) -> DataFrame:
    """Where the words of each text (text_id, words) occur in the indexed documents.

    Without ``window`` a text must occur whole; with it, every run of so many
    of its words is searched for, and a shorter text as a whole.  ``slack`` is
    the number of words that each word may lie from its place: 0 finds exact
    phrases, more also near ones.  Gives text_id and the segment, doc, start
    and length of each match.  Texts without words match nothing.
    """
    texts = texts.where(F.size("words") > 0).select("text_id", "words")
    blocks = texts.count() // BLOCK_TEXTS + 1
    numbered = materialize(texts.repartition(blocks).select(
        F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("number"),
        "text_id", "words"))
    uses = (
        numbered.select("block", "number", F.size("words").alias("size"), F.posexplode("words"))
        .groupBy("block", F.col("col").alias("term"))
        .agg(F.collect_list(F.struct("number", "pos", "size")).alias("uses"))
    )

    def search(table: pa.Table) -> pa.Table:
        return _search(table, window, slack)

    matches = (
        index.join(uses, "term").select("segment", "block", "places", "uses")
        .groupBy("segment", "block")
        .applyInArrow(search, "segment long, doc long, start long, length long, number long")
    )
    return matches.join(numbered.select("number", "text_id"), "number").drop("number")


def contaminated_documents(index: DataFrame, items: DataFrame,
                           window: int = WINDOW_WORDS) -> DataFrame:
    """Which benchmark items (item_id, text) each indexed document repeats.

    A document repeats an item where ``window`` words in a row are the same, or
    all words of a shorter item.  Gives doc_id, n_words, ``n_hit`` (its words
    inside such passages) and ``items`` (ids as strings, sorted).  Every
    document has its row, also repeated ones and those without an id.  Items
    that share an id count as one; those without an id count as hits only.
    """
    texts = items.select(F.col("item_id").cast("string").alias("text_id"),
                         words(F.col("text")).alias("words"))
    # Passages in order of their start: each adds what reaches beyond those before it.
    covered = F.aggregate(
        F.array_sort("passages"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, passage: F.struct(
            (seen["n"] + F.greatest(
                passage["start"] + passage["length"] - F.greatest(seen["end"], passage["start"]),
                F.lit(0).cast("long"))).alias("n"),
            F.greatest(seen["end"], passage["start"] + passage["length"]).alias("end")),
        lambda seen: seen["n"],
    )
    hits = find_phrases(index, texts, window).groupBy("segment", "doc").agg(
        F.collect_set(F.struct("start", "length")).alias("passages"),
        F.array_sort(F.collect_set("text_id")).alias("items"),
    ).select("segment", "doc", covered.alias("n_hit"), "items")
    return indexed_documents(index).join(hits, ["segment", "doc"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
