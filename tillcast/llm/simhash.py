"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; two documents are linked when theirs differ in few
bits.  Equal fingerprints are merged first, so exact copies cost one row.  The
distinct ones are dealt into shards such that any two within the radius meet
in at least one: the bits are cut into blocks, and as many blocks as the
radius leaves untouched must be equal.  A BK-tree over a shard (children keyed
by their distance to the parent) then finds the neighbours of each fingerprint
by following only the edges that the radius allows.

A shard that many near copies share would be one long task.  It is split into
trees of bounded size, and each tree is sent to the shard's other parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BITS = 64

# Blocks of bits beyond the radius: with two, any two linked fingerprints
# agree on two of six blocks, about 21 bits.
SPARE_BLOCKS = 2
# Most fingerprints in one BK-tree.
TREE_SIZE = 2000

_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased; words are separated by ASCII white space.  Every
    shingle counts, repeats included; a text shorter than a shingle is one
    shingle.  A bit is set when more than half of the hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    total = len(words) - size + 1
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[size - 1:])),
        ">u8", total,
    )
    counts = np.zeros(BITS, np.int64)
    for i in range(0, total, _CHUNK):
        part = hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, BITS // 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a long."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return prints(text)


class BKTree:
    """Numbers arranged by Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> list[int]:
        """Values of the tree within ``radius`` bits of ``value``."""
        found = []
        open_nodes = [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(self.values[node])
            for edge, child in self.children[node].items():
                if abs(edge - distance) <= radius:
                    open_nodes.append(child)
        return found

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        while node != new:
            distance = (self.values[node] ^ value).bit_count()
            node = self.children[node].setdefault(distance, new)
        self.values.append(value)
        self.children.append({})


def tree_links(values: list[int], queries: list[int], radius: int) -> list[tuple[int, int]]:
    """Links among ``values``, and from ``queries`` to them, that join groups.

    A link between two numbers that earlier links already connect is left
    out: a group of n near copies gives n - 1 links, not all its pairs.
    """
    parent: dict[int, int] = {}

    def root(value: int) -> int:
        while (above := parent.setdefault(value, value)) != value:
            parent[value] = value = parent[above]
        return value

    tree, links = BKTree(), []
    for i, value in enumerate([*values, *queries]):
        for other in tree.near(value, radius):
            a, b = root(value), root(other)
            if a != b:
                parent[a] = b
                links.append((value, other))
        if i < len(values):
            tree.add(value)
    return links


def _block_masks(radius: int) -> list[int]:
    """Masks of every choice of blocks that two linked fingerprints may share."""
    count = radius + SPARE_BLOCKS
    edges = [BITS * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SPARE_BLOCKS)]


def near_links(prints: DataFrame, radius: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values of a table
    exactly as all pairs within ``radius`` bits would."""
    masks = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in _block_masks(radius)]
    sharded = prints.select(
        "fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("choice", "mask")
    ).select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
    large = (
        sharded.groupBy("choice", "shared").count().where(F.col("count") > tree_size)
        .withColumn("parts", F.ceil(F.col("count") / tree_size).cast("int")).drop("count")
    )
    # A fingerprint of part p belongs to tree p and asks the trees before it.
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = (
        sharded.join(large, ["choice", "shared"], "left")
        .withColumn("part", part)
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("part"))))
        .select("choice", "shared", "tree", (F.col("part") != F.col("tree")).alias("asks"),
                "fingerprint")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = None, ([], [])
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            choice, shared, tree, asks, values = columns
            if not len(values):
                continue
            new = (np.diff(choice) != 0) | (np.diff(shared) != 0) | (np.diff(tree) != 0)
            edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(values)]
            links = []
            for a, b in zip(edges, edges[1:]):
                key = (choice[a], shared[a], tree[a])
                if key != keys:
                    if len(held[0]) + len(held[1]) > 1:
                        links += tree_links(*held, radius)
                    keys, held = key, ([], [])
                for value, ask in zip(values[a:b].tolist(), asks[a:b].tolist()):
                    held[ask].append(value & (1 << BITS) - 1)
            yield _links(links)
        yield _links(tree_links(*held, radius))

    return (
        dealt.repartition("choice", "shared", "tree")
        .sortWithinPartitions("choice", "shared", "tree")
        .mapInArrow(search, "a long, b long")
    )


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_bits`` differing bits, the document's own included.
    """
    prints = materialize(
        docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint"))
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(
        roots.select(F.col("node").alias("fingerprint"), F.col("component").alias("root")),
        "fingerprint", "left",
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near copies: that with the smallest id.

    Rows without an id come last, and any one of several with the same id stays.
    Rows are told apart by a key that is written with them before the search.
    """
    keyed = materialize(docs.select(
        F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("key")
    ))
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id"), F.col("key"))
    copies = near_duplicates(
        keyed.select(order.alias("doc_id"), F.col("row.text").alias("text")), shingle_words, max_bits
    ).where(F.col("doc_id.key") != F.col("component_id.key"))
    left = keyed.join(copies.select("doc_id.key"), "key", "left_anti")
    return left.select(*(F.col("row")[name].alias(name) for name in docs.columns))
