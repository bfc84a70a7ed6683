"""Fingerprints and near-duplicate groups against plain comparison of all pairs."""

import random

import xxhash

from tillcast.llm.components import connected_components
from tillcast.llm.simhash import (
    BKTree,
    fingerprint,
    keep_one_of_each,
    near_duplicates,
    near_links,
    tree_links,
)


def groups(nodes, linked):
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in nodes}


def test_fingerprint_by_its_definition():
    text = "The QUICK brown\u00a0fox jumps É over\tthe lazy dog the QUICK"
    words = text.replace("QUICK", "quick").replace("The", "the").split(" ")
    words = [word for part in words for word in part.split("\t")]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42)
              for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) & (1 << 64) - 1 == bits
    assert fingerprint("two Words") & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n") == 0
    assert fingerprint("a b c d " * 50_000) == fingerprint("a b c d " * 60_000)


def near_values(rng, count):
    """Invented fingerprints: some alone, some in chains of close neighbours."""
    values = [rng.getrandbits(64) for _ in range(count)]
    for _ in range(count):
        value = rng.choice(values)
        for _ in range(rng.randint(1, 5)):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    return sorted(set(values))


def test_tree_finds_all_neighbours():
    values = near_values(random.Random(1), 300)
    tree = BKTree()
    assert tree.near(5, 64) == []
    for value in values:
        tree.add(value)
    for value in values[:100]:
        near = [other for other in values if (value ^ other).bit_count() <= 4]
        assert sorted(tree.near(value, 4)) == near
    close = tree_links([0, 1, 3, 7], [15], 2)
    assert len(close) == 4


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_groups_equal_those_of_all_pairs(spark):
    values = near_values(random.Random(2), 400) + [0, 1, 3]
    expected = groups([*map(signed, values)], [
        (signed(a), signed(b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4
    ])
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    for tree_size in (2000, 2):  # with and without shards that are split
        links = near_links(prints.repartition(5), tree_size=tree_size)
        found = {row.node: row.component for row in connected_components(links).collect()}
        assert {v: found.get(v, v) for v in map(signed, values)} == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b").union(
        spark.range(1).selectExpr("500L", "500L"))
    found = connected_components(links).collect()
    assert len(found) == 299 and {row.component for row in found} == {0}


def test_copies(spark):
    rng = random.Random(3)
    text = " ".join(f"word{rng.randrange(500)}" for _ in range(400))
    rows = [(5, text, "a"), (3, text + " end", "b"), (9, text.upper(), "c"), (4, "another text", "d"),
            (8, None, "e"), (7, "", "f"), (None, "alone", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {row.doc_id: row.component_id for row in near_duplicates(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 3, 4: 4, 8: 7, 7: 7, None: None}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row.component_id for row in kept.collect()) == ["b", "d", "f", "g"]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_one_row_stays_whatever_the_ids(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "a"), (None, "lone text", "b"),
            (None, "lone text", "b"), (2, text, "a"), (2, "its own words", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string").repartition(3)
    kept = keep_one_of_each(docs).collect()
    assert sorted((row.label, row.doc_id) for row in kept) == [("a", 1), ("b", None), ("c", 2)]
