"""Document ids beyond 2^53 stay exact beside missing ids."""

import os

from tillcast.llm.packing import pack_documents, pack_examples
from tillcast.llm.pieces import encode_documents

BIG = 2 ** 60
IDS = [BIG + 1, BIG + 3, None, BIG + 3, None]


def test_packed_and_encoded_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, "one two") for i in IDS], "doc_id long, text string").coalesce(1)
    # A document may be cut; its first piece stands for it.
    packed = pack_documents(docs, f"{folder}/word_bpe_49k.json").where("start = 0")
    encoded = encode_documents(docs, f"{folder}/piece_bpe_32k.model")
    for result in (packed, encoded):
        assert dict(result.dtypes)["doc_id"] == "bigint"
        assert sorted((row.doc_id for row in result.collect()), key=str) == sorted(IDS, key=str)


def test_packed_examples(spark):
    rows = [(i, 5, 1) for i in IDS] + [(BIG + 5, 10 ** 6, 1)]
    examples = spark.createDataFrame(rows, "example_id long, tokens long, loss_tokens long").coalesce(1)
    found = pack_examples(examples).collect()
    assert sorted((row.example_id for row in found), key=str) == sorted([*IDS, BIG + 5], key=str)
    assert [row.example_id for row in found if row.sequence_id is None] == [BIG + 5]
