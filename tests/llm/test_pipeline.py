"""The corpus pipeline on a few invented documents."""

import random

import corpus_pipeline
from tests.llm.test_language import WORDS


def test_each_stage_does_its_work(spark, scratch_dir):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        lang = list(WORDS)[i % 3]
        text = " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "en", "s"]) for _ in range(200))
        rows.append((i, f"{text} {i}", lang, "web", 0))
    rows += [(100, rows[0][1], "en", "web", 0), (101, "same words here " * 40, "en", "web", 0),
             (102, "12345", "en", "web", 0), (103, rows[3][1] + " me@mail.example", "en", "web", 0),
             (104, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = f"{scratch_dir}/corpus"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left.append({row.doc_id for row in docs.collect()})
    assert 102 not in left[0] and 104 not in left[0] and 101 in left[0]
    assert 101 not in left[1] and 100 in left[1]
    assert left[2] == left[3] == set(range(60))
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in packed} == set(range(60))
    assert all(len(row.ids) == 4 * row.length for row in packed)
