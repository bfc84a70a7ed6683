"""From raw documents to packed training sequences.

Five stages: documents whose language can't be told go, then repetitive ones,
then near copies; personal data is replaced by its kind, and what is left is
packed.  Each stage works on all that the one before it kept, and its result
is written before the next one starts, so a lost executor repeats little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import language, packing, personal_data, repetition, simhash
from tillcast.session import work_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is decided."""
    return language.keep_identified(docs)


def without_repetition(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the repetition rules."""
    return repetition.keep_unrepetitive(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("repetition", without_repetition),
    ("near copies", without_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    output = work_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{output}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
