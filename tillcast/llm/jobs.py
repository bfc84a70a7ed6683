"""Ready-to-run corpus jobs: one function per operator, taking (spark, folder).

``folder`` is a data folder holding the parquet tables ``documents``,
``pages`` and ``embeddings``.  Each job applies its operator to the whole
table and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (
    alignment,
    html_text,
    infill,
    language,
    packing,
    personal_data,
    phrases,
    pieces,
    repetition,
    simhash,
    topk,
    url_rules,
    warc,
)
from tillcast.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_pages(_table(spark, folder, "pages"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of at most 4096 tokens.

    The ids are given by their CRC-32.
    """
    packed = packing.pack_documents(_table(spark, folder, "documents"), packing.default_tokenizer())
    return packed.select(*(
        F.crc32("ids").alias("ids_crc32") if name == "ids" else name for name in packed.columns
    ))


def measure_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and the verdict of the quality rules."""
    return repetition.repetition_report(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write all pages as web archives under ``output`` and read them back."""
    output = output or work_folder(spark, "web_archives")
    archives = warc.write_archives(warc.plan_records(_table(spark, folder, "pages")), output)
    return warc.read_archives(archives, output, payloads=False)


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return pieces.encode_documents(_table(spark, folder, "documents"), pieces.default_model())


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return topk.search_embeddings(_table(spark, folder, "embeddings"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language.predict_languages(_table(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document.

    The aligned documents are written to ``output``; groups are given by their
    SHA-256.
    """
    output = output or work_folder(spark, "aligned_tokens")
    aligned = alignment.align_documents(
        _table(spark, folder, "documents"), alignment.default_ranks(), pieces.default_model())
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256))
    aligned.select(
        "doc_id", "n_a", "n_b", F.size("a_links").cast("long").alias("n_groups"),
        F.coalesce(digest, F.lit("")).alias("groups_sha256"), "a_links", "b_links",
    ).write.parquet(output)
    return alignment.score_links(spark.read.parquet(output)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        "n_best", "count_sum", "groups_sha256",
    )


def infill_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document.

    The new text and the one restored from it are given by their SHA-256.
    """
    made = infill.rearrange_documents(_table(spark, folder, "documents"))
    restored = infill.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def find_benchmark_passages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Benchmark items that each document repeats, by an index written to ``output``."""
    output = output or work_folder(spark, "phrase_index")
    phrases.index_documents(_table(spark, folder, "documents")).write.parquet(output)
    found = phrases.contaminated_documents(
        spark.read.parquet(output), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
