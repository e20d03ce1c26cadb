"""The operators of this package over stored tables.

Each job takes a session and a folder with ``documents``, ``pages``, ``labels`` and
``benchmark`` as ``<folder>/<name>.parquet`` and judges every row of its table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalstar.llm import (
    html_text,
    leaks,
    lines,
    packing,
    quality,
    shingle_join,
    simhash,
    substrings,
    target_sample,
    url_filter,
    warc,
    wordpiece,
)
from medalstar.llm.vocabulary import tokenizer_path
from medalstar.session import checkpoint_root
from medalstar.sources.files import read_table_file

VOCABULARY = "word_bpe_49k.json"
URL_RULES: list[url_filter.Rule] = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicate_groups(read_table_file(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    judged = quality.assess(read_table_file(spark, folder, "documents"), read_table_file(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "failed_rules")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the lines that many sites share."""
    return lines.remove_shared_lines(read_table_file(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages seen before, and a digest of the others."""
    cut = substrings.remove_repeats(read_table_file(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaks.benchmark_leaks(read_table_file(spark, folder, "documents"), read_table_file(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its host's standing."""
    return url_filter.judge_pages(read_table_file(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each page."""
    return html_text.page_texts(read_table_file(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of word pieces in each document."""
    return wordpiece.token_counts(read_table_file(spark, folder, "documents"), tokenizer_path(VOCABULARY))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(read_table_file(spark, folder, "documents"), tokenizer_path(VOCABULARY))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in a new folder beside the checkpoints, and read them back."""
    archives = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_warc(read_table_file(spark, folder, "pages"), archives)
    records = warc.read_warc(spark, archives).where("problem IS NULL")

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")

    digest = F.when(F.col("record_type") == "revisit", F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and its rank if it is drawn."""
    return target_sample.draw_like_target(read_table_file(spark, folder, "documents"), read_table_file(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and the group of similar documents that it belongs to."""
    return shingle_join.similar_groups(read_table_file(spark, folder, "documents"))
