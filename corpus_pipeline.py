"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the stage before
left.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalstar.llm import leaks, lines, packing, quality, simhash
from medalstar.llm.jobs import VOCABULARY
from medalstar.llm.vocabulary import tokenizer_path
from medalstar.session import checkpoint_root
from medalstar.sources.files import read_table_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, read_table_file(spark, folder, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sites share; ``n_chars`` follows the text."""
    cut = lines.remove_shared_lines(docs)
    changed = F.col("removed_lines") > 0
    return cut.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return leaks.drop_leaking(docs, read_table_file(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in their training sequences."""
    return packing.pack_documents(docs, tokenizer_path(VOCABULARY))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near-dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``<folder>/documents.parquet``.

    What a stage returns is stored as Parquet in a new folder beside the checkpoints and
    read again by the next, so a lost executor never sends the run back further than that.
    """
    docs, store = read_table_file(spark, folder, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
