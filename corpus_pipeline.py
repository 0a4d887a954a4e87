"""A training corpus from raw documents: drop poor ones, near copies and repeated passages,
then pack what is left into sequences.

Every stage takes the documents that the stage before it kept, as a table of its own, and
returns a table with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from engagekit.llm.ngram_join import drop_near_copies
from engagekit.llm.packing import pack_documents
from engagekit.llm.passages import without_repeats
from engagekit.llm.quality import keep_good
from engagekit.operators.ordering import ROW_GROUP_BYTES, materialize


def small_row_groups(spark: SparkSession) -> None:
    """Let writers of whole texts keep 16 MB in memory instead of 128, unless the session says otherwise."""
    if spark.conf.get("parquet.block.size", None) is None:
        spark.conf.set("parquet.block.size", str(ROW_GROUP_BYTES))


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules, whose threshold ``labels`` sets."""
    small_row_groups(spark)
    return keep_good(docs, spark.read.parquet(f"{base}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group with five-word shingles at a similarity of 0.8 or more."""
    small_row_groups(spark)
    return drop_near_copies(docs)


def passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur again."""
    small_row_groups(spark)
    return without_repeats(docs)


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", quality), ("near_copies", near_copies), ("passages", passages), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
