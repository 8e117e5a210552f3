"""From raw documents to token ids: filters, deduplication, decontamination and encoding in turn.

Each stage takes the documents that the stage before it kept, and its result is written before the
next one starts, so a stopped run can go on from the last finished stage.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochal.llm import queries
from epochal.llm.bpe import encode
from epochal.llm.decontaminate import without_benchmark_passages
from epochal.llm.line_dedup import dedup_lines
from epochal.llm.quality import fit_quality_model
from epochal.llm.simhash_dedup import keep_one_of_each_group
from epochal.session import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops what the quality model, taught by the labelled documents, scores as bad."""
    model = fit_quality_model(docs, queries.table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") >= queries.GOOD)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document holds, and documents that lose all their text that way."""
    kept = dedup_lines(docs).where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != ""))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return without_benchmark_passages(docs, queries.table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, ready for training."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    return encode(docs, vocabulary).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; the result is the last stage's."""
    scratch = Scratch(spark)
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        before, docs = docs, scratch.save(stage(spark, docs, sf_dir))
        if hasattr(before, "_scratch_name"):
            scratch.drop(before)
    return docs
