"""The corpus jobs over a folder of tables, with the parameters they run with in production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochal.llm.bpe import decode, encode
from epochal.llm.chat_format import format_conversations, read_back
from epochal.llm.conversations import gather_turns
from epochal.llm.decontaminate import find_benchmark_passages
from epochal.llm.embedding_dedup import embedding_groups
from epochal.llm.language_model import score_documents
from epochal.llm.line_dedup import dedup_lines
from epochal.llm.passage_dedup import shared_passages
from epochal.llm.prefix_trie import conversation_trie
from epochal.llm.quality import fit_quality_model
from epochal.llm.secrets import scan_secrets
from epochal.llm.shared import lookup
from epochal.llm.simhash_dedup import simhash_groups
from epochal.llm.url_trust import judge_urls
from epochal.llm.vector_codes import compress_vectors
from epochal.session import materialize

# The least quality score of a document that is kept.
GOOD = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many lines it has and loses, and a digest of the text that stays."""
    docs = dedup_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document of its near-duplicate group."""
    return simhash_groups(table(spark, tables_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count, and digests of its token ids and of what they decode to."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    docs = decode(encode(table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary), vocabulary)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being good, from a model that never saw the held-out fifth."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in each document, with a digest of those found alone."""
    order = {"assign": 0, "access": 1, "hex": 2}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    found = scan_secrets(table(spark, tables_dir, "documents"))
    ranked = F.sort_array(F.transform("strong", lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    every = F.sort_array(F.concat("strong", "weak"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in order],
        F.sha2(listed(ranked), 256).alias("base_sha256"),
        listed(every).alias("spans"),
    )


def benchmark_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and where it stands."""
    return find_benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates of its label, its group, and whether it is the one to keep."""
    groups = embedding_groups(table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rule for its url or by whom its host is linked with."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def passages_shared_by_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of 50 words or more that each document shares with another one."""
    return shared_passages(table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's likelihood by word frequencies and by a recurrent model, a seventh of them held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations (one row per turn) as training texts: digests of the turns and of what a model learns
    from, the assistant's words, both read back from the formatted text."""
    made = format_conversations(gather_turns(conversations))
    read = made.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"), read_back(F.col("formatted"), F.col("spans")).alias("read"))
    said = F.array_join(F.transform("read.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("read.turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("read.learned").cast("long").alias("loss_chars"),
        F.sha2("read.learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector as eight codes, with its error, the error of all vectors of its label, and a digest of the codebooks."""
    made = compress_vectors(table(spark, tables_dir, "embeddings"), keep=["label"])
    numbers = ",".join(map(str, made.codebooks.ravel().tolist()))
    named = materialize(made.vectors.withColumn("group", F.coalesce(F.col("label").cast("string"), F.lit("none"))))
    errors = materialize(named.groupBy("group").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return lookup(named, errors, "group", "label_error", "n", F.col("vec_id").cast("string")).select(
        "vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")
    )


def conversation_openings(conversations: DataFrame) -> DataFrame:
    """The tree of openings that conversations (id and `turns`) share, with what storing each once saves."""
    nodes = conversation_trie(conversations)
    return nodes.withColumn("depth", F.col("depth").cast("long"))
