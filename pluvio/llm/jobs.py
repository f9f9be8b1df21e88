"""Corpus jobs over a folder of Parquet tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.byte_bpe import decode_ids, encode_texts
from pluvio.llm.common import read, settle
from pluvio.llm.decontaminate import find_leaks
from pluvio.llm.chat import format_turns, read_back
from pluvio.llm.katz import fit_katz, score_texts
from pluvio.llm.lexical_search import search
from pluvio.llm.phrases import mine_phrases
from pluvio.llm.quality_model import QualityModel, document_statistics, fit_quality, labelled, score_quality
from pluvio.llm.quality_rules import apply_rules
from pluvio.llm.simhash import simhash_components
from pluvio.llm.suffix_dedup import remove_repeats
from pluvio.llm.token_counts import count_tokens
from pluvio.llm.warc import read_archives, write_archives
from pluvio.session import new_run_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str, max_tokens: int = 1024) -> DataFrame:
    """Length of each document in tokens, and whether it exceeds a context of ``max_tokens``."""
    counts = count_tokens(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded and decoded again: token count and digests of the ids and of the bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return token_digests(encode_texts(read(spark, tables_dir, "documents"), ranks), ranks)


def token_digests(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, token count, and SHA-256 of the spaced decimal ids and of the decoded bytes."""
    return decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash_components(read(spark, tables_dir, "documents"))
    bits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return found.select("doc_id", bits.alias("fingerprint"), "component_id")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: a fixed quarter of ids, by checksum; a null id is not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality model of the labelled documents outside the held-out quarter."""
    return fit_quality(labelled(stats.where(~held_out()), labels))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of each document, and whether it reaches ``threshold``."""
    stats = settle(document_statistics(read(spark, tables_dir, "documents")))
    scored = score_quality(stats, train_quality(stats, read(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted"))


def document_repeats(spark: SparkSession, tables_dir: str, min_bytes: int = 50) -> DataFrame:
    """What each document loses to strings of ``min_bytes`` bytes that earlier documents hold, and a digest of the rest."""
    left = remove_repeats(read(spark, tables_dir, "documents"), min_bytes=min_bytes)
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with its own or with other values."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with those labelled good as the trusted ones."""
    labels = read(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return apply_rules(read(spark, tables_dir, "documents"), labels)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as it reads back from newly written WARC archives."""
    path = new_run_dir(spark, "warc")
    write_archives(read(spark, tables_dir, "pages"), path)
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)")
    return read_archives(spark, path).where("gap is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Each conversation as it reads back from its formatted tokens."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return read_back(format_turns(conversations, ranks), ranks)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return mine_phrases(read(spark, tables_dir, "documents"))


def document_log_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a model that learned from four fifths of them."""
    docs = read(spark, tables_dir, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = fit_katz(docs.where(~apart), new_run_dir(spark, "katz"))
    return score_texts(docs, model).select("doc_id", apart.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
