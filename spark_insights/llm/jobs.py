"""Ready-made jobs over a folder of tables, with production settings.

Each takes ``(spark, root)`` and reads whole tables below ``root``: ``documents``
(``doc_id``, ``text``, ``source``, ...), ``labels`` (``doc_id``, ``quality``) and
``benchmark`` (``item_id``, ``text``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.contamination import find_contamination
from spark_insights.llm.mixing import mix_sources
from spark_insights.llm.near_duplicates import near_duplicates
from spark_insights.llm.ngram_join import ngram_join
from spark_insights.llm.quality_model import fit_quality, score_quality
from spark_insights.llm.quality_rules import apply_rules, fit_rules
from spark_insights.llm.repeated_passages import remove_repeated_passages
from spark_insights.llm.repeated_substrings import remove_repeated_substrings
from spark_insights.llm.surrogates import replace_personal_data
from spark_insights.llm.token_alignment import align_tokenizers
from spark_insights.llm.token_records import index_token_records, write_token_records
from spark_insights.session import scratch_path

#: Documents scoring below this are of low quality.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer file below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_record_job(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all documents into binary records and return the index read back from the files."""
    path = scratch_path(spark, "token-records")
    write_token_records(_table(spark, root, "documents"), path, tokenizer_file or default_tokenizer())
    return index_token_records(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def quality_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model fitted on four fifths of the labels.

    The other fifth, chosen by a checksum of the id, stays unseen to measure accuracy on.
    """
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_quality(docs, _table(spark, root, "labels").where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mix_sources(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_rule_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and the verdict of rules and isolation forest for every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return apply_rules(docs, fit_rules(docs, _table(spark, root, "labels")))


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents' words inside benchmark passages, with a digest of the items found."""
    found = find_contamination(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_job(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    return near_duplicates(_table(spark, root, "documents"), words=2)


def ngram_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word n-grams."""
    return ngram_join(_table(spark, root, "documents"))


def token_alignment_job(spark: SparkSession, root: str, tokenizer_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the byte-level tokenizer and the SentencePiece one below ``TOKENIZER_DIR`` cover each document."""
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(_table(spark, root, "documents"), tokenizer_file or default_tokenizer(), piece_file)


def repeated_passage_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    kept = remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def surrogate_job(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates for its personal data, under ``key`` or ``SURROGATE_KEY``."""
    key = key or os.environ.get("SURROGATE_KEY", "documents").encode()
    return replace_personal_data(_table(spark, root, "documents").select("doc_id", "text"), key)


def repeated_substring_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier."""
    kept = remove_repeated_substrings(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
