"""From raw documents to token records: five stages, each over all that the one before kept.

    spark-submit corpus_pipeline.py <folder with documents, labels and benchmark tables>
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.contamination import find_contamination
from spark_insights.llm.jobs import LEAST_QUALITY, default_tokenizer
from spark_insights.llm.mixing import mix_sources, take_mixed
from spark_insights.llm.near_duplicates import near_duplicates
from spark_insights.llm.quality_model import fit_quality, score_quality
from spark_insights.llm.storage import materialise
from spark_insights.llm.token_records import index_token_records, write_token_records
from spark_insights.session import build_session, scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model, fitted on all labels, scores too low."""
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).drop("score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Sources may number their documents alike, so each different text of an id is a document
    of its own, and so is each text without an id. Exact repeats of a document count once.
    """
    name = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("_name")
    numbers = docs.select(name).distinct().orderBy(F.col("_name.doc_id").asc_nulls_last(), "_name.text")
    numbers = materialise(numbers.withColumn("_key", F.monotonically_increasing_id()), "document-numbers")
    keyed = docs.select("*", name).join(numbers, "_name").drop("_name")
    copies = near_duplicates(keyed, "_key").where("not kept").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(copies, "_key", "left_anti").groupBy("_key").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = find_contamination(docs.withColumn("_text", F.col("text")), benchmark)
    return found.where(~F.col("contaminated")).withColumnRenamed("_text", "text").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share of the mix, repeating documents where a source is short."""
    return take_mixed(mix_sources(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the mix as token records; the result is their offset index."""
    path = scratch_path(spark, "token-records")
    write_token_records(docs, path, default_tokenizer())
    return index_token_records(spark, path)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_by_source),
    ("token records", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each stage's result is written and reread."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session("corpus_pipeline"), sys.argv[1]).show()
