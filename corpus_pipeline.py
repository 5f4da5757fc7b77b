"""A text corpus made ready for training, stage by stage.

Documents without a clear language go, and the others are named by theirs, then near duplicates, then passages that other
documents have too, then documents with benchmark passages; the rest is encoded.
Every stage's result is written before the next one starts, so a lost executor
or a stopped run never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, language, near_duplicates, repeats, tokens
from encore.session import scratch_location, session_setting
from encore.sources.tables import read_table


#: Rows that Spark hands to Python at once. Documents are long, and its default of 10,000 would hold too much text in memory.
ROWS_AT_ONCE = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def with_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the corpus teaches, with that language as their ``lang``."""
    spark.conf.set(BATCH_SETTING, ROWS_AT_ONCE)  # for all stages, in which this one comes first; run() restores it
    return language.keep_identified(docs, tokens.rank_file())


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier document has; ``n_chars`` follows the text."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    found = docs.select("doc_id", "lang", "source", tokens.encode_and_decode("text", tokens.rank_file()).alias("found"))
    return found.select("doc_id", "lang", "source", "found.token_ids", F.size("found.token_ids").alias("n_tokens"), F.col("found.decoded").cast("string").alias("text"))


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark", without_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a data folder. Their results stay in the shared checkpoint folder."""
    docs = read_table(spark, root, "documents")
    with session_setting(spark, BATCH_SETTING, str(ROWS_AT_ONCE)):
        for name, stage in STAGES:
            path = scratch_location(spark, name.replace(" ", "-"))
            stage(spark, docs, root).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
