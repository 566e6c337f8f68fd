"""Turns raw documents into token ids for training.

Each stage takes the documents that the one before it kept. ``run`` writes the result of
every stage to the shared scratch folder and reads it again, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm.bpe import encode_corpus
from lookalike.llm.contamination import find_leaks
from lookalike.llm.language import UNDETERMINED, identify_languages
from lookalike.llm.secrets import fit_ratio, redact_secrets, sample_strings
from lookalike.llm.similar import similar_groups
from lookalike.llm.tables import read_table, store

MIN_LANGUAGE_SCORE = 0.15
NEAR_DUPLICATE_WORDS = 5
NEAR_DUPLICATE_SIMILARITY = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters or unlike every known language; fill in a missing language."""
    found = identify_languages(docs, docs)
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = similar_groups(docs, NEAR_DUPLICATE_WORDS, NEAR_DUPLICATE_SIMILARITY)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "leftsemi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a fixed word in place of secrets; every document stays."""
    clean = redact_secrets(docs, fit_ratio(sample_strings(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as packed 32-bit integers."""
    ids = encode_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return ids.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids")


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
