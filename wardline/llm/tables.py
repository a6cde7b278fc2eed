"""The corpus tables and tokenizer files that the jobs read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars of every document."""
    return read_corpus_table(spark, source_dir, "documents")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
