"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before it kept, and all but the last return documents with the
same columns.  Between stages the documents are written below ``spark.checkpoint.dir``, so a stage that
loses executors starts from files and not from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.decontamination import without_benchmark
from wardline.llm.near_duplicates import one_of_each
from wardline.llm.packing import packed_tokens
from wardline.llm.quality_classifier import good_documents, labelled_sample
from wardline.llm.repeated_spans import without_repeats
from wardline.llm.tables import read_corpus_table, read_documents
from wardline.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than not, by their own text and their site."""
    return good_documents(docs, labelled_sample(docs, read_corpus_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that several documents share."""
    return without_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of benchmark items."""
    return without_benchmark(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences, which the result holds."""
    return packed_tokens(docs)


STAGES = [
    ("quality classifier", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("suffix-array dedup", repeated_passages),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
