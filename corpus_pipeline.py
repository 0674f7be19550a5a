"""From raw documents to packed training sequences, in five stages.

1. quality rules: documents that fail a rule are dropped.
2. near copies: one document of each class of near copies stays.
3. repeated passages: passages of 20 words or more stay where they occur first;
   documents that consist of such passages alone are dropped.
4. secrets: credentials are masked in the text.
5. packing: documents are tokenised and packed into sequences of 1,024 tokens.

Every stage reads what the one before it wrote, and all but the last return
the columns of ``documents``. Run it with

    python corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.near_copies import drop_near_copies
from tessera.llm.packing import pack_documents
from tessera.llm.quality import keep_good
from tessera.llm.repeats import remove_repeats
from tessera.llm.secrets import mask_secrets
from tessera.session import build_session, run_folder
from tessera.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeats(docs).filter("n_removed < n_words or n_words = 0").select(docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs


if __name__ == "__main__":
    dataset, output = sys.argv[1:]
    session = build_session()
    run(session, dataset).write.mode("errorifexists").parquet(output)
    session.stop()
