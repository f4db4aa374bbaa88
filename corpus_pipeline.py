"""From raw documents to token sequences: filter, remove near copies and benchmark text, mix sources, encode.

Each stage takes (spark, docs, sf_dir) and gives the documents that go on; the last one gives each document's place
in the token stream.  Every result is written as Parquet before the next stage reads it, so a stage that fails can
be repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vendorsnap.llm import decontaminate, mixing, outliers, simhash, token_stream
from vendorsnap.session import fresh_dir
from vendorsnap.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove short, repetitive and outlying documents."""
    return outliers.well_formed_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.first_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return decontaminate.uncontaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and select documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token sequences and return where each of them lies."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_stream.TOKENIZER)
    return token_stream.read_token_stream(spark, token_stream.write_token_stream(docs, path))


STAGES = [
    ("quality rules", quality_rules),
    ("near dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
