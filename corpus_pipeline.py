"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitlens.llm import queries
from orbitlens.session import fresh_dir

STAGES = [
    ("quality rules", queries.keep_good_documents),
    ("SimHash near-duplicates", queries.drop_near_duplicates),
    ("repeated passages", queries.cut_repeated_passages),
    ("benchmark decontamination", queries.remove_benchmark_documents),
    ("packing", queries.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each stage's result is written and read again."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
