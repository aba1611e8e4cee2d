"""From raw documents to packed training sequences, one written table per stage.

``python corpus_pipeline.py TABLES_DIR OUTPUT_DIR`` runs all stages over ``TABLES_DIR/documents.parquet``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.llm import decontaminate, line_crf, packing, pii, queries, secret_scan, simhash
from tidyledger.llm.spans import unused_name
from tidyledger.session import delete_output, output_path, scratch


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad."""
    score = unused_name(docs, "score")
    scored = line_crf.with_quality(docs, queries.quality_model(spark, sf_dir), out_col=score)
    return scored.where(F.col(score) >= 0.5).drop(score)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item occurs."""
    leaks = unused_name(docs, "leaks")
    found = decontaminate.with_leaks(docs, queries.table(spark, sf_dir, "benchmark"), out_col=leaks)
    return found.where(F.size(leaks) == 0).drop(leaks)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and personal data by their kinds."""
    clean = pii.redacted(secret_scan.without_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packing.pack_documents(docs, packing.read_definition(), keep_tokens=True)


STAGES = [("quality", good_documents), ("near_duplicates", one_of_each_group), ("benchmarks", without_benchmarks),
          ("personal_data", without_personal_data), ("packing", packed_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's rows.

    Each stage's result is written to the shared folder and read again; the one before it is then deleted.
    Missing and empty texts pass through as they are, if the quality model lets them; of repeated rows
    the near-duplicate stage keeps one.
    """
    docs, last = queries.table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = output_path(spark, name)
        with scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:
            delete_output(spark, last)
        last = path
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
