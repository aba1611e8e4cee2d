"""The operators over a folder of Parquet tables: each function takes (spark, tables_dir).

``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``pages`` (page_id, url), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding) are read as ``<tables_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.llm import (
    backtracking_bpe,
    cover_tree,
    decontaminate,
    line_crf,
    packing,
    pii,
    secret_scan,
    simhash,
    url_filter,
)
from tidyledger.llm.url_filter import Rule

URL_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in which a benchmark item occurs, with the item and its edit distance."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a sequence of at most 1024 tokens."""
    packed = packing.pack_documents(table(spark, tables_dir, "documents"), packing.read_definition())
    return packed.select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32",
                         "sequence_id", F.col("offset").cast("bigint").alias("offset"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id in its group of near copies."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the longest rule that fits them, and the verdict."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents from whose labels nothing is learned; rows without id are not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, tables_dir: str) -> line_crf.LineCrf:
    """The line model, fitted on labelled documents that are not held out."""
    return line_crf.train_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels").where(~held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was kept from the training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = line_crf.with_quality(docs, quality_model(spark, tables_dir), out_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of each 50th vector with all others, in whole numbers."""
    vectors = cover_tree.quantized(table(spark, tables_dir, "embeddings"))
    return cover_tree.top_k(vectors, vectors.where("id % 50 = 0"))


def _digest(docs: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the fixed ``kinds``, a digest of their spans, and all spans as text."""
    def line(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def only(*wanted: str) -> Column:
        return F.filter(spans, lambda s: s.kind.isin(*wanted))

    counts = [F.size(only(k)).cast("bigint").alias(f"n_{k}") for k in kinds]
    return docs.select("doc_id", *counts, F.sha2(line(only(*kinds)), 256).alias("base_sha256"), line(F.col(spans)).alias("spans"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return _digest(secret_scan.with_secrets(docs, out_col="found"), "found", ("assign", "access", "hex"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest of the patterns' spans, all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return _digest(pii.with_personal_data(docs, out_col="found"), "found", ("email", "ip", "card", "phone"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, a digest of its token ids, and one of the text decoded from them."""
    docs, definition = table(spark, tables_dir, "documents").select("doc_id", "text"), packing.read_definition()
    coded = backtracking_bpe.with_decoded(backtracking_bpe.with_token_ids(docs, definition), definition)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
