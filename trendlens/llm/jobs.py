"""Jobs that run each operator over the stored tables.

Each takes (spark, data_dir) and returns its whole result. Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import (
    benchmark_overlap, filter_audit, line_dedup, line_labelling, ngram_quality, packing, secret_labels,
    secret_scan, simhash_dedup, source_mix, token_count, topk_search, warc,
)
from trendlens.sources.storage import store_table

TOKEN_LIMIT = 4096
QUERY_EVERY = 100


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents that were labelled as good and harmless."""
    return read(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, by inner product, for every hundredth embedding among all others."""
    vectors = topk_search.quantized(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(vectors, vectors.where(F.pmod("vec_id", F.lit(QUERY_EVERY)) == 0))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(read(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per document, and whether it is long, varied and mostly content."""
    docs = read(spark, data_dir, "documents")
    return line_labelling.apply_rules(docs, line_labelling.train(docs, read(spark, data_dir, "labels")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.token_pieces(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's perplexity, and whether it is usual for its language."""
    return ngram_quality.classify_quality(read(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    return line_dedup.drop_site_boilerplate(read(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix with set shares per source."""
    mix = source_mix.mix_sources(read(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all pages, as read back from the web archives they were written to."""
    return warc.archive_pages(read(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    counts = token_count.token_counts(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def known_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of the benchmark passages, as a dictionary of ordinary text."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), 0))
    return read(spark, data_dir, "benchmark").select(words.alias("word")).distinct()


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order they can run in."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in how many items."""
    marked = benchmark_overlap.mark_contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret in the documents, with the forest's verdict."""
    findings = store_table(secret_scan.find_candidates(read(spark, data_dir, "documents")), "secret-candidates")
    words = known_words(spark, data_dir)
    labelled = store_table(secret_labels.labelled_findings(findings), "labelled-findings")
    return secret_scan.judge(findings, words, secret_scan.train(labelled, words))
