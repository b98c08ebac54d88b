"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, data_dir) and
returns the documents that go on, with the columns they came with; the last
one returns token sequences. `run` writes each stage's result to shared
storage and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import jobs, line_dedup, ngram_quality, packing, simhash_dedup, source_mix
from trendlens.sources.storage import store_table


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids.select(F.col("doc_id").alias("_id")).distinct(), F.col("doc_id") == F.col("_id"), how)


def drop_unusual(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose perplexity is unusual for good text of their language; those without an id stay."""
    judged = ngram_quality.classify_quality(docs, jobs.trusted_documents(spark, data_dir))
    return _only(docs, store_table(judged.where("not kept").select("doc_id"), "rejected"), "left_anti")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts the lines that a source repeats on many of its pages; every document stays."""
    columns = docs.columns
    return line_dedup.drop_site_boilerplate(docs).select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the smallest id.

    Of rows with the same id one stays; rows without an id stay as they are.
    """
    groups = simhash_dedup.near_duplicates(docs)
    others = store_table(groups.where("doc_id != component_id").select("doc_id"), "near-duplicates")
    kept = _only(docs, others, "left_anti")
    repeated = store_table(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    single = _only(kept, repeated, "left_semi").dropDuplicates(["doc_id"])
    return _only(kept, repeated, "left_anti").unionByName(single)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources come near their target weights."""
    return source_mix.take_mix(docs, store_table(source_mix.mix_sources(docs), "mix"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, cut and packed into sequences of 1,024."""
    return packing.pack(packing.token_pieces(docs, jobs.tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", drop_unusual),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed sequences."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
