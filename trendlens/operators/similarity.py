"""Near-duplicate titles: a set-similarity join on each title's rarest words.

Titles with identical word sets are grouped first, so a title repeated by
many videos is compared once. Words are numbered from rare to frequent. Two
sets with a Jaccard similarity of at least the threshold have most words in
common, so their first few common words are among the rarest of either set.
Each set is therefore listed under the combinations of KEY_WORDS of its
rarest words, and sets that meet there are compared. No similar pair is
missed, and sets that share only frequent words seldom meet.

A pair is compared where it meets, under its first common words only. So
neither unlike pairs nor repeated ones are ever shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import title_words
from trendlens.operators.dimension import broadcast_if_bounded
from trendlens.sources.storage import store_table

KEY_WORDS = 3
ROUNDING = 1e-9


def _numbered_sets(sets: DataFrame) -> DataFrame:
    """(set_key, words): the words of each set as ascending numbers, rare words first."""
    words = sets.select("set_key", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    numbers = store_table(counts.orderBy("n", "word").select("word", F.monotonically_increasing_id().alias("number")), "title-word-numbers")
    return words.join(broadcast_if_bounded(numbers), "word").groupBy("set_key").agg(
        F.array_sort(F.collect_list("number")).alias("words"))


def _similar_sets(sets: DataFrame, threshold: float, min_words: int) -> DataFrame:
    """(key_a, key_b, jaccard): each pair of different sets with a similarity of at least `threshold`, once."""
    def common(size: F.Column | int) -> F.Column:
        return F.ceil(size * F.lit(threshold) - ROUNDING).cast("int")

    # Similar sets have at least this many words in common.
    n = max(1, min(KEY_WORDS, math.ceil(min_words * threshold - ROUNDING)))
    size = F.size("words")
    listed = sets.withColumn("rarest", F.slice("words", F.lit(1), size - common(size) + n)).withColumn(
        "key", F.array().cast("array<bigint>")).withColumn("last", F.lit(-1).cast("bigint"))
    for _ in range(n):
        listed = listed.withColumn("last", F.explode(F.filter("rarest", lambda w: w > F.col("last")))).withColumn(
            "key", F.concat("key", F.array("last")))
    listed = listed.select(F.xxhash64("key").alias("key"), "set_key", "words")

    # Many times larger than the stored sets, so never to be broadcast for their size.
    a, b = listed.alias("a"), listed.hint("merge").alias("b")
    size_a, size_b = F.size("a.words"), F.size("b.words")
    shared = F.array_intersect("a.words", "b.words")
    jaccard = F.size(shared) / (size_a + size_b - F.size(shared))
    return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.set_key") < F.col("b.set_key"))
                  & (F.least(size_a, size_b) >= common(F.greatest(size_a, size_b)))
                  & (jaccard >= threshold) & (F.xxhash64(F.slice(shared, 1, n)) == F.col("a.key"))).select(
        F.col("a.set_key").alias("key_a"), F.col("b.set_key").alias("key_b"), jaccard.alias("jaccard"))


def near_duplicate_titles(videos: DataFrame, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Pairs (video_a < video_b) whose title word sets have Jaccard similarity >= threshold."""
    worded = videos.select("video_id", F.array_sort(title_words("title")).alias("words")).where(
        F.size("words") >= min_words
    )
    # Both are read several times below.
    keyed = store_table(worded.withColumn("set_key", F.unhex(F.md5(F.array_join("words", "\u0001")))), "title-words")
    sets = store_table(keyed.groupBy("set_key").agg(F.first("words").alias("words")), "title-word-sets")
    similar = _similar_sets(store_table(_numbered_sets(sets), "title-numbered-sets"), threshold, min_words)
    # Different sets that are similar, expanded to their videos ...
    members_a = keyed.select(F.col("set_key").alias("key_a"), F.col("video_id").alias("va"))
    members_b = keyed.select(F.col("set_key").alias("key_b"), F.col("video_id").alias("vb"))
    across = similar.join(members_a, "key_a").join(members_b, "key_b").select(
        F.least("va", "vb").alias("video_a"), F.greatest("va", "vb").alias("video_b"), "jaccard"
    )
    # ... and videos sharing one word set, which are identical (similarity 1).
    m1 = keyed.select("set_key", F.col("video_id").alias("va"))
    m2 = keyed.select("set_key", F.col("video_id").alias("vb"))
    within = m1.join(m2, "set_key").where(F.col("va") < F.col("vb")).select(
        F.col("va").alias("video_a"), F.col("vb").alias("video_b"), F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(within)
