"""Tag-word frequencies, word-cloud weights, co-occurrence and tf-idf.

Words are made per row inside each task (no corpus-wide string is ever
built), stop words are removed with a broadcast anti join, and counting is
a `groupBy` whose partial aggregation absorbs hot words before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.text import MIN_TERM_LENGTH, letter_runs, tag_words
from trendlens.operators.dimension import broadcast_if_bounded
from trendlens.sources.storage import cut_lineage


def stop_word_set(stop_terms: DataFrame) -> DataFrame:
    """Stop words lower-cased and split like tag words (don't stops don and t)."""
    return (
        stop_terms.select(F.explode(letter_runs("term")).alias("term"))
        .distinct()
    )


def video_terms(df: DataFrame, keys: list[str], stop_terms: DataFrame,
                tags: str = "tags") -> DataFrame:
    """One row per word occurrence: `keys` plus term, after all word rules."""
    words = df.select(*keys, F.explode(tag_words(tags)).alias("term"))
    words = words.where(F.length("term") >= MIN_TERM_LENGTH)
    stops = broadcast_if_bounded(stop_word_set(stop_terms))
    return words.join(stops, "term", "left_anti")


def term_frequencies(terms: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Occurrences of each term (per `keys` group); repeats in one video all count."""
    return terms.groupBy(*(keys or []), "term").agg(F.count(F.lit(1)).alias("n"))


def tag_term_counts(videos: DataFrame, stop_terms: DataFrame) -> DataFrame:
    return term_frequencies(video_terms(videos, [], stop_terms))


def top_term_weights(frequencies: DataFrame, k: int = 3000) -> DataFrame:
    """The k commonest terms, ties by smaller term; weight is n over the largest n.

    Planned as a distributed top-k; the rank and weight windows then see at
    most k rows.
    """
    order = [F.col("n").desc(), F.col("term").asc()]
    best = frequencies.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(
        F.row_number().over(w).alias("rank"),
        "term",
        "n",
        (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"),
    )


def tag_cloud_weights(videos: DataFrame, stop_terms: DataFrame, k: int = 3000) -> DataFrame:
    return top_term_weights(tag_term_counts(videos, stop_terms), k)


def category_tag_cloud(videos: DataFrame, stop_terms: DataFrame, category: str = "Comedy",
                       k: int = 3000) -> DataFrame:
    """Word-cloud weights over the videos of one category title."""
    subset = videos.where(F.col("category") == F.lit(category))
    return top_term_weights(tag_term_counts(subset, stop_terms), k)


def country_tag_term_counts(country_videos: DataFrame, stop_terms: DataFrame) -> DataFrame:
    return term_frequencies(video_terms(country_videos, ["country"], stop_terms), ["country"])


def tag_pair_counts(videos: DataFrame, stop_terms: DataFrame, min_videos: int = 5) -> DataFrame:
    """Unordered pairs of different words found together in at least `min_videos` videos.

    A pair can only reach `min_videos` if both of its words do, so words in
    fewer videos are dropped first; pairs are then generated within each
    video's own (bounded) word set with array functions and counted with a
    partially aggregated `groupBy`.
    """
    # The distinct (video, word) set feeds both the word filter and the pairs,
    # so it is checkpointed once instead of rebuilding the video table twice.
    occ = cut_lineage(video_terms(videos, ["video_id"], stop_terms).distinct())
    frequent = (
        occ.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        .where(F.col("df") >= min_videos).select("term")
    )
    kept = occ.join(broadcast_if_bounded(frequent, 1_000_000), "term", "left_semi")
    sets = kept.groupBy("video_id").agg(F.array_sort(F.collect_list("term")).alias("w"))
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("w") - 1, F.lit(1))),
        lambda i: F.transform(
            F.slice("w", i + 1, F.greatest(F.size("w") - i, F.lit(1))),
            lambda b: F.struct(F.element_at("w", i).alias("term_a"), b.alias("term_b")),
        ),
    ))
    exploded = sets.where(F.size("w") >= 2).select(F.inline(pairs))
    return (
        exploded.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("n_videos"))
        .where(F.col("n_videos") >= min_videos)
    )


def category_distinctive_terms(videos: DataFrame, stop_terms: DataFrame, k: int = 20) -> DataFrame:
    """Per category, the k tag words with the highest tf-idf, ties by smaller term.

    tf is the term's share of the category's word occurrences; idf is
    ln(C / df) with df the number of categories using the term and C the
    number of categories with any word. Terms with score 0 are left out.
    """
    # Per-category counts are read three times below; checkpoint them once.
    counts = cut_lineage(term_frequencies(video_terms(videos, ["category"], stop_terms), ["category"]))
    totals = counts.groupBy("category").agg(F.sum("n").alias("total"))
    dfs = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_categories = totals.select(F.count(F.lit(1))).scalar()
    scored = (
        counts.join(broadcast_if_bounded(totals), "category")
        .join(dfs, "term")
        .withColumn("score", (F.col("n") / F.col("total")) * F.ln(n_categories / F.col("df")))
        .where(F.col("score") > 0)
    )
    w = Window.partitionBy("category").orderBy(F.col("score").desc(), F.col("term").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "rank", "term", "score")
    )
