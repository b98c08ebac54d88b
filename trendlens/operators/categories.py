"""The per-country category dimension and its use on snapshot rows.

Category documents arrive nested: one document per country holding an
array of items, each with an id and a snippet carrying the title. The
dimension is flattened with a generator (no positional join is needed, so
the nth id always stays beside the nth title) and then joined to snapshot
rows by (country, category_id). Titles are not unique across ids, and ids
may be missing or titled differently per country, so the key is always the
pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.dimension import broadcast_if_bounded


def load_category_lookup(docs: DataFrame) -> DataFrame:
    """One row per item of each country's document.

    Columns: country, category_id, category (the snippet title, null when
    the item has no snippet or title), assignable. Text is kept exactly;
    repeated ids stay repeated; an empty or null item list gives no rows.
    """
    item = F.col("item")
    return docs.select("country", F.explode("items").alias("item")).select(
        "country",
        item["id"].alias("category_id"),
        item["snippet"]["title"].alias("category"),
        item["snippet"]["assignable"].alias("assignable"),
    )


def category_coverage(docs: DataFrame) -> DataFrame:
    """Per category id: which countries list it, under which titles.

    Columns: category_id, n_countries, titles (distinct non-null titles,
    sorted), countries_missing (countries with a document that do not list
    the id), null_title_countries (countries listing it without a title),
    shared_title (one of its titles also names another id somewhere).
    """
    lookup = load_category_lookup(docs)
    all_countries = docs.select(F.array_sort(F.collect_set("country"))).scalar()

    shared = (
        lookup.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.countDistinct("category_id").alias("n_ids"))
        .where("n_ids > 1")
        .select("category", F.lit(True).alias("is_shared"))
    )
    flagged = lookup.join(shared, "category", "left")

    per_id = flagged.groupBy("category_id").agg(
        F.array_sort(F.collect_set("country")).alias("listed_in"),
        F.array_sort(F.collect_set("category")).alias("titles"),
        F.array_sort(F.collect_set(F.when(F.col("category").isNull(), F.col("country")))).alias(
            "null_title_countries"
        ),
        F.coalesce(F.bool_or("is_shared"), F.lit(False)).alias("shared_title"),
    )
    return per_id.select(
        "category_id",
        F.size("listed_in").cast("bigint").alias("n_countries"),
        "titles",
        F.array_except(all_countries, F.col("listed_in")).alias("countries_missing"),
        "null_title_countries",
        "shared_title",
    )


def attach_category(snapshots: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-joins each snapshot row to its own country's lookup rows.

    A row matching k lookup rows yields k rows; an unmatched row keeps a
    null category. The lookup is a few dozen rows per country, so it is
    broadcast after a size check and the snapshot side never shuffles.
    """
    dim = lookup.select("country", "category_id", "category")
    return snapshots.join(broadcast_if_bounded(dim), ["country", "category_id"], "left")


def unknown_category_rows(snapshots: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw rows whose category id is absent from their own country's lookup.

    One row per (country, category_id text) with at least one such row:
    n_rows (repeats counted), n_videos (distinct video ids) and
    in_other_country (another country's lookup lists that exact id).
    """
    keys = broadcast_if_bounded(lookup.select("country", "category_id").distinct())
    known_ids = broadcast_if_bounded(
        lookup.select("category_id").distinct().withColumn("listed", F.lit(True))
    )
    unknown = snapshots.where(F.col("category_id").isNotNull()).join(
        keys, ["country", "category_id"], "left_anti"
    )
    return (
        unknown.groupBy("country", "category_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("video_id").alias("n_videos"),
        )
        .join(known_ids, "category_id", "left")
        .select(
            "country",
            "category_id",
            "n_rows",
            "n_videos",
            F.coalesce(F.col("listed"), F.lit(False)).alias("in_other_country"),
        )
    )
