"""How text filters interact: what each one removes, depending on which ran before it.

Every filter has a table of the ids that fail it. A document that fails a
filter is removed by it unless an earlier filter has failed it too, so joins
of these tables answer the audit: left anti against the tables of the filters
before it gives what a filter removes, left semi what was gone already. What
ran before counts only as a set, so five filters need 16 sets each, not 120
orders.

Passing documents take no part in the joins. Both sides are dealt out by
document, and the sets are unfolded after that, within the join's tasks.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.sources.storage import new_folder, store_table

_SPACE = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of four common filters, by a letter each; a null text counts as empty.

    A: under 200 words. B: under half of the words are distinct. C: over 2%
    of the characters are capitals A-Z. D: holds one of # $ % & * |.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failing_ids(docs: DataFrame, filters: dict[str, Column], repeats: str | None = "E", id_col: str = "doc_id",
                text_col: str = "text", part_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """(documents, failures) of the filters over `docs`.

    documents has a row number `doc` for each row of `docs`, its id and its
    part (null counts as ""). failures has (filter, doc, id, part) for each
    filter that a row fails, stored as one table per filter. `repeats` names
    one more filter, which fails rows whose text also belongs to a smaller id;
    null texts count as empty, and rows without an id are neither copies nor
    originals.
    """
    conditions = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in filters.items())))
    judged = store_table(docs.select(
        F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        conditions.alias("fails"), F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("digest")), "judged")
    failures = judged.select(F.explode("fails").alias("filter"), "doc", "id", "part")
    if repeats:
        # The id is part of the key, so a text with very many copies is no large group.
        originals = judged.where("id is not null").groupBy("digest").agg(F.min("id").alias("id"))
        copies = judged.where("id is not null").join(originals, ["digest", "id"], "left_anti")
        failures = failures.unionByName(copies.select(F.lit(repeats).alias("filter"), "doc", "id", "part"))
    path = new_folder(docs.sparkSession, "failing-ids")
    failures.write.partitionBy("filter").parquet(path)
    stored = docs.sparkSession.read.schema(failures.schema).parquet(path)
    return judged.select("doc", "id", "part"), stored


def survivors(documents: DataFrame, failures: DataFrame, before: str) -> DataFrame:
    """The rows of `documents` that pass all filters named in `before`."""
    return documents.join(failures.where(F.col("filter").isin(*before)), "doc", "left_anti")


def _sets_before(names: str) -> Column:
    """For the column `filter`: every set of the other filters, each as a string of letters in order."""
    sets = ["".join(s) for n in range(len(names)) for s in combinations(names, n)]
    return F.filter(F.array(*map(F.lit, sets)), lambda before: F.instr(before, F.col("filter")) == 0)


def filter_interactions(failures: DataFrame, labels: DataFrame, names: str, id_col: str = "doc_id") -> DataFrame:
    """What each filter does after each set of others: part, before, filter, removed, redundant, good_lost, toxic_lost.

    `labels` has quality and toxic, 1 or else, by id; an id with several
    labels counts as good or toxic if any says so. Combinations in which no
    row fails the filter are missing.
    """
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    good, toxic = (F.coalesce(F.col(c), F.lit(False)).cast("bigint") for c in ("good", "toxic"))
    failed = store_table(failures.join(marks, "id", "left").select(
        "doc", "part", "filter", good.alias("good"), toxic.alias("toxic")), "labelled-failures")
    reached = (failed.repartition(F.col("doc")).withColumn("before", F.explode(_sets_before(names))).alias("now"))
    earlier = failed.select("doc", "filter").alias("earlier")
    failed_before = (F.col("now.doc") == F.col("earlier.doc")) & (F.instr("now.before", F.col("earlier.filter")) > 0)
    keys, none = ["part", "before", "filter"], F.lit(0).cast("bigint")
    removed = reached.join(earlier, failed_before, "left_anti").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"))
    redundant = reached.join(earlier, failed_before, "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("redundant"))
    both = removed.withColumn("redundant", none).unionByName(redundant.withColumns(
        {"removed": none, "good_lost": none, "toxic_lost": none}))
    return both.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("removed", "redundant", "good_lost", "toxic_lost")))


def audit_orders(documents: DataFrame, interactions: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    kept counts the part's documents after the step. unique_fails are those
    that no other filter fails. shapley adds up what the step's filter removes
    in all orders, so it shares the removals out fairly between the filters.
    """
    orders = ["".join(p) for p in permutations(names)]
    order = F.col("filter_order")
    parts = store_table(documents.groupBy("part").agg(F.count(F.lit(1)).alias("n_docs")), "parts")
    steps = (parts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
             .withColumn("filter", order.substr(F.col("step"), F.lit(1)))
             .withColumn("before", F.array_join(F.array_sort(F.split(
                 order.substr(F.lit(1), F.col("step") - 1), "")), "")))
    interactions = store_table(interactions, "filter-interactions")
    alone = interactions.where(F.length("before") == len(names) - 1).select(
        "part", "filter", F.col("removed").alias("unique_fails"))
    found = steps.join(interactions, ["part", "before", "filter"], "left").join(alone, ["part", "filter"], "left").fillna(0)
    found = store_table(found, "filter-steps")
    shapley = found.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")  # as many rows as there are filters
    return (found.withColumn("kept", F.col("n_docs") - F.sum("removed").over(so_far)).join(shapley, ["part", "filter"])
            .select("part", "filter_order", F.col("step").cast("int").alias("step"), "kept", "removed", "redundant",
                    "unique_fails", "good_lost", "toxic_lost", "shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None,
                  repeats: str | None = "E", id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """The full audit of `filters` (by default `text_filters`) and of repeated texts, in every order.

    Filters are named by one letter each. An empty table gives no rows; extra
    columns play no part.
    """
    filters = filters or text_filters(F.col(text_col))
    names = "".join(sorted([*filters, *([repeats] if repeats else [])]))
    documents, failures = failing_ids(docs, filters, repeats, id_col, text_col, part_col)
    return audit_orders(documents, filter_interactions(failures, labels, names, id_col), names)
