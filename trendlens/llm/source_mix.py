"""Mixing sources to target weights, by whole copies of documents.

A source whose target is r times its size takes each of its documents r
times on average: floor(r) copies, and one more with probability r - floor(r).
Pivotal rounding settles those probabilities without leaving the total to
chance. Two documents of a source trade words: one becomes likelier by as
many words as the other loses, in a random direction, until one of them is
settled. Each document keeps its probability, and the source its words.

Trades run in a tree. Documents are dealt into groups of about GROUP; each
group settles all but one, and these go on to the next level, until a source
has a single open document, which is rounded to the nearer end. So a source
misses its target by at most half of one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.ordering import with_global_position
from trendlens.sources.storage import store_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
GROUP = 64
# A word starts at each character that follows white space or nothing.
_WORD_START = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds `target` to (source, source_size).

    Sources in code point order, null last, take the weights in turn and
    share the sum of all sizes by them. A target stops at max_repeats times
    its source's size; what is over is shared out again among the others.
    """
    order = [F.col("source").asc_nulls_last()]
    place = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = store_table(with_global_position(sizes, order).select(
        "source", "source_size", place.cast("double").alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("most")), "mix-sources")
    total, share = rows.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        capped = F.col("most") < F.col("weight") * share
        full, open_weight = rows.agg(F.sum(F.when(capped, F.col("most"))), F.sum(F.when(~capped, F.col("weight")))).first()
        again = (total - (full or 0.0)) / open_weight if open_weight else share
        if again <= share:
            break
        share = again
    return rows.select("source", "source_size", F.least("most", F.col("weight") * share).alias("target"))


def _unit(doc: Column, chance: Column) -> Column:
    return F.struct(doc["key"].alias("key"), doc["row"].alias("row"), doc["words"].alias("words"), chance.alias("chance"))


def _trade(state: Column, other: Column, seed: int) -> Column:
    """Trades words between the open document and the next one until one of them is settled."""
    one = state["open"]
    a, b = one["chance"] * one["words"], other["chance"] * other["words"]
    room_a, room_b = one["words"] - a, other["words"] - b
    up, down = F.least(room_a, b), F.least(a, room_b)  # words that `one` can gain and lose
    draw = F.pmod(F.xxhash64(one["key"], other["key"], F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rises = draw * (up + down) < down

    def outcome(settled: Column, copies: int, still: Column, chance: Column) -> Column:
        done = F.array(F.struct(settled["row"].alias("row"), F.lit(copies).alias("extra")))
        return F.struct(_unit(still, F.least(F.greatest(chance, F.lit(0.0)), F.lit(1.0))).alias("open"),
                        F.concat(state["done"], done).alias("done"))

    return (F.when(rises & (room_a <= b), outcome(one, 1, other, (b - room_a) / other["words"]))
            .when(rises, outcome(other, 0, one, (a + b) / one["words"]))
            .when(a <= room_b, outcome(one, 0, other, (b + a) / other["words"]))
            .otherwise(outcome(other, 1, one, (a - room_b) / one["words"])))


def _settle(units: DataFrame, seed: int) -> DataFrame:
    """(row, extra): whether each unit (source, row, key, words > 0, 0 < chance < 1) gets one more copy."""
    key = F.xxhash64("key", F.lit(seed))
    most = units.groupBy("source").count().agg(F.max("count")).first()[0]
    if not most:
        return units.select("row", F.lit(0).alias("extra"))
    groups = -(-most // GROUP)
    state = units.select("source", F.pmod(F.xxhash64(key), F.lit(groups)).alias("group"), F.struct(
        key.alias("key"), "row", F.col("words").cast("double").alias("words"), "chance").alias("unit"))
    settled = None
    while True:
        # Groups hold about GROUP units, as keys are dealt evenly.
        docs = F.array_sort(F.collect_list("unit"))
        start = F.struct(F.col("units")[0].alias("open"),
                         F.array().cast("array<struct<row:bigint,extra:int>>").alias("done"))
        rest = F.slice("units", F.lit(2), F.greatest(F.size("units") - 1, F.lit(0)))
        level = store_table(
            state.groupBy("source", "group").agg(docs.alias("units"))
            .select("source", "group", F.aggregate(rest, start, lambda s, x: _trade(s, x, seed)).alias("state")),
            "mix-level")
        done = level.select(F.inline("state.done"))
        settled = done if settled is None else settled.unionByName(done)
        if groups == 1:
            last = level.select("state.open.row", F.round("state.open.chance").cast("int").alias("extra"))
            return settled.unionByName(last)
        groups = -(-groups // GROUP)
        state = level.select("source", F.pmod("group", F.lit(groups)).alias("group"), F.col("state.open").alias("unit"))


def _nth() -> Column:
    """Numbers the rows that are equal in all keys."""
    return F.row_number().over(Window.partitionBy("source", "doc_id", "text_key").orderBy("text_key"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document of (doc_id, source, text).

    Returns doc_id, source, text_key (a hash of the text), nth (from 1 among
    rows equal in all of these), size (words split at ASCII white space, 0 for
    a null text), source_size, target (both of the source, in words) and
    copies. The same rows always give the same mix. Rows are taken one by one,
    also if they share an id or have none. Documents without words take no
    part in the trades.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_START)), F.lit(0)).cast("bigint")
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"))
    rows = store_table(rows.withColumns({"nth": _nth(), "row": F.monotonically_increasing_id()}), "mix-sizes")
    targets = store_table(source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    of = targets.select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"))
    rows = rows.join(of, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    units = rows.select("source", "row", F.xxhash64("doc_id", "text_key", "nth").alias("key"), F.col("size").alias("words"),
                        (F.col("rate") - F.floor("rate")).alias("chance")).where("words > 0 and chance > 0")
    joined = rows.join(_settle(store_table(units, "mix-units"), seed), "row", "left")
    copies = F.floor("rate").cast("int") + F.coalesce("extra", F.lit(0))
    return joined.select("doc_id", "source", "text_key", "nth", "size", "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of `docs`, each as often as `mix` takes it; `mix` is read several times and should be stored."""
    keys = ["source", "doc_id", "text_key"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "source", "doc_id",
                       F.xxhash64("text").alias("text_key"))

    def same(right: DataFrame, *more: str) -> tuple[DataFrame, Column]:
        right = right.withColumnsRenamed({k: f"_{k}" for k in (*keys, *more)})
        return right, reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, *more)))

    repeated = mix.where("nth = 2").select(*keys)
    if repeated.isEmpty():
        taken = rows.join(*same(mix.where("copies > 0").select(*keys, "copies")))
    else:
        # Only rows that are equal in all keys have to be numbered.
        single = rows.join(*same(repeated), "left_anti").join(*same(mix.where("nth = 1 and copies > 0").select(*keys, "copies")))
        several = rows.join(*same(repeated), "left_semi").withColumn("nth", _nth()).join(
            *same(mix.where("copies > 0").select(*keys, "nth", "copies"), "nth"))
        taken = single.select("_row", "copies").unionByName(several.select("_row", "copies"))
    again = taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_nth"))
    return again.select(*(F.col(f"_row.`{c}`").alias(c) for c in docs.columns))
