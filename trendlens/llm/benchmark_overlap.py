"""Documents that repeat passages of a benchmark.

A passage counts as repeated where WINDOW consecutive words of an item, or a
shorter item as a whole, stand in a document in the same order.

Every window is a set of shingles, runs of up to SHINGLE words. All of them
must be in a document that holds the window, so one is enough to find the
documents to look at: the rarest. Documents hand on only the places of
shingles that the benchmark has. Counting these ranks the shingles; joined
to each window's rarest one, they give candidates at known places. Bounds on
place and length drop windows that would begin before the text or end after
it, and the shingles at both ends of the window, which cover all its words,
verify the rest.

Words are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.dimension import broadcast_if_bounded
from trendlens.sources.storage import store_table

WINDOW, SHINGLE = 10, 5
BROADCAST_ROWS = 1_000_000  # of one or two numbers each
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DOC = ["doc_id", "text_key"]


def _words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, _CAPITALS, _SMALL), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(words: Column, size: Column) -> Column:
    """(at, run) for every run of `size` words, by the place of its first word from 1."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice(words, at, size).alias("run")))


def _shingles(words: Column, size: Column) -> Column:
    return F.transform(_runs(words, size), lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["run"]).alias("shingle")))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, words): the windows of every item; null texts and texts without words have none."""
    words = items.select("item_id", _words(F.col("text")).alias("all")).where("size(all) > 0")
    size = F.least(F.size("all"), F.lit(window))
    return words.select("item_id", F.explode(_runs(F.col("all"), size)).alias("w")).select(
        "item_id", F.col("w.run").alias("words")).distinct()


def find_passages(docs: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sizes, passages): how many words `docs` have, and where each of `windows` (words) stands in them.

    sizes has (doc_id, text_key, n_words) for every row, passages (doc_id,
    text_key, start, words). text_key is a hash of the text, which tells rows
    with one id apart.
    """
    size = F.least(F.size("words"), F.lit(SHINGLE))
    parts = store_table(windows.select("words").distinct().select("words", size.alias("k"), F.inline(
        _shingles(F.col("words"), size))), "window-shingles")
    # At most SHINGLE lengths, of which most benchmarks have one.
    lengths = [r["k"] for r in parts.select("k").distinct().collect()]
    wanted = broadcast_if_bounded(parts.select("shingle", F.lit(True).alias("wanted")).distinct(), BROADCAST_ROWS)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.coalesce("text", F.lit(""))).alias("all"))
    # Place 0 stands for the document, so that one pass over the texts also counts their words.
    whole = F.array(F.struct(F.lit(0).alias("at"), F.col("text_key").alias("shingle")))
    every = F.concat(whole, *(_shingles(F.col("all"), F.lit(k)) for k in lengths))
    kept = store_table(texts.select(*_DOC, F.size("all").alias("n_words"), F.inline(every)).join(wanted, "shingle", "left")
                       .where("wanted or at = 0").drop("wanted"), "shared-shingles")
    found = kept.where("at > 0")

    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    ranked = parts.join(broadcast_if_bounded(counts, BROADCAST_ROWS), "shingle", "left")
    ends = [F.min_by("shingle", "at").alias("first"), F.max_by("shingle", "at").alias("last"), F.max("at").alias("last_at")]
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")).alias("rarest")
    prefixes = store_table(ranked.groupBy("words").agg(rarest, *ends).where("rarest.n > 0").select(
        "words", F.size("words").alias("length"), "first", "last", "last_at", F.col("rarest.shingle").alias("shingle"),
        (F.col("rarest.at") - 1).alias("offset")), "window-prefixes")
    candidates = (found.join(broadcast_if_bounded(prefixes), "shingle").withColumn("start", F.col("at") - F.col("offset"))
                  .where((F.col("start") >= 1) & (F.col("start") + F.col("length") - 1 <= F.col("n_words"))))

    def standing(rows: DataFrame, shingle: str, at: Column) -> DataFrame:
        there = found.select(*(F.col(c).alias(f"_{c}") for c in [*_DOC, "at", "shingle"]))
        return rows.join(there, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
                         & (F.col("_at") == at) & (F.col("_shingle") == F.col(shingle)), "left_semi")

    verified = standing(standing(candidates, "first", F.col("start")), "last", F.col("start") + F.col("last_at") - 1)
    return kept.where("at = 0").select(*_DOC, "n_words"), verified.select(*_DOC, "start", "words").distinct()


def mark_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document of (doc_id, text) stands in `items` (item_id, text) too.

    Returns for every row doc_id, n_words, n_hit (words inside any repeated
    window), item_ids (items with repeated windows, in the order of their
    text form; items without an id are not named) and contaminated. Null and
    empty texts have no words and repeat nothing. Rows with equal id and text
    get equal results.
    """
    windows = store_table(item_windows(items, window), "item-windows")
    sizes, passages = find_passages(docs, windows)
    passages = store_table(passages, "passages")
    words = passages.select(*_DOC, F.explode(F.sequence("start", F.col("start") + F.size("words") - 1)).alias("at"))
    hits = words.distinct().groupBy(*_DOC).agg(F.count(F.lit(1)).alias("n_hit"))
    named = windows.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "words")
    ids = passages.select(*_DOC, "words").join(broadcast_if_bounded(named), "words").groupBy(*_DOC).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    same = [F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t"))]
    hits, ids = (store_table(x.withColumnsRenamed({"doc_id": "d", "text_key": "t"}), "overlap") for x in (hits, ids))
    joined = sizes.join(hits, same, "left").drop("d", "t").join(ids, same, "left").drop("d", "t")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return joined.select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), n_hit.alias("n_hit"),
                         F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                         (n_hit > 0).alias("contaminated"))
