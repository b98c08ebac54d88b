"""Document quality by perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters. It
learns from every trusted document.

All counts are rows. Each task counts the n-grams of its documents before
anything is shuffled, so a frequent n-gram costs one row per task. Orders
are built by grouping on the shorter n-gram, and probabilities by joining
n-grams with their contexts and suffixes, each spread over the cluster by
n-gram. The result has one log probability for every n-gram that occurs in
the documents to be judged.

Documents are read once to be scored. Their n-grams are joined with the log
probabilities in two ways, by how frequent an n-gram is. The most frequent
ones, SHARED_NGRAMS at most, make up nearly all of any text; they are
broadcast and added up where the text lies. Each occurrence of the others is
a row that is joined by n-gram on the executors.

A document is kept if its perplexity lies between two quantiles of the
trusted documents of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.batches import store_from_texts
from trendlens.sources.storage import store_table

ORDER = 5
SHARED_NGRAMS = 500_000
# Perplexity is noisy in short texts: they count as if this many characters of
# typical text of their language followed.
TYPICAL_CHARS = 200
LOW_QUANTILE, HIGH_QUANTILE, MARGIN = 0.005, 0.995, 0.25
CHARS_AT_ONCE = 250_000
ROWS_AT_ONCE = 500
HELD_NGRAMS = 600_000  # that a task counts before it passes them on
FILTER_BITS = 1 << 25
# Odd numbers that turn an n-gram's characters into one 64-bit key.
_FACTORS = np.random.default_rng(7).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that few texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _blocks(texts: list[str], order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of whole texts: the first text's position, the lengths, all characters, and the n-grams' keys.

    order - 1 spaces lead each text, so that its first characters have a
    context. Control characters such as line ends count as spaces. keys[i]
    stands for the n-gram that starts at character i.
    """
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHARS_AT_ONCE or i == len(texts) - 1:
            block = texts[first:i + 1]
            lead = " " * (order - 1)
            codes = np.frombuffer((lead + lead.join(block)).encode("utf-32-le"), dtype="<u4").copy()
            codes[codes < 32] = 32
            wide, n = codes.astype(np.uint64), len(codes) - order + 1
            keys = np.zeros(max(n, 0), dtype=np.uint64)
            for j in range(order):
                keys += wide[j:j + len(keys)] * _FACTORS[j]
            yield first, np.array([len(t) for t in block]), codes, keys
            first, size = i + 1, 0


def _text_starts(sizes: np.ndarray, order: int) -> np.ndarray:
    """Where each text's n-grams start; those that reach into the next text's lead come after them."""
    return np.r_[0, np.cumsum(sizes + order - 1)[:-1]].astype(np.int64)


def _own(sizes: np.ndarray, n_keys: int, order: int) -> np.ndarray:
    """Which n-grams end at a character of a text, and not in the spaces between texts."""
    step = np.zeros(n_keys + order, dtype=np.int8)
    starts = _text_starts(sizes, order)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + sizes, -1)
    return np.cumsum(step, dtype=np.int8)[:n_keys] > 0


def ngram_counts(docs: DataFrame, text_col: str, trusted_col: str, order: int = ORDER) -> DataFrame:
    """(ngram, n, n_trusted): how often each n-gram occurs in all texts, and in those marked as trusted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for batch in _in_parts(batches):
            texts, good = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=bool)
            for first, sizes, codes, keys in _blocks([t or "" for t in texts], order):
                own = _own(sizes, len(keys), order)
                trusted = np.repeat(good[first:first + len(sizes)], sizes)
                starts = np.flatnonzero(own)
                kind, kinds = pd.factorize(keys[starts])
                at = np.empty(len(kinds), dtype=np.int64)
                at[kind[::-1]] = starts[::-1]
                found.append((kinds, codes[at[:, None] + np.arange(order)], np.bincount(kind, minlength=len(kinds)),
                              np.bincount(kind[trusted], minlength=len(kinds))))
                if sum(len(f[0]) for f in found) > HELD_NGRAMS:
                    found = [_added_up(found)]
                    if len(found[0][0]) > HELD_NGRAMS // 2:
                        yield _counts_batch(found.pop(), order)
        if found:
            yield _counts_batch(_added_up(found), order)

    return (docs.select(text_col, trusted_col).mapInArrow(run, "ngram string, n bigint, n_trusted bigint")
            .groupBy("ngram").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted")))


def _added_up(found: list[tuple]) -> tuple:
    keys, chars, n, trusted = (np.concatenate(x) for x in zip(*found))
    kind, kinds = pd.factorize(keys)
    at = np.empty(len(kinds), dtype=np.int64)
    at[kind] = np.arange(len(kind))
    return (kinds, chars[at], np.bincount(kind, n, len(kinds)).astype(np.int64),
            np.bincount(kind, trusted, len(kinds)).astype(np.int64))


def _counts_batch(counts: tuple, order: int) -> pa.RecordBatch:
    _, chars, n, trusted = counts
    grams = np.ascontiguousarray(chars, dtype="<u4").view(f"<U{order}").reshape(-1)
    return pa.RecordBatch.from_arrays([pa.array(grams.tolist(), pa.string()), pa.array(n), pa.array(trusted)],
                                      ["ngram", "n", "n_trusted"])


def _discounts(grams: DataFrame) -> tuple[float, float, float]:
    """The three discounts of modified Kneser-Ney smoothing, from the counts of counts."""
    row = grams.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (max(1, x) for x in row)
    y = n1 / (n1 + 2 * n2)
    limits = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.1), k - 0.1) for k, d in enumerate(limits, 1))


def log_probabilities(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(ngram, n, logp) for each n-gram of `counts`, by a model of the trusted ones among them.

    The probability is that of the n-gram's last character after the others.
    Shorter n-grams count once for each character that they follow.
    """
    prefix = F.expr("left(ngram, length(ngram) - 1)")
    suffix = F.expr("substring(ngram, 2)")
    known = {order: counts.where("n_trusted > 0").select("ngram", F.col("n_trusted").alias("n"))}
    asked = {order: counts.select("ngram", F.col("n").alias("n_all"))}
    for size in range(order - 1, 0, -1):
        # Both in one pass: every suffix that is needed, and in how many trusted contexts it occurs.
        longer = asked[size + 1].join(known[size + 1], "ngram", "left")
        both = store_table(longer.groupBy(suffix.alias("ngram")).agg(F.count("n").alias("n")), f"ngrams-{size}")
        asked[size], known[size] = both.select("ngram"), both.where("n > 0")
    kinds = known[1].count() + 1
    lower = None
    for size in range(1, order + 1):
        d1, d2, d3 = _discounts(known[size])
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        contexts = known[size].groupBy(prefix.alias("context")).agg(
            F.sum("n").alias("total"), F.sum(discount).alias("kept_back"))
        p = (asked[size].join(known[size], "ngram", "left").withColumn("context", prefix)
             .join(contexts, "context", "left"))
        seen = F.coalesce((F.col("n") - discount) / F.col("total"), F.lit(0.0))
        rest = F.coalesce(F.col("kept_back") / F.col("total"), F.lit(1.0))
        if lower is None:
            p = p.select(*asked[size].columns, (seen + rest / kinds).alias("p"))
        else:
            below = lower.select(F.col("ngram").alias("suffix"), F.col("p").alias("below"))
            p = p.withColumn("suffix", suffix).join(below, "suffix").select(
                *asked[size].columns, (seen + rest * F.col("below")).alias("p"))
        lower = store_table(p, f"ngram-probabilities-{size}")
    return lower.select("ngram", F.col("n_all").alias("n"), F.ln("p").alias("logp"))


def _keyed(order: int):
    """Replaces each n-gram by the key that `_blocks` gives it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer("".join(batch.column(0).to_pylist()).encode("utf-32-le"), "<u4")
            keys = (codes.reshape(-1, order).astype(np.uint64) * _FACTORS[:order]).sum(axis=1, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(1)], ["key", "logp"])

    return run


def _frequent(logps: DataFrame) -> Column:
    """Which n-grams are the most frequent: those found 2 ** k times or more, for the least k that gives few enough."""
    sizes = logps.groupBy(F.floor(F.log2("n")).alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()
    least, total = 64, 0
    for k, n in sorted(((r["k"], r["n"]) for r in sizes), reverse=True):
        total += n
        if total > SHARED_NGRAMS:
            break
        least = k
    return F.floor(F.log2("n")) >= least


def document_scores(docs: DataFrame, logps: DataFrame, id_cols: list[str], text_col: str = "text",
                    order: int = ORDER) -> DataFrame:
    """(id columns, logp, n_chars): each document's log probability and how many characters it is of."""
    frequent = _frequent(logps)
    table = logps.where(frequent).select("ngram", "logp").mapInArrow(_keyed(order), "key bigint, logp double").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    by_key = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[by_key], table["logp"].to_numpy()[by_key]))
    found = store_from_texts(_frequent_scores(docs, shared, id_cols, text_col, order), "frequent-ngram-scores")

    rare = logps.where(~frequent).select("ngram", "logp").mapInArrow(_keyed(order), "key bigint, rare_logp double")
    others = found.select("row", F.explode("rare").alias("key")).join(rare, "key").groupBy("row").agg(
        F.sum("rare_logp").alias("rare_logp"))
    return found.join(others, "row", "left").select(
        *id_cols, (F.col("logp") + F.coalesce("rare_logp", F.lit(0.0))).alias("logp"), "n_chars")


def _frequent_scores(docs, shared, id_cols, text_col, order) -> DataFrame:
    """(row, id columns, logp, n_chars, rare): the score by the shared n-grams, and the keys of all other n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logps = shared.value
        for batch in _in_parts(batches):
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            total, chars, n_rare = np.zeros(len(texts)), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            others = [np.zeros(0, np.uint64)]
            for first, sizes, _, found in _blocks(texts, order):
                kind, kinds = pd.factorize(found)
                at = np.minimum(np.searchsorted(keys, kinds), max(len(keys) - 1, 0))
                known = keys[at] == kinds if len(keys) else np.zeros(len(kinds), dtype=bool)
                value = np.where(known, logps[at], 0.0) if len(keys) else np.zeros(len(kinds))
                own = _own(sizes, len(found), order)
                rare = own & ~known[kind]
                sums, rares = np.r_[0.0, np.cumsum(np.where(own, value[kind], 0.0))], np.r_[0, np.cumsum(rare)]
                starts, block = _text_starts(sizes, order), slice(first, first + len(sizes))
                total[block] = sums[starts + sizes] - sums[starts]
                n_rare[block] = rares[starts + sizes] - rares[starts]
                chars[block] = sizes
                others.append(found[rare])
            ends = pa.array(np.r_[0, np.cumsum(n_rare)].astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(others).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(total), pa.array(chars), lists], ["row", *id_cols, "logp", "n_chars", "rare"])

    # Several documents may share an id.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *id_cols, text_col)
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in id_cols)
    return rows.mapInArrow(run, f"row bigint, {kinds}, logp double, n_chars bigint, rare array<bigint>")


def _may_be_in(ids: DataFrame):
    """A cheap test of whether an id can be among `ids`: false only if it is not.

    The filter has FILTER_BITS bits whatever the number of ids.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    found = ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")).toArrow()
    words = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    shared = ids.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def test(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy(dtype=np.uint64)
        return pd.Series((shared.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool))

    return test(bit)


def classify_quality(docs: DataFrame, trusted_ids: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, lang, n_chars, perplexity, low, high, kept) for each row of `docs`.

    `docs` has doc_id, text and lang; `trusted_ids` has the doc_id of
    documents whose text is good. perplexity is per character. low and high
    are the limits of the document's language, taken from its trusted
    documents: the LOW_QUANTILE and HIGH_QUANTILE of their perplexity,
    widened by MARGIN. A null language is a language of its own. A language
    without trusted documents takes the limits of all of them; without any
    trusted document there is no model, perplexity is null and everything is
    kept. Empty and null texts have a typical perplexity and are kept.
    """
    trusted = trusted_ids.select(F.col("doc_id").alias("_trusted_id")).where("_trusted_id is not null").distinct()
    rows = docs.select("doc_id", "lang", "text")
    # Only texts that may be trusted are shuffled to find out which are.
    tested = rows.withColumn("maybe", _may_be_in(trusted.select(F.col("_trusted_id").alias("doc_id"))))
    joined = tested.where("maybe").join(trusted, F.col("doc_id") == F.col("_trusted_id"), "left").select(
        "text", F.col("_trusted_id").isNotNull().alias("trusted"))
    marked = tested.where("not maybe").select("text", F.lit(False).alias("trusted")).unionByName(joined)
    counts = store_from_texts(ngram_counts(marked, "text", "trusted", order), "ngrams")
    if counts.where("n_trusted > 0").isEmpty():
        return rows.select("doc_id", "lang", F.lit(0).cast("bigint").alias("n_chars"),
                           *(F.lit(None).cast("double").alias(c) for c in ("perplexity", "low", "high")),
                           F.lit(True).alias("kept"))
    logps = log_probabilities(counts, order)
    scored = store_table(document_scores(rows, logps, ["doc_id", "lang"], order=order), "document-scores")

    good = scored.join(trusted, F.col("doc_id") == F.col("_trusted_id"), "left_semi").where("n_chars > 0")
    typical = good.groupBy("lang").agg((F.sum("logp") / F.sum("n_chars")).alias("typical"))
    overall = good.agg(F.sum("logp") / F.sum("n_chars")).first()[0] or 0.0

    def smoothed(df: DataFrame) -> DataFrame:
        by_lang = typical.withColumnRenamed("lang", "_lang")
        mean = F.coalesce("typical", F.lit(overall))
        return df.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn(
            "log_perplexity", -(F.col("logp") + TYPICAL_CHARS * mean) / (F.col("n_chars") + TYPICAL_CHARS))

    limits = [F.percentile_approx("log_perplexity", q, 10_000) for q in (LOW_QUANTILE, HIGH_QUANTILE)]
    good = smoothed(good)
    by_lang = good.groupBy(F.col("lang").alias("_l")).agg(limits[0].alias("low"), limits[1].alias("high"))
    low_all, high_all = good.agg(*limits).first()
    judged = smoothed(scored).join(by_lang, F.col("lang").eqNullSafe(F.col("_l")), "left")
    low = F.coalesce("low", F.lit(low_all)) - F.log1p(F.lit(MARGIN))
    high = F.coalesce("high", F.lit(high_all)) + F.log1p(F.lit(MARGIN))
    inside = F.col("log_perplexity").between(low, high)
    return judged.select("doc_id", "lang", "n_chars", F.exp("log_perplexity").alias("perplexity"),
                         F.exp(low).alias("low"), F.exp(high).alias("high"),
                         F.coalesce(inside, F.lit(True)).alias("kept"))
