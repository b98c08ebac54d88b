"""Removing site boilerplate: lines that a large share of a site's pages repeat.

For each site, the pages that contain a line are divided by all pages of the
site; lines clearly over `max_ratio` go. "Clearly" is two standard
deviations of what that ratio would give by chance, and a line of one page
never goes, so the same rule holds for sites of any size. The ratio is low
because a site may hold several languages and sections, and a footer then
stands on the pages of only one of them.

Copies of a text are no evidence of boilerplate. Exact copies count as one
page. Near copies are found by what they share: if over COPIED_TEXT of a page is
lines that are frequent on its site, the page is a version of a text that the
site repeats. Such pages are left out when lines are counted for the verdict,
so an article stays however often it was published again, while a footer on
it goes if it also stands on pages with a text of their own.

Lines travel as 64-bit hashes. A frequent line takes up at least max_ratio of
the site's pages, so a site has at most (lines per page / max_ratio) of them,
and its list stays short however large the site is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.sources.storage import store_table

MAX_RATIO = 0.01
DEVIATIONS = 2
COPIED_TEXT = 0.75


def _key(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _lines(text: Column) -> Column:
    """(line, chars): hash and length of each line; lines differ only if they do so beyond white space at their ends."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.xxhash64(_key(line)).alias("line"), F.length(_key(line)).alias("chars")))


def _frequent(pages: DataFrame, lines: Column, max_ratio: float) -> DataFrame:
    """(of, frequent): per site, the lines of `lines` that clearly more than max_ratio of `pages` contain."""
    totals = pages.groupBy(F.col("site").alias("of")).agg(F.count(F.lit(1)).alias("pages"))
    counts = pages.select("site", F.explode(lines).alias("x")).where("x.chars > 0").groupBy("site", "x.line").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1")
    expected = F.col("pages") * max_ratio
    return (counts.join(totals, F.col("site").eqNullSafe(F.col("of")))
            .where(F.col("n") - 1 > expected + DEVIATIONS * F.sqrt(expected))
            .groupBy("of").agg(F.collect_list("line").alias("frequent")))


def site_boilerplate(docs: DataFrame, site_col: str, text_col: str, max_ratio: float = MAX_RATIO) -> DataFrame:
    """(site, boilerplate): the hashes of each site's boilerplate lines; sites without any are missing."""
    pages = docs.select(F.col(site_col).alias("site"), F.col(text_col).alias("text")).where("text is not null")
    # One row per different page, however many copies there are.
    pages = store_table(
        pages.select("site", F.xxhash64("text").alias("page"), F.array_distinct(_lines(F.col("text"))).alias("lines"))
        .groupBy("site", "page").agg(F.first("lines").alias("lines")), "site-lines")
    shared = store_table(_frequent(pages, F.col("lines"), max_ratio), "frequent-lines")
    known = pages.join(shared, F.col("site").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "again", F.filter("lines", lambda x: F.array_contains("frequent", x.line)))

    def chars(lines: str) -> Column:
        return F.aggregate(lines, F.lit(0).cast("bigint"), lambda total, x: total + x.chars)

    own = known.where(F.col("again").isNull() | (chars("again") <= COPIED_TEXT * chars("lines")))
    return _frequent(own.select("site", "again"), F.col("again"), max_ratio).select(
        F.col("of").alias("site"), F.col("frequent").alias("boilerplate"))


def drop_site_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                          max_ratio: float = MAX_RATIO) -> DataFrame:
    """`docs` with boilerplate lines cut from `text_col`, and the number of lines cut in `lines_dropped`.

    All rows and all other columns stay as they are, except that an existing
    column lines_dropped is replaced. Null texts stay null; a null site is a
    site of its own. A text may end up empty.
    """
    found = store_table(site_boilerplate(docs, site_col, text_col, max_ratio), "site-boilerplate")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = rows.join(found, F.col(f"row.`{site_col}`").eqNullSafe(F.col("site")), "left")
    text = F.col(f"row.`{text_col}`")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("boilerplate", F.xxhash64(_key(line))))
    joined = joined.withColumn("kept", F.when(F.col("boilerplate").isNull(), lines).otherwise(kept))
    dropped = F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("lines_dropped")
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
               for c in docs.columns if c != "lines_dropped"]
    return joined.select(*columns, F.when(text.isNull(), 0).otherwise(dropped).alias("lines_dropped"))
