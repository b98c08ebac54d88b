"""The six answers as they stood at the end of each month of loading.

The video table is not built again for every month. A video's row is stored
once for each time it changed, with the months it was valid in. Counts are
added up per such period before they are spread over its months, so their
cost grows with the changes and not with the months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators import analysis as A
from trendlens.operators.latest import video_table_changes
from trendlens.operators.prepare import prepare_snapshots
from trendlens.operators.terms import video_terms
from trendlens.sources.storage import store_table

PERIOD = ["since", "until"]


def _months(first, last):
    return F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")


def _monthly_counts(rows: DataFrame, column: str) -> DataFrame:
    """(month, item, value): the rows valid in each month, by `column`."""
    periods = rows.groupBy(*PERIOD, F.col(column).cast("string").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    return periods.select(_months(*PERIOD), "item", "n").groupBy("month", "item").agg(F.sum("n").alias("value"))


def report_history(raw: DataFrame, lookup: DataFrame, stop_terms: DataFrame, k_terms: int = 3000) -> DataFrame:
    """(month, answer, item, value): the report over all rows loaded by the end of each month.

    Months run from the first load to the last. One without loads repeats the
    answers of the month before. Rows without a load time are left out.
    """
    month = F.trunc(F.to_date("ingest_ts"), "month")
    first, last = raw.agg(F.min(month), F.max(month)).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    changes = video_table_changes(prepare_snapshots(raw, lookup, [month.alias("load_date")]))
    next_change = F.lead("load_date").over(Window.partitionBy("video_id").orderBy("load_date"))
    versions = store_table(changes.select(
        F.col("load_date").alias("since"), F.coalesce(F.add_months(next_change, -1), last).alias("until"),
        "video_id", "category", "publish_hour", "tags", *A.ENGAGEMENT_MEASURES), "video-table-versions")

    monthly = versions.select(_months(*PERIOD), "video_id", *A.ENGAGEMENT_MEASURES)
    pairs = [F.struct(F.lit(f"{x},{y}").alias("item")) for x in A.ENGAGEMENT_MEASURES for y in A.ENGAGEMENT_MEASURES]
    every_pair = raw.sparkSession.range(1).select(_months(first, last)).select("month", F.inline(F.array(*pairs)))
    found = A.correlation_matrix(monthly, group_by=["month"]).select(
        "month", F.concat_ws(",", "col_x", "col_y").alias("item"), F.col("r").alias("value"))

    terms = _monthly_counts(video_terms(versions, PERIOD, stop_terms), "term")
    by_month = Window.partitionBy("month")
    common = terms.withColumn("_rank", F.row_number().over(by_month.orderBy(F.col("value").desc(), "item"))).where(
        F.col("_rank") <= k_terms)
    answers = {
        "engagement_correlation": every_pair.join(found, ["month", "item"], "left"),
        "category_video_counts": _monthly_counts(versions, "category"),
        "publish_hour_counts": _monthly_counts(versions, "publish_hour"),
        "tag_cloud_weights": common.withColumn("value", F.col("value") / F.max("value").over(by_month)),
    }
    for name, measure in (("top_like_ratio_videos", "likes_ratio"), ("top_viewed_videos", "views")):
        answers[name] = A.top_per_group(monthly, ["month"], measure, [measure]).select(
            "month", F.col("video_id").alias("item"), F.col(measure).alias("value"))
    return reduce(DataFrame.unionByName, (
        df.select("month", F.lit(name).alias("answer"), "item", F.col("value").cast("double").alias("value"))
        for name, df in answers.items()))
