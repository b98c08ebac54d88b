"""Repairing raw snapshot rows that preparation would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.dimension import broadcast_if_bounded
from trendlens.sources.tables import RAW_COLUMNS

FILLED = ["title", "channel_title", "category_id", "publish_time", "tags", "thumbnail_link"]
_DELIVERY = r"\A[A-Z]{2}/(20[0-9]{2}-[0-9]{2}-[0-9]{2})(?:\.resend)?\.csv\z"


def repair_snapshots(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every raw row, with its trending day taken from its file's name and missing texts from the video's other rows.

    A category id is missing if its country gives it no title. The value that
    arrived last for the video in the same country fills a gap, the smallest
    of several; without one the gap stays. `repaired` names the columns that
    changed. Repairing the result changes nothing.

    Only rows with a gap are shuffled; the others need no value from elsewhere.
    """
    titled = lookup.where("category is not null").select("country", F.col("category_id").alias("_id")).distinct()
    rows = raw.select(*RAW_COLUMNS).withColumn("_id", F.trim("category_id")).join(
        broadcast_if_bounded(titled.withColumn("_known", F.lit(True))), ["country", "_id"], "left")
    present = {c: F.col(c) for c in FILLED} | {"category_id": F.when(F.col("_known"), F.col("_id"))}

    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("ingest_ts")
    latest = [F.min(F.when(value.isNotNull(), F.struct(age.isNull().alias("undated"), age.alias("age"), value.alias("value"))))
              .alias(f"_{c}") for c, value in present.items()]
    keys = ["country", "video_id"]
    known = rows.groupBy(*keys).agg(*latest).select(*keys, *(F.col(f"_{c}.value").alias(f"_{c}") for c in FILLED))
    gap = F.array_contains(F.array(*(value.isNull() for value in present.values())), True)
    filled = rows.where(~gap).unionByName(rows.where(gap).join(known, keys, "left"), allowMissingColumns=True)

    day = F.regexp_extract("source_file", _DELIVERY, 1).try_cast("date")
    repaired = {c: F.coalesce(value, F.col(f"_{c}"), F.col("_id" if c == "category_id" else c))
                for c, value in present.items()}
    repaired["trending_date"] = F.coalesce(F.date_format(day, "yy.dd.MM"), "trending_date")
    changed = [F.when(~repaired[c].eqNullSafe(F.col(c)), F.lit(c)) for c in RAW_COLUMNS if c in repaired]
    return filled.select(*(repaired.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS),
                         F.array_compact(F.array(*changed)).alias("repaired"))
