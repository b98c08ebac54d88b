"""Global positions and exact order statistics without a single-task window.

An unpartitioned `row_number()` window moves every row into one task, and
`percentile` keeps a whole group's values in one task's memory. Both break
when one group holds a third of the data. Here a global sort range-partitions
the rows (a hot group is split across many tasks), the sorted result is
checkpointed so its partitioning is fixed, and each row's global position
is its index within its partition plus the row count of all earlier
partitions; running totals are found in the same way. Only the per-partition counts, one row per partition, are
combined with a small window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.dimension import broadcast_if_bounded
from trendlens.sources.storage import cut_lineage

_LOCAL_INDEX_MASK = (1 << 33) - 1


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds `name`: 1-based position of each row under `order`, without gaps.

    `order` should be total (end with a unique key) for a deterministic result.
    """
    ordered = cut_lineage(df.orderBy(*order))
    tagged = ordered.withColumns({
        "_pid": F.spark_partition_id(),
        "_local": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_INDEX_MASK)),
    })
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_pid", "_local", "_offset")
    )


def with_running_total(df: DataFrame, order: list[Column], n: str, name: str = "upto") -> DataFrame:
    """Adds `name`: the sum of `n` over all rows up to and including each row under `order`, which should be total."""
    tagged = cut_lineage(df.orderBy(*order)).withColumns({
        "_pid": F.spark_partition_id(), "_local": F.monotonically_increasing_id()})
    totals = tagged.groupBy("_pid").agg(F.sum(n).alias("_n"))
    before = totals.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_before"))
    # The sort has made the partitions of about equal size.
    within = F.sum(n).over(Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0))
    return tagged.withColumn(name, within).join(F.broadcast(before), "_pid").withColumn(
        name, F.col(name) + F.col("_before")).drop("_pid", "_local", "_before")


def exact_medians(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact median of `value` per `keys` group, over non-null values.

    For an even count the median is the mean of the two middle values.
    Returns one row per group with at least one non-null value: keys, name.
    Equal values are counted before anything is sorted, so a value that most
    rows share is one row per task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc()]
    placed = with_running_total(counts, order, "_n", "_upto")
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    bounds = broadcast_if_bounded(placed.groupBy(*keys).agg(
        F.min(F.col("_upto") - F.col("_n")).alias("_start"), F.sum("_n").alias("_size")).withColumnsRenamed(renamed))
    upto = F.col("_upto") - F.col("_start")
    # Middle ranks (1-based within the group): floor((n+1)/2) and ceil((n+1)/2).
    middle = [F.floor((F.col("_size") + 1) / 2), F.ceil((F.col("_size") + 1) / 2)]
    times = sum(((rank > upto - F.col("_n")) & (rank <= upto)).cast("int") for rank in middle)
    picked = placed.join(bounds, [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()]).select(
        *keys, value, times.alias("_times")).where("_times > 0")
    # Each group contributes one or two rows here.
    return picked.groupBy(*keys).agg((F.sum(F.col(value) * F.col("_times")) / F.lit(2.0)).alias(name))
