"""Session settings sized to the input, for running the jobs on a cluster.

Shuffle stages are sized so each task handles about `target_partition_bytes`
of shuffled data, scans split files into pieces of the same size, and
adaptive execution coalesces small partitions, splits skewed join
partitions and turns joins whose side turns out small into broadcasts.
"""

from __future__ import annotations

TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Every map task keeps a block for every shuffle partition, so far more than
# this cost more to look after than they help. Larger partitions spill.
MAX_SHUFFLE_PARTITIONS = 30_000


def cluster_settings(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = TARGET_PARTITION_BYTES,
                     shuffled_bytes: int | None = None) -> dict[str, str]:
    """Spark settings for reading `input_bytes` of Parquet on `total_cores` executor cores.

    `shuffled_bytes` is what the largest shuffle moves, if known; jobs that
    read few columns or count before they shuffle move far less than they read.
    """
    by_size = -(-(input_bytes if shuffled_bytes is None else shuffled_bytes) // target_partition_bytes)
    partitions = max(2 * total_cores, min(by_size, MAX_SHUFFLE_PARTITIONS))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def apply_settings(spark, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
