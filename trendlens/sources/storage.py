"""Where result tables go, and how they are written.

Results live under one shared folder. It is taken from an explicit
argument, else from the session's `spark.checkpoint.dir` (the folder the
cluster shares for checkpoints), so executors on any machine can read what
another stage wrote. Only a local-mode session without that setting (a
laptop or a test) gets a fresh folder of its own; on a cluster the setting
is required, since a machine-local folder would not be shared.

Writes never remove what an earlier run or another program left: each
application writes its results under a folder named after its application
id, and a path is overwritten only if this application wrote it before
(a rerun of the same step). Any other existing path makes the write fail.
A log names the current result of each job and input; entries are made once a
result is complete. Folders under trendlens/runs/ that no entry names are
intermediate tables, which can be cleared away when their application has ended.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SUBDIR = "trendlens"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendlens-"))
        return os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir for the session or pass an output path"
    )


# Paths written by this process, per application id.
_WRITTEN: set[tuple[str, str]] = set()


def run_id(spark: SparkSession) -> str:
    """A folder-safe name for this application's run."""
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in spark.sparkContext.applicationId)


def store_root(spark: SparkSession, path: str | None = None) -> str:
    """The folder for stores kept across runs: `path`, or one under the shared folder."""
    if path:
        return path
    return os.path.join(shared_dir(spark), OUTPUT_SUBDIR)


def output_root(spark: SparkSession, path: str | None = None) -> str:
    """The folder for this run's result tables: `path`, or this run's folder under the shared one."""
    if path:
        return path
    return os.path.join(shared_dir(spark), OUTPUT_SUBDIR, "runs", run_id(spark))


def save_mode(spark: SparkSession, path: str) -> str:
    """"overwrite" for a path this run wrote before, else "errorifexists"."""
    return "overwrite" if (run_id(spark), os.path.abspath(path)) in _WRITTEN else "errorifexists"


def mark_written(spark: SparkSession, path: str) -> None:
    _WRITTEN.add((run_id(spark), os.path.abspath(path)))


def _results_log(spark: SparkSession) -> str:
    return f"{store_root(spark).rstrip('/')}/results"


def record_result(spark: SparkSession, name: str, source: str, path: str) -> None:
    """Makes `path`, which must be complete, the current result `name` of `source`.

    Results of other inputs and of earlier runs stay where they are.
    """
    row = spark.range(1).select(F.lit(name).alias("name"), F.lit(source).alias("source"), F.lit(path).alias("path"),
                                F.current_timestamp().alias("at"))
    row.coalesce(1).write.mode("append").partitionBy("name").parquet(_results_log(spark))


def current_result(spark: SparkSession, name: str, source: str) -> str | None:
    """The folder of the latest result `name` over `source` that was written in full; None if there is none."""
    log = spark.read.schema("source string, path string, at timestamp, name string")
    try:
        found = log.parquet(_results_log(spark)).where((F.col("name") == name) & (F.col("source") == source))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    row = found.orderBy(F.col("at").desc()).first()
    return row and row["path"]


def input_state(spark: SparkSession, *paths: str) -> str:
    """Names the files under `paths` as they are now; another file, size or time of change gives another name."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    count, size, key = files.agg(
        F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{count}-{size or 0}-{key or 0}"


def stored_once(spark: SparkSession, name: str, paths: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """What `build` makes of the files under `paths`, computed once per application for the same files.

    Other applications may run other versions of `build`, so their results are
    not used. A result that was cleared away is computed again.
    """
    state = f"{run_id(spark)}-{input_state(spark, *paths)}"
    known = current_result(spark, name, state)
    if known:
        try:
            return spark.read.parquet(known)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    path = new_folder(spark, name)
    result = write_result(build(), path)
    record_result(spark, name, state, path)
    return result


def write_result(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes `df` to `path`, a new path or one this run wrote before.

    Returns the written table read back, so later steps start from stored
    files instead of recomputing the lineage.
    """
    spark = df.sparkSession
    writer = df.write.mode(save_mode(spark, path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    mark_written(spark, path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materializes `df` with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The path of a folder that no run has used yet, under `root` or this run's shared folder."""
    return f"{output_root(spark, root).rstrip('/')}/{name}-{uuid.uuid4().hex[:16]}"


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to a new shared folder and returns it read back.

    Later steps then start from stored files: losing an executor costs only
    the tasks it ran, and a table read several times is computed once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
