"""How many rows Python tasks get at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendlens.sources.storage import store_table

TEXTS_AT_ONCE = 500
_ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def store_from_texts(df: DataFrame, name: str) -> DataFrame:
    """`store_table` for results that Python tasks make from whole texts.

    Spark fills a batch outside the heap before it hands it over. Texts can be
    long, so these batches have TEXTS_AT_ONCE rows instead of many thousands.
    """
    conf = df.sparkSession.conf
    before = conf.get(_ROWS_PER_BATCH)
    conf.set(_ROWS_PER_BATCH, str(TEXTS_AT_ONCE))
    try:
        return store_table(df, name)
    finally:
        conf.set(_ROWS_PER_BATCH, before)
