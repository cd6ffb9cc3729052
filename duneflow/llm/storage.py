"""Intermediate tables and batch sizes shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from duneflow.session import new_run_folder

#: Rows handed to Python at once. Texts run from nothing to megabytes, so that
#: this, not the default of 10,000, keeps a batch of long texts within memory.
BATCH_ROWS = 512
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then read the files, whichever executors are lost meanwhile,
    and do not repeat the work behind them. Executors make up batches for Python
    of ``BATCH_ROWS`` rows meanwhile, as they hold a whole batch outside the heap.
    """
    spark = df.sparkSession
    folder, usual = new_run_folder(spark, name), spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(folder)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
