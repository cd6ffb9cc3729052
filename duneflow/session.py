"""Session settings and the shared work folder.

Jobs that write (published tables, sinks, stream checkpoints) put their files
under the folder the cluster names in ``spark.checkpoint.dir``. On a cluster
that folder must be shared storage; it is only chosen here when it is unset
and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the results depend on; every job applies them.
#  - A JSON object with a repeated key keeps the last value.
#  - Timestamps are rendered and bucketed (days, hours) in UTC.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Execution settings a session built here starts with; a session built
# elsewhere keeps its own choices.
#  - Adaptive execution re-plans joins, coalesces small shuffle partitions and
#    splits skewed join partitions at run time.
#  - Streaming state (seen message ids, running totals) lives in RocksDB, off
#    the JVM heap, so it can grow beyond executor memory.
EXECUTION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

SQL_SETTINGS = {**REQUIRED_SETTINGS, **EXECUTION_SETTINGS}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the results depend on to ``spark``."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "duneflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Intended for local runs and tests; on a cluster the launcher provides the
    session and :func:`configure` is applied to it.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SQL_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder) and
    makes sure the context checkpoints there too. When neither is set and
    Spark runs locally, a fresh folder is made and set; on a cluster an unset
    folder is an error, because a machine-local folder would not be visible
    to executors. A remote (Spark Connect) session has no context here, and
    the setting must be present.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        if root:
            return root.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duneflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def sizing(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
           min_partitions: int = 200, max_partitions: int = 32768) -> dict[str, str]:
    """Partition sizes for batch jobs reading about ``input_bytes``.

    Scans split files into pieces of ``partition_bytes``. Shuffles start with
    one partition per ``partition_bytes`` of input, between
    ``min_partitions`` and ``max_partitions``: shuffled data is usually far
    smaller than the input (after projection and map-side aggregation), and
    every map task writes one block per shuffle partition, so block counts
    grow with maps times partitions. Adaptive execution then coalesces
    partitions towards half of ``partition_bytes`` and splits skewed ones,
    so each task's share fits in executor memory and spills rarely.

    Stateful streaming queries fix their state partition count from the
    shuffle setting when first started; give them their own, smaller value.
    """
    wanted = -(-input_bytes // partition_bytes)
    partitions = min(max_partitions, max(min_partitions, wanted))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
