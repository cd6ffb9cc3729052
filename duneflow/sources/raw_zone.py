"""The raw zone: landed JSON-lines files, one folder per table.

Source files arrive as lines ``(file_name, line_no, line)`` where ``file_name``
is the object path (``raw/<table>/<name>``). Landing keeps the files that lie
directly in a table's folder and end in ``.json`` and appends them to a
Parquet dataset partitioned by ``table_name`` and ``landing``, a sortable id of
the landing run. A list of the files of each landing stands beside the lines.
Nothing is ever deleted: readers see, for each file name, only its latest
landing, so landing a name again replaces it and landing the same files twice
changes nothing.

:func:`read_json_files` gives such lines from a folder of real files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duneflow.operators.mapping import accepted_objects
from duneflow.session import configure

# A landed object path: raw/<table>/<name> with no further folder.
PATH_PATTERN = r"^raw/([^/]+)/([^/]+)$"
RAW_ZONE_SCHEMA = ("file_name string, line_no bigint, line string, table_name string, "
                   "landing string")
LANDINGS_SCHEMA = "file_name string, table_name string, landing string"
# Readers of the zone pass over folders whose names start with an underscore.
LANDINGS = "_landings"


def read_json_files(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> DataFrame:
    """Lines of the JSON-lines files ``<folder>/<table>/<name>.json``.

    Takes files directly in a table's folder; Spark passes over names starting
    with ``_`` or ``.``. Large files are read in splits, by several tasks. A
    line's number is its place in its split plus the lines of the splits before,
    which are counted first. Returns ``file_name`` (``raw/<table>/<name>``),
    ``line_no`` and ``line``.
    """
    found = None
    for table in tables:
        rows = (spark.read.option("pathGlobFilter", "*.json").text(f"{folder.rstrip('/')}/{table}")
                .select(F.concat(F.lit(f"raw/{table}/"), "_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("split"),
                        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
        found = rows if found is None else found.unionByName(rows)
    splits = found.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return found.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("at") + F.col("shift") + 1).alias("line_no"), "line")


def split_path(lines: DataFrame, tables: tuple[str, ...] = ("customers", "orders")) -> DataFrame:
    """Add ``table_name`` and the base ``name`` of each line's file.

    Files in nested folders or outside the tables' folders get null.
    """
    table = F.regexp_extract("file_name", PATH_PATTERN, 1)
    name = F.regexp_extract("file_name", PATH_PATTERN, 2)
    known = table.isin(*tables) & (name != "")
    return (lines.withColumn("table_name", F.when(known, table))
            .withColumn("name", F.when(known, name)))


def landable(lines: DataFrame, tables: tuple[str, ...] = ("customers", "orders")) -> DataFrame:
    """Lines of files that land: directly in a table folder, ending in ``.json``."""
    with_parts = split_path(lines, tables)
    return with_parts.where(F.col("table_name").isNotNull() & F.col("name").endswith(".json"))


def landing_id() -> str:
    """A landing run's id; ids sort in landing order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def land_raw_files(lines: DataFrame, raw_zone: str,
                   tables: tuple[str, ...] = ("customers", "orders")) -> DataFrame:
    """Land the source files of ``tables`` into ``raw_zone`` and return the zone's rows as landed.

    The list of files is written after their lines, from what was written. Lines
    of a landing that broke off are thus in no list, and are not read.
    """
    spark, landing = lines.sparkSession, landing_id()
    files = landable(lines, tables).select(F.col("name").alias("file_name"), "line_no", "line", "table_name",
                                           F.lit(landing).alias("landing"))
    (files.sortWithinPartitions("table_name", "file_name", "line_no")
     .write.mode("append").partitionBy("table_name", "landing").parquet(raw_zone))
    landed = spark.read.schema(RAW_ZONE_SCHEMA).parquet(raw_zone).where(F.col("landing") == landing)
    (landed.select("file_name", "table_name", "landing").distinct()
     .write.mode("append").parquet(f"{raw_zone}/{LANDINGS}"))
    return read_raw_zone(spark, raw_zone)


def read_raw_zone(spark: SparkSession, raw_zone: str) -> DataFrame:
    """The landed lines: (table_name, file_name, line_no, line), each file
    name in its latest landing.

    The latest landing of each name comes from the list of files, a row per
    file and landing, so the lines are scanned once. Spark broadcasts it while
    its measured size allows, and then the lines are not shuffled.
    """
    configure(spark)
    df = spark.read.schema(RAW_ZONE_SCHEMA).parquet(raw_zone)
    keys = ["table_name", "file_name"]
    latest = (spark.read.schema(LANDINGS_SCHEMA).parquet(f"{raw_zone}/{LANDINGS}")
              .groupBy(*keys).agg(F.max("landing").alias("landing")))
    return df.join(latest, [*keys, "landing"], "left_semi").select(*keys, "line_no", "line")


def ingestible(raw: DataFrame) -> DataFrame:
    """Raw-zone lines the ingest reads: names not starting with ``_`` or ``.``.

    Adds ``path``, the landed object path ``raw/<table>/<name>``.
    """
    return (raw.where(~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))
            .withColumn("path", F.concat_ws("/", F.lit("raw"), "table_name", "file_name")))


def infer_schema(objects: DataFrame, payload: str = "payload") -> str | None:
    """The merged schema of JSON objects as a Spark DDL struct type.

    One distributed aggregation merges the per-row schemas; fields whose types
    disagree become VARIANT and fields that are always null become strings.
    """
    ddl = objects.agg(F.schema_of_variant_agg(payload)).first()[0]
    if not ddl or not ddl.startswith("OBJECT<") or ddl == "OBJECT<>":
        return None
    return ddl.replace("OBJECT<", "STRUCT<").replace(": VOID", ": STRING")


def scan_json(spark: SparkSession, raw_zone: str, table_name: str) -> DataFrame:
    """Read one table's landed JSON lines with an inferred schema.

    Lines that are not one JSON object are left out; each inferred field
    becomes a column, typed as the lines agree.
    """
    raw = ingestible(read_raw_zone(spark, raw_zone)).where(F.col("table_name") == table_name)
    objects = accepted_objects(raw, ("path", "line_no"))
    schema = infer_schema(objects)
    if schema is None:
        return objects.select("path", "line_no")
    typed = F.try_variant_get("payload", "$", schema)
    return objects.select("path", "line_no", typed.alias("r")).select("path", "line_no", "r.*")
