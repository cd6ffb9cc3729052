"""Ingest: land raw JSON-lines files, type them by the declared mapping,
quarantine bad lines, write Parquet and publish catalog tables.

Flow per table: raw zone lines -> classify (blank / accepted / rejected) ->
typed columns by the mapping -> Parquet -> external catalog table with the
declared schema (target names and types). Rejected lines go to a rejects table
with their file and line number. The classified lines feed two writes, so
they are persisted (memory, spilling to disk) rather than parsed twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duneflow.operators.mapping import (TableSpec, accepted_objects, apply_mapping, classify_lines,
                                       load_specs)
from duneflow.plans.catalog import DEFAULT_DATABASE, publish_table, write_parquet
from duneflow.session import new_run_folder
from duneflow.sources import raw_zone as rz
from duneflow.sources.tables import column_mappings, landed_lines, shop_customers, shop_orders

REJECT_COLUMNS = ("table_name", "file_name", "line_no", "line")


@dataclass
class IngestResult:
    tables: dict[str, DataFrame]
    rejects: DataFrame
    counts: DataFrame


def typed_lines(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted lines of one table typed by ``spec``, keeping path and line."""
    lines = rz.ingestible(raw).where(F.col("table_name") == spec.table_name)
    accepted = accepted_objects(lines, ("path", "line_no", "line"))
    return apply_mapping(accepted, spec, keep=("path", "line_no"))


def ingest(spark: SparkSession, raw_zone: str, specs: dict[str, TableSpec], warehouse: str,
           database: str = DEFAULT_DATABASE, mode: str = "errorifexists") -> IngestResult:
    """Ingest every table of ``specs`` from ``raw_zone`` into ``warehouse``.

    ``mode`` is ``errorifexists`` (a fresh warehouse folder), ``overwrite``
    (a rerun leaves the same rows) or ``append``.
    Returns the published tables read by name, the rejects table and a count
    table (table_name, read, rejected, written).
    """
    raw = rz.ingestible(rz.read_raw_zone(spark, raw_zone))
    classified = (classify_lines(raw.where(F.col("table_name").isin(*specs)))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        rejects = classified.where(F.col("status") == "rejected").select(
            "table_name", F.col("path").alias("file_name"), "line_no", "line")
        write_parquet(rejects, f"{warehouse}/_rejects", mode)
        tables = {}
        for name, spec in specs.items():
            accepted = classified.where((F.col("table_name") == name)
                                        & (F.col("status") == "accepted"))
            path = f"{warehouse}/{name}"
            write_parquet(apply_mapping(accepted, spec), path, mode)
            tables[name] = publish_table(spark, name, path, spec.schema, database)
        counts = (classified.groupBy("table_name").agg(
            F.count(F.lit(1)).alias("read"),
            F.count_if(F.col("status") == "rejected").alias("rejected"),
            F.count_if(F.col("status") == "accepted").alias("written")))
        counts = spark.createDataFrame(counts.collect(), counts.schema)
    finally:
        classified.unpersist()
    rejects_table = publish_table(spark, "ingest_rejects", f"{warehouse}/_rejects",
                                  rejects.schema, database)
    return IngestResult(tables, rejects_table, counts)


# Jobs over a folder of input tables --------------------------------------

def _landed(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    run = new_run_folder(spark, job)
    rz.land_raw_files(landed_lines(spark, tables_dir), f"{run}/raw")
    return run, f"{run}/raw"


def _specs(spark: SparkSession, tables_dir: str) -> dict[str, TableSpec]:
    return load_specs(column_mappings(spark, tables_dir))


def land_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the source files and return the raw zone read back."""
    run = new_run_folder(spark, "land")
    return rz.land_raw_files(landed_lines(spark, tables_dir), f"{run}/raw")


def scan_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order lines read with a schema inferred from the JSON itself."""
    _, raw = _landed(spark, tables_dir, "scan-json")
    return rz.scan_json(spark, raw, "orders")


def run_ingest(spark: SparkSession, tables_dir: str, job: str = "ingest") -> IngestResult:
    run, raw = _landed(spark, tables_dir, job)
    return ingest(spark, raw, _specs(spark, tables_dir), f"{run}/warehouse")


def ingest_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both tables; returns the typed orders table read by name."""
    return run_ingest(spark, tables_dir).tables["orders"]


def ingest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both tables; returns the typed customers table read by name."""
    return run_ingest(spark, tables_dir).tables["customers"]


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both tables; returns the quarantined lines."""
    return run_ingest(spark, tables_dir).rejects.select(*REJECT_COLUMNS)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both tables; returns (table_name, read, rejected, written): the
    non-blank and blank lines read, the lines quarantined, and the typed rows
    written, per table."""
    return run_ingest(spark, tables_dir, "ingest-counts").counts


def landed_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level fields landed JSON objects carry, how often, how often
    null, and whether the mapping knows them (schema-drift report)."""
    lines = rz.landable(landed_lines(spark, tables_dir)).where(~F.col("name").startswith("_"))
    objects = accepted_objects(lines, ("table_name",))
    members = objects.select("table_name", F.explode(F.try_variant_get(
        "payload", "$", "map<string,variant>")).alias("field", "value"))
    seen = members.groupBy("table_name", "field").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.is_variant_null("value")).alias("null_lines"))
    mapped = (column_mappings(spark, tables_dir)
              .select("table_name", F.col("source_name").alias("field")).distinct()
              .withColumn("mapped", F.lit(True)))
    return (seen.join(mapped, ["table_name", "field"], "left")
            .select("table_name", "field", "lines", "null_lines",
                    F.coalesce("mapped", F.lit(False)).alias("mapped")))


# Publishing and merging ---------------------------------------------------

def publish_orders(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Write shop_orders as Parquet and publish ``sales_db.orders`` with the
    declared orders schema (target names and types, in position order)."""
    spec = _specs(spark, tables_dir)["orders"]
    orders = shop_orders(spark, tables_dir)
    typed = orders.select(*[F.col(c.target_name).cast(c.target_type).alias(c.target_name)
                            for c in spec.columns])
    path = f"{run}/warehouse/orders"
    write_parquet(typed, path)
    return publish_table(spark, "orders", path, spec.schema)


def publish_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the orders table with its declared schema; read it by name."""
    return publish_orders(spark, tables_dir, new_run_folder(spark, "publish"))


def scan_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish orders, make ``sales_db`` current and read the table under its
    three-part name. The bare and two-part names must resolve, through the
    catalog, to the same table."""
    publish_orders(spark, tables_dir, new_run_folder(spark, "scan-catalog"))
    spark.catalog.setCurrentDatabase(DEFAULT_DATABASE)
    spark.catalog.refreshTable("orders")
    names = ("orders", f"{DEFAULT_DATABASE}.orders", f"spark_catalog.{DEFAULT_DATABASE}.orders")
    resolved = {(t.catalog, tuple(t.namespace or ()), t.name)
                for t in (spark.catalog.getTable(n) for n in names)}
    if len(resolved) != 1:
        raise RuntimeError(f"table names resolve to different tables: {sorted(resolved)}")
    return spark.table(names[-1])


def insert_orders_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish orders, then append newly landed orders with ``INSERT INTO``."""
    run, raw = _landed(spark, tables_dir, "insert-orders")
    publish_orders(spark, tables_dir, run)
    spec = _specs(spark, tables_dir)["orders"]
    landed = typed_lines(rz.read_raw_zone(spark, raw), spec).drop("path", "line_no")
    view = f"landed_orders_{run.rsplit('-', 1)[-1]}"
    landed.createOrReplaceTempView(view)
    columns = ", ".join(f"`{c.target_name}`" for c in spec.columns)
    spark.sql(f"INSERT INTO {DEFAULT_DATABASE}.orders ({columns}) SELECT {columns} FROM {view}")
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(f"{DEFAULT_DATABASE}.orders")
    return spark.table(f"{DEFAULT_DATABASE}.orders")


def merge_latest(base: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``: the latest landed record by (path,
    line_no) when there is one, else any row of ``base``.

    Both sides are reduced with ``max_by`` / ``any_value`` aggregations, which
    combine map-side, so an id repeated many times never gathers its rows in
    one task.
    """
    columns = base.columns
    row = F.struct(*[F.col(c) for c in columns])
    latest = (landed.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max_by(row, F.struct("path", "line_no")).alias("row"))
              .select(F.lit(1).alias("priority"), "row"))
    kept = (base.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.any_value(row).alias("row")).select(F.lit(0).alias("priority"), "row"))
    both = latest.unionByName(kept).withColumn("k", F.col("row")[key])
    return both.groupBy("k").agg(F.max_by("row", "priority").alias("row")).select("row.*")


def _upsert(spark: SparkSession, tables_dir: str, table: str, base: DataFrame,
            key: str) -> DataFrame:
    run, raw = _landed(spark, tables_dir, f"upsert-{table}")
    spec = _specs(spark, tables_dir)[table]
    landed = typed_lines(rz.read_raw_zone(spark, raw), spec)
    merged = merge_latest(base.select(*[c.target_name for c in spec.columns]), landed, key)
    path = f"{run}/warehouse/{table}"
    write_parquet(merged, path)
    return publish_table(spark, table, path, spec.schema)


def upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed customer records into the customer table by id."""
    return _upsert(spark, tables_dir, "customers", shop_customers(spark, tables_dir),
                   "customer_id")


def upsert_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed order records into the order table by id."""
    return _upsert(spark, tables_dir, "orders", shop_orders(spark, tables_dir), "order_id")



def classify_changes(landed: DataFrame, base: DataFrame, key: str) -> DataFrame:
    """Each landed record as ``new`` (its id is not in ``base``),
    ``unchanged`` (``base`` holds an identical row) or ``changed``.

    Both lookups are joins against ``base`` reduced first: distinct rows for
    the identical-row test (null equal to null) and distinct ids for the id
    test, so an id repeated many times in ``base`` adds one row to each.
    """
    columns = base.columns
    same = base.distinct().withColumn("_same", F.lit(True))
    known = base.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    cond = [landed[c].eqNullSafe(same[c]) for c in columns]
    matched = landed.join(same, cond, "left").select(landed["*"], same["_same"])
    flagged = matched.join(known, key, "left")
    change = (F.when(F.col("_same"), F.lit("unchanged"))
              .when(F.col("_known"), F.lit("changed")).otherwise(F.lit("new")))
    return flagged.select(*landed.columns, change.alias("change"))


def landed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records per table and kind of change against the current
    tables: (table_name, change, records)."""
    run, raw = _landed(spark, tables_dir, "changes")
    specs = _specs(spark, tables_dir)
    zone = rz.read_raw_zone(spark, raw)
    parts = []
    for table, base, key in (("customers", shop_customers(spark, tables_dir), "customer_id"),
                             ("orders", shop_orders(spark, tables_dir), "order_id")):
        spec = specs[table]
        landed = typed_lines(zone, spec).drop("path", "line_no")
        base = base.select(*[c.target_name for c in spec.columns])
        parts.append(classify_changes(landed, base, key).groupBy("change")
                     .agg(F.count(F.lit(1)).alias("records"))
                     .select(F.lit(table).alias("table_name"), "change", "records"))
    return parts[0].unionByName(parts[1])
