"""The batch flow: build and publish the wide table, run the sales reports,
store results as text and run ad hoc SQL over the published tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duneflow.operators import buyers, sales
from duneflow.operators.mapping import load_specs
from duneflow.plans import ingest as ingest_plan
from duneflow.plans.catalog import (DEFAULT_DATABASE, publish_derived_table, publish_table,
                                    sql_query as run_sql, write_parquet)
from duneflow.session import new_run_folder
from duneflow.sources import raw_zone as rz
from duneflow.sources.export import export_delimited as export_text
from duneflow.sources.export import read_delimited, write_delimited
from duneflow.sources.tables import column_mappings, landed_lines, shop_customers, shop_orders


@dataclass
class WideTableResult:
    table: DataFrame
    counts: dict[str, int]


def build_customer_orders(orders: DataFrame, customers: DataFrame, path: str,
                          database: str = DEFAULT_DATABASE,
                          mode: str = "errorifexists") -> WideTableResult:
    """Join, write ``path`` and publish ``database.customer_orders`` with the
    derived schema (``mode="overwrite"`` replaces an earlier build at the
    same path). Rows of both inputs and of the output are counted while the
    write runs (observed metrics), not by extra passes."""
    seen_orders, seen_customers, seen_wide = (Observation("orders"), Observation("customers"),
                                              Observation("joined"))
    o = orders.observe(seen_orders, F.count(F.lit(1)).alias("rows"))
    c = customers.observe(seen_customers, F.count(F.lit(1)).alias("rows"))
    wide = sales.wide_orders(o, c).observe(seen_wide, F.count(F.lit(1)).alias("rows"))
    table = publish_derived_table(wide, "customer_orders", path, database, mode)
    counts = {"orders": seen_orders.get["rows"], "customers": seen_customers.get["rows"],
              "joined": seen_wide.get["rows"]}
    return WideTableResult(table, counts)


def customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the wide table; returns it read by name."""
    run = new_run_folder(spark, "customer-orders")
    return build_customer_orders(shop_orders(spark, tables_dir), shop_customers(spark, tables_dir),
                                 f"{run}/warehouse/customer_orders").table


def sales_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch run: land and ingest the raw files, build the wide
    table from the published tables, then store the three reports.

    Steps run in order and the first failure stops the run. Returns the
    revenue-by-country report read back.
    """
    run = new_run_folder(spark, "sales-run")
    raw = f"{run}/raw"
    rz.land_raw_files(landed_lines(spark, tables_dir), raw)
    specs = load_specs(column_mappings(spark, tables_dir))
    ingested = ingest_plan.ingest(spark, raw, specs, f"{run}/warehouse")
    wide = build_customer_orders(ingested.tables["orders"], ingested.tables["customers"],
                                 f"{run}/warehouse/customer_orders").table
    reports = {
        "orders_by_date": sales.orders_by_date(wide),
        "spend_by_customer": sales.spend_by_customer(wide),
        "revenue_by_country": sales.revenue_by_country(wide),
    }
    for name, report in reports.items():
        write_parquet(report, f"{run}/reports/{name}")
    return (spark.read.parquet(f"{run}/reports/revenue_by_country")
            .orderBy(F.round("revenue", sales.RANK_DECIMALS).desc_nulls_last(),
                     F.col("country").asc_nulls_last()))


def materialize(spark: SparkSession, sql: str, location: str) -> tuple[str, DataFrame]:
    """Run ``sql`` and store the result at ``location`` as comma-separated
    text with a header. Returns the location and the stored rows read back,
    every cell as text."""
    result = spark.sql(sql)
    write_delimited(result, location, ",")
    return location, read_delimited(spark, location, result.columns, ",")


def materialize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the spend-by-customer report as text and read it back."""
    run = new_run_folder(spark, "materialize")
    build_customer_orders(shop_orders(spark, tables_dir), shop_customers(spark, tables_dir),
                          f"{run}/warehouse/customer_orders")
    sql = sales.SPEND_BY_CUSTOMER_SQL.format(table=f"{DEFAULT_DATABASE}.customer_orders")
    _, rows = materialize(spark, sql, f"{run}/results/spend_by_customer")
    return rows


def export_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the wide table as tab-separated text; returns it read back."""
    run = new_run_folder(spark, "export")
    wide = sales.wide_orders(shop_orders(spark, tables_dir), shop_customers(spark, tables_dir))
    return export_text(wide, f"{run}/export/customer_orders", "\t")


# The ad hoc statement the registered SQL job runs: revenue and buyers per
# country over the published tables, addressed by bare names.
AD_HOC_SQL = """
SELECT c.country, COUNT(*) AS orders, COUNT(DISTINCT o.customer_id) AS buyers,
       SUM(o.amount) AS revenue
FROM orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.country
"""


def publish_shop_tables(spark: SparkSession, tables_dir: str, run: str) -> None:
    for name, df in (("orders", shop_orders(spark, tables_dir)),
                     ("customers", shop_customers(spark, tables_dir))):
        path = f"{run}/warehouse/{name}"
        write_parquet(df, path)
        publish_table(spark, name, path, df.schema)


def sql_query(spark: SparkSession, tables_dir: str, sql: str = AD_HOC_SQL) -> DataFrame:
    """Publish the shop tables and run ``sql`` with ``sales_db`` as default."""
    publish_shop_tables(spark, tables_dir, new_run_folder(spark, "sql"))
    return run_sql(spark, sql, DEFAULT_DATABASE)


# Single steps over the shop's tables ---------------------------------------

def write_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the order table as Parquet to a fresh folder; read it back."""
    path = f"{new_run_folder(spark, 'write')}/orders"
    write_parquet(shop_orders(spark, tables_dir), path, mode="append")
    return spark.read.parquet(path)


def overwrite_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order table to a folder this run makes, then write it again
    in overwrite mode; the second write replaces the first, so the folder
    holds each row once."""
    path = f"{new_run_folder(spark, 'overwrite')}/orders"
    orders = shop_orders(spark, tables_dir)
    write_parquet(orders, path)
    write_parquet(orders, path, mode="overwrite")
    return spark.read.parquet(path)


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned order table and read it by name."""
    run = new_run_folder(spark, "clean-orders")
    cleaned = buyers.clean_orders(shop_orders(spark, tables_dir), shop_customers(spark, tables_dir))
    return publish_derived_table(cleaned, "clean_orders", f"{run}/warehouse/clean_orders")


def publish_derived_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the spend-by-customer report with the schema derived from it."""
    run = new_run_folder(spark, "derived")
    wide = sales.wide_orders(shop_orders(spark, tables_dir), shop_customers(spark, tables_dir))
    report = (wide.groupBy("customer_name", "country")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_spent")))
    return publish_derived_table(report, "spend_by_customer", f"{run}/warehouse/spend_by_customer")


def apply_mapping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order lines typed by the declared orders mapping (no publish)."""
    run = new_run_folder(spark, "mapping")
    rz.land_raw_files(landed_lines(spark, tables_dir), f"{run}/raw")
    spec = load_specs(column_mappings(spark, tables_dir))["orders"]
    return ingest_plan.typed_lines(rz.read_raw_zone(spark, f"{run}/raw"), spec).drop(
        "path", "line_no")


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.wide_orders(shop_orders(spark, tables_dir), shop_customers(spark, tables_dir))


def inner_equi_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and amount of every order with a known customer."""
    return _wide(spark, tables_dir).select("order_id", "country", "amount")


def rename_column_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders as the finance export names them."""
    return shop_orders(spark, tables_dir).withColumnsRenamed({"amount": "order_value", "order_date": "booked_on"})


def drop_column_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table without what identifies a person."""
    return _wide(spark, tables_dir).drop("customer_name", "email")


def select_alias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mailing list of buyers with what they bought."""
    return _wide(spark, tables_dir).select(F.col("email").alias("recipient"), F.col("customer_name").alias("salutation"), "product")


def sales_from_json_files(spark: SparkSession, folder: str, mappings: DataFrame, run: str) -> DataFrame:
    """The batch flow from a folder of JSON files, ``<folder>/<table>/<name>.json``.

    Lands the files of all tables of ``mappings``, ingests and publishes them,
    sets rejected lines aside, and publishes the wide table, which it returns.
    All it writes goes to the folder ``run``. A run over the same files gives
    the same rows.
    """
    specs = load_specs(mappings)
    rz.land_raw_files(rz.read_json_files(spark, folder, tuple(specs)), f"{run}/landed", tuple(specs))
    tables = ingest_plan.ingest(spark, f"{run}/landed", specs, f"{run}/warehouse").tables
    return build_customer_orders(tables["orders"], tables["customers"], f"{run}/warehouse/customer_orders").table
