"""Revenue per country kept current while orders stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duneflow.sources.tables import stream_files
from duneflow.streaming.queue import _changelog_table

ORDER_SCHEMA = ("order_id string, customer_id string, product string, amount double, "
                "order_date string")
REVENUE_SCHEMA = "country string, orders bigint, revenue double"


def read_orders(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, folder, ORDER_SCHEMA, file_glob, max_files_per_trigger)


def revenue_by_country(orders: DataFrame, customers: DataFrame, table: str,
                       checkpoint: str) -> DataFrame:
    """Join each streamed order to the customer table (inner, exact id) and
    keep (country, orders, revenue) current in ``table``.

    Partial sums are checkpointed state, so the result equals the batch
    result whatever the batch boundaries and a restart counts no order twice.
    Each batch appends the countries it changed to ``table``; reading keeps
    each country's latest totals.
    """
    joined = orders.join(customers.select("customer_id", "country"), "customer_id")
    totals = joined.groupBy("country").agg(F.count(F.lit(1)).alias("orders"),
                                           F.sum("amount").alias("revenue"))
    return _changelog_table(totals, ["country"], ["orders", "revenue"], table, checkpoint,
                            REVENUE_SCHEMA)
