"""Batch jobs over the message table. Each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duneflow.operators import buyers
from duneflow.operators import documents as docs_op
from duneflow.operators import messages as msg
from duneflow.session import new_run_folder
from duneflow.sources import search_index
from duneflow.sources.tables import (doc_puts, queue_messages, search_requests, shop_customers,
                                     shop_orders)
from duneflow.streaming import queue


def parse_json_or_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload and whether its body failed to parse."""
    return msg.parse_json_or_raw(queue_messages(spark, tables_dir))


def envelope_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message wrapped with its id and the processing time."""
    return msg.envelope(queue_messages(spark, tables_dir))


def unparseable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write messages whose body is not JSON to a quarantine table and read it back."""
    path = f"{new_run_folder(spark, 'quarantine')}/unparseable_messages"
    msg.unparseable(queue_messages(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def message_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct customers per queue and event type."""
    return msg.event_counts(queue_messages(spark, tables_dir))


def order_event_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and value of placed-order events per currency."""
    return msg.order_event_revenue(queue_messages(spark, tables_dir))


def reconcile_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placed-order events checked against the order table."""
    return msg.reconcile_order_events(queue_messages(spark, tables_dir),
                                      shop_orders(spark, tables_dir))


def customer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer id: orders, spend, queue events, open tickets.

    Each source is aggregated to one row per customer id before the joins,
    so a customer with a very large share of orders or events adds one row,
    not its whole history, to each join.
    """
    ids = shop_customers(spark, tables_dir).select("customer_id").distinct()
    orders = shop_orders(spark, tables_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("spent"))
    events = msg.customer_events(queue_messages(spark, tables_dir))
    tickets = (docs_op.open_tickets(docs_op.current_documents(doc_puts(spark, tables_dir)))
               .where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("open_tickets")))
    joined = (ids.join(orders, "customer_id", "left").join(events, "customer_id", "left")
              .join(tickets, "customer_id", "left"))
    zero = F.lit(0).cast("bigint")
    return joined.select("customer_id", F.coalesce("orders", zero).alias("orders"), "spent",
                         F.coalesce("events", zero).alias("events"),
                         F.coalesce("open_tickets", zero).alias("open_tickets"))


def sku_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and in what quantity messages name each article."""
    return msg.sku_demand(queue_messages(spark, tables_dir))


def customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each customer, by the pauses between their events."""
    return buyers.customer_sessions(queue_messages(spark, tables_dir))


def orders_by_last_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages customers saw last before they ordered."""
    return buyers.orders_by_last_page(queue_messages(spark, tables_dir))


def search_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the queue's messages as they stream in (the words of their string
    values), then run every saved search request on that index."""
    run = new_run_folder(spark, "search-messages")
    queue.index_words(queue.read_queue(spark, tables_dir, "queue_messages.parquet"), f"{run}/index", f"{run}/checkpoint")
    requests = search_requests(spark, tables_dir).withColumn("index_name", F.lit("messages"))
    return search_index.search_stored(spark, f"{run}/index", requests)
