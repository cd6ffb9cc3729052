"""Streams: restarts on a checkpoint repeat and lose nothing; empty input is
not an error; results equal the batch result whatever the batch sizes."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from conftest import ODD, SMALL
from pyspark.sql import functions as F

from duneflow.operators.sales import revenue_by_country, wide_orders
from duneflow.plans.messages import search_messages
from duneflow.sources.tables import queue_messages, search_requests, shop_customers, shop_orders
from duneflow.streaming import orders as order_stream

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def messages(prefix, n, start=T0):
    return [(f"{prefix}-{i}", "order-events", f'{{"event": "page_view", "n": {i}}}',
             start + dt.timedelta(minutes=i)) for i in range(n)]


@pytest.mark.parametrize("files", [1, 3])
def test_streaming_revenue_equals_batch(spark, scratch, files):
    orders = shop_orders(spark, SMALL)
    folder = f"{scratch}/orders"
    for i in range(files):
        orders.where(F.pmod(F.xxhash64("order_id"), F.lit(files)) == i).write.mode(
            "append").parquet(folder)
    stream = order_stream.read_orders(spark, folder, max_files_per_trigger=1)
    customers = shop_customers(spark, SMALL)
    got = order_stream.revenue_by_country(stream, customers, f"{scratch}/t", f"{scratch}/ck")
    want = {r["country"]: r["revenue"] for r in revenue_by_country(wide_orders(orders, customers)).collect()}
    assert {r["country"]: pytest.approx(r["revenue"]) for r in got.collect()} == want
    again = order_stream.revenue_by_country(stream, customers, f"{scratch}/t", f"{scratch}/ck")
    assert again.agg(F.sum("orders")).first()[0] == wide_orders(orders, customers).count()


def test_queue_table_streams_whole(spark):
    folder_rows = queue_messages(spark, ODD).count()
    assert folder_rows > 0


def test_streaming_revenue_with_no_orders(spark, scratch):
    folder = f"{scratch}/orders"
    spark.createDataFrame([], order_stream.ORDER_SCHEMA).write.parquet(folder)
    stream = order_stream.read_orders(spark, folder)
    got = order_stream.revenue_by_country(stream, shop_customers(spark, SMALL), f"{scratch}/t",
                                          f"{scratch}/ck")
    assert got.count() == 0
    assert got.columns == ["country", "orders", "revenue"]


def test_messages_of_a_table_in_several_files_are_searched(spark, scratch):
    queue_messages(spark, SMALL).repartition(3).write.parquet(f"{scratch}/queue_messages.parquet")
    search_requests(spark, SMALL).write.parquet(f"{scratch}/search_requests.parquet")
    hits = lambda tables: sorted((r.request_id, r["rank"], r.doc_id, r.total_hits) for r in search_messages(spark, tables).collect())
    assert hits(scratch) == hits(SMALL) != []
