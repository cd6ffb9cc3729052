"""Results that are kept current equal those worked out anew from all that has arrived."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest
from brute import FAIL, close, number_at, strict, text_at
from conftest import ODD, SMALL

from duneflow.operators.mapping import load_specs
from duneflow.plans import messages, reports
from duneflow.sources import raw_zone as rz
from duneflow.sources.tables import column_mappings
from duneflow.streaming.refresh import LiveTables

EVENTS = ("order_placed", "payment_failed", "order_cancelled", "refund_issued")
WIDE = ("order_id", "customer_id", "customer_name", "email", "country", "product", "amount", "order_date")


def rows(table: str, folder: str = ODD) -> list[tuple]:
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')").fetchall()


def distinct_messages() -> dict[str, tuple]:
    return {r[0]: r for r in rows("queue_messages")}


# Customers and orders -------------------------------------------------------

def rebuilt(*deliveries: str) -> dict[str, tuple]:
    """The wide table from all files at once, in plain Python."""
    latest = {"customers": {}, "orders": {}}
    for at, delivery in enumerate(deliveries):
        for file_name, line_no, line in rows(delivery):
            found, record = re.fullmatch(r"raw/(customers|orders)/([^/_.][^/]*\.json)", file_name), strict(line)
            if not found or record is FAIL or not isinstance(record, dict):
                continue
            table = latest[found[1]]
            key = text_at(record, "customer_id" if found[1] == "customers" else "order_id")
            if key is not None and (key not in table or table[key][0] < (at, found[2].encode(), line_no)):
                table[key] = (at, found[2].encode(), line_no), record
    wide = {}
    for key, (_, order) in latest["orders"].items():
        customer_id = text_at(order, "customer_id")
        if customer_id in latest["customers"]:
            customer = latest["customers"][customer_id][1]
            wide[key] = (key, customer_id, *(text_at(customer, c) for c in ("name", "email", "country")), text_at(order, "product"),
                         number_at(order, "amount"), text_at(order, "order_date"))
    return wide


def test_later_files_are_read_alone_and_change_all_tables_at_once(spark, scratch):
    live = LiveTables(spark, f"{scratch}/tables", load_specs(column_mappings(spark, SMALL)), "kept_current")
    live.create()
    table = lambda name: spark.table(f"kept_current.{name}")
    assert [table(name).count() for name in ("customers", "orders", "customer_orders", "rejected_lines")] == [0, 0, 0, 0]

    def land(*lines):
        made = [(f"raw/{table}/{name}.json", at, json.dumps(record) if isinstance(record, dict) else record) for at, (table, name, record) in enumerate(lines, 1)]
        rz.land_raw_files(spark.createDataFrame(made, "file_name string, line_no bigint, line string"), f"{scratch}/raw")
        live.refresh(f"{scratch}/raw", f"{scratch}/checkpoint")
        return {r.order_id: (r.customer_name, r.amount) for r in table("customer_orders").collect()}

    first = land(("customers", "a", {"customer_id": "c1", "name": "Ann"}), ("orders", "a", {"order_id": "o1", "customer_id": "c1", "amount": 1}),
                 ("orders", "a", {"order_id": "o2", "customer_id": "c2", "amount": 2}), ("orders", "a", "{broken"), ("orders", "a", {"customer_id": "c1"}))
    assert first == {"o1": ("Ann", 1.0)} and [tuple(r) for r in table("rejected_lines").collect()] == [("orders", "a.json", 4, "{broken")]
    for file in Path(scratch, "raw").glob("table_name=*/*/*.parquet"):
        file.write_text("read once, and never again")
    finished = table("customer_orders").collect()
    live.refresh(f"{scratch}/raw", f"{scratch}/checkpoint")
    assert table("customer_orders").collect() == finished and spark.read.parquet(f"{scratch}/tables/runs").count() == 2
    live.spark.createDataFrame([("c1", "Unfinished")], "customer_id string, name string").write.parquet(f"{scratch}/tables/customers/run=9")
    assert [r["name"] for r in table("customers").collect()] == ["Ann"]


def test_changes_reach_orders_that_landed_earlier(spark, scratch):
    live = LiveTables(spark, f"{scratch}/tables", load_specs(column_mappings(spark, SMALL)), "kept_current")
    live.create()
    for delivery in ([("customers", {"customer_id": "c1", "name": "Ann"}), ("orders", {"order_id": "o1", "customer_id": "c1"}),
                      ("orders", {"order_id": "o2", "customer_id": "c2"}), ("orders", {"order_id": "o3", "customer_id": "c1"})],
                     [("customers", {"customer_id": "c2", "name": "Bo"}), ("customers", {"customer_id": "c1", "name": "Anna"}),
                      ("orders", {"order_id": "o3", "customer_id": "gone"})]):
        made = [(f"raw/{table}/x{len(delivery)}.json", at, json.dumps(record)) for at, (table, record) in enumerate(delivery)]
        rz.land_raw_files(spark.createDataFrame(made, "file_name string, line_no bigint, line string"), f"{scratch}/raw")
        live.refresh(f"{scratch}/raw", f"{scratch}/checkpoint")
    assert {r.order_id: r.customer_name for r in spark.table("kept_current.customer_orders").collect()} == {"o1": "Anna", "o2": "Bo"}


# Orders on the queue --------------------------------------------------------


# Daily summaries ------------------------------------------------------------

def test_rolling_statistics_stay_within_their_bounds(spark):
    days = defaultdict(list)
    for _, customer_id, _, amount, day in rows("shop_orders"):
        if day and re.fullmatch(r"\d{4}-\d\d-\d\d", day):
            try:
                days[dt.date.fromisoformat(day)].append((customer_id, amount))
            except ValueError:
                pass
    got = {r.day: r for r in reports.rolling_sales_statistics(spark, ODD).collect()}
    assert set(got) == set(days)
    for day, r in got.items():
        held = [order for k in range(28) for order in days.get(day - dt.timedelta(days=k), ())]
        buyers, amounts = len({c for c, _ in held if c is not None}), [a for _, a in held if a is not None and a == a]
        assert r.orders == len(held) and abs(r.buyers - buyers) <= 0.05 * buyers + 1
        for quantile, value in ((0.5, r.p50), (0.9, r.p90)):
            below, up_to = (sum(test(a) for a in amounts) for test in (lambda a: a < value, lambda a: a <= value))
            assert below <= (quantile + 0.01) * len(amounts) and up_to >= (quantile - 0.01) * len(amounts)
