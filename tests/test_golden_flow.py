"""The whole batch flow on a tiny shop: land, ingest, join, report."""

from __future__ import annotations

import json

from duneflow.operators import sales
from duneflow.operators.mapping import ColumnMapping, TableSpec
from duneflow.plans.batch import build_customer_orders
from duneflow.plans.ingest import ingest
from duneflow.sources import raw_zone as rz

# A made-up shop with namesakes, a customer without a country, an id held twice
# and orders from customers that it does not know.
CUSTOMERS = [
    {"customer_id": "K7", "name": "Mira Okoye", "email": "mira@shop.example", "country": "NG"},
    {"customer_id": "K8", "name": "Mira Okoye", "email": "m.okoye@shop.example", "country": "NG"},
    {"customer_id": "K9", "name": "Tomas Lind", "email": None, "country": None},
    {"customer_id": "K5", "name": "Ines Prado", "email": "ines@shop.example", "country": "PT"},
    {"customer_id": "K5", "name": "Ines Prado", "email": "ines.prado@shop.example", "country": "PT"},
]
ORDERS = [
    {"order_id": "R31", "customer_id": "K7", "product": "lamp", "amount": 40.5, "order_date": "2025-03-09"},
    {"order_id": "R32", "customer_id": "K8", "product": "desk", "amount": 310, "order_date": "2025-02-11"},
    {"order_id": "R33", "customer_id": "K9", "product": "lamp", "amount": 40.5, "order_date": None},
    {"order_id": "R34", "customer_id": "K5", "product": "rug", "amount": "75.25", "order_date": "2025-01-30"},
    {"order_id": "R35", "customer_id": "K7", "product": "lamp", "amount": -40.5, "order_date": "2025-03-12"},
    {"order_id": "R36", "customer_id": "K1", "product": "vase", "amount": 12, "order_date": "2025-03-12"},
    {"order_id": "R37", "customer_id": None, "product": "vase", "amount": 12, "order_date": "2025-03-13"},
]
SPECS = {
    "customers": TableSpec("customers", tuple(ColumnMapping(c, "string", c, "string")
                                              for c in ("customer_id", "name", "email", "country"))),
    "orders": TableSpec("orders", (
        ColumnMapping("order_id", "string", "order_id", "string"),
        ColumnMapping("customer_id", "string", "customer_id", "string"),
        ColumnMapping("product", "string", "product", "string"),
        ColumnMapping("amount", "double", "amount", "double"),
        ColumnMapping("order_date", "string", "order_date", "string"))),
}


def write_shop(folder):
    """The shop as files, among others that are not to be read."""
    for table, rows in (("customers", CUSTOMERS), ("orders", ORDERS)):
        (folder / table / "old").mkdir(parents=True)
        half = len(rows) // 2
        for name, part in ((f"{table}-a.json", rows[:half]), (f"{table}-b.json", rows[half:])):
            (folder / table / name).write_text("\n".join(map(json.dumps, part)) + "\n")
        (folder / table / "old" / "x.json").write_text(json.dumps(rows[0]))
        (folder / table / "notes.txt").write_text("not JSON")
        (folder / table / "_control.json").write_text(json.dumps(rows[0]))
    with (folder / "orders" / "orders-b.json").open("a") as f:
        f.write('\n{"order_id": "R38", "cust')


def test_shop_from_json_files_to_reports(spark, tmp_path):
    write_shop(tmp_path / "raw")
    lines = rz.read_json_files(spark, str(tmp_path / "raw"), tuple(SPECS))
    rz.land_raw_files(lines, f"{tmp_path}/zone")
    result = ingest(spark, f"{tmp_path}/zone", SPECS, f"{tmp_path}/wh")
    built = build_customer_orders(result.tables["orders"], result.tables["customers"], f"{tmp_path}/wide")
    wide = built.table

    assert [(r["file_name"], r["line_no"]) for r in result.rejects.collect()] == [("raw/orders/orders-b.json", 6)]
    assert built.counts == {"orders": 7, "customers": 5, "joined": 6}
    assert wide.columns == list(sales.WIDE_COLUMNS)
    assert [tuple(r) for r in sales.spend_by_customer(wide).collect()] == [
        ("Mira Okoye", "NG", 3, 310.0), ("Ines Prado", "PT", 2, 150.5), ("Tomas Lind", None, 1, 40.5)]
    assert [tuple(r) for r in sales.revenue_by_country(wide).collect()] == [("NG", 310.0), ("PT", 150.5), (None, 40.5)]
    assert [r["order_id"] for r in sales.orders_by_date(wide).collect()] == ["R34", "R34", "R32", "R31", "R35", "R33"]
    preview = sales.limit_rows(wide, 5).collect()
    assert len(preview) == 5 and {r["order_id"] for r in preview} <= {"R31", "R32", "R33", "R34", "R35"}


def test_lines_are_numbered_across_splits(spark, tmp_path):
    (tmp_path / "raw" / "orders").mkdir(parents=True)
    (tmp_path / "raw" / "orders" / "long.json").write_text("".join(f"line {i}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        lines = rz.read_json_files(spark, str(tmp_path / "raw"), ("orders",))
        assert lines.select("file_name").distinct().count() == 1
        assert sorted((r["line_no"], r["line"]) for r in lines.collect()) == [(i, f"line {i}") for i in range(1, 5001)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
