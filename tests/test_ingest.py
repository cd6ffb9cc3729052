"""Landing and ingest: scope, typing by mapping, rejects, reruns, publishing."""

from __future__ import annotations

import pytest
from brute import FAIL, number_at, strict, text_at
from conftest import ODD
from pyspark.sql import functions as F

from duneflow.operators.mapping import ColumnMapping, TableSpec, specs_from_rows
from duneflow.plans import ingest as jobs
from duneflow.plans.catalog import publish_table, write_parquet
from duneflow.sources import raw_zone as rz

CUSTOMERS = TableSpec("customers", tuple(ColumnMapping(n, "string", n, "string")
                                         for n in ("customer_id", "name", "email", "country")))
ORDERS = TableSpec("orders", (
    ColumnMapping("order_id", "string", "order_id", "string"),
    ColumnMapping("customer_id", "string", "customer_id", "string"),
    ColumnMapping("product", "string", "product", "string"),
    ColumnMapping("amount", "double", "amount", "double"),
    ColumnMapping("order_date", "string", "order_date", "string"),
))
SPECS = {"customers": CUSTOMERS, "orders": ORDERS}

# Made-up landed files: clean, dirty and out-of-scope lines.
LINES = [
    ("raw/orders/o-1.json", 1, '{"order_id": "O1", "customer_id": "C1", "amount": 2, "order_date": "2024-01-01"}'),
    ("raw/orders/o-1.json", 2, '{"order_id": "O2", "amount": "3.5", "extra": {"x": 1}}'),
    ("raw/orders/o-1.json", 3, '{"order_id": "O3", "amount": "n/a", "product": 7}'),
    ("raw/orders/o-1.json", 4, '{"order_id": "O4", "amount": null, "product": null}'),
    ("raw/orders/o-1.json", 5, '{"order_id": "O5", "amount": 1, "amount": 9.25}'),
    ("raw/orders/o-1.json", 6, '{"order_id": "O6", "customer_id": "C2"'),
    ("raw/orders/o-1.json", 7, ""),
    ("raw/orders/o-1.json", 8, "   "),
    ("raw/orders/o-1.json", 9, '[{"order_id": "O7"}]'),
    ("raw/orders/o-1.json", 10, '{"order_id": "O8"} trailing'),
    ("raw/orders/o-1.json", 11, '{"order_id": "O9", "amount": true, "product": ["a", 1]}'),
    ("raw/orders/o-1.json", 12, '{"order_id": "O10", "amount": " 12 ", "customer_id": " C1 "}'),
    ("raw/orders/o-1-retry.json", 1, '{"order_id": "O1", "customer_id": "C1", "amount": 2}'),
    ("raw/orders/readme.txt", 1, '{"order_id": "TXT"}'),
    ("raw/orders/_manifest.json", 1, '{"order_id": "MANIFEST"}'),
    ("raw/orders/archive/o-0.json", 1, '{"order_id": "OLD"}'),
    ("raw/customers/c-1.json", 1, '{"customer_id": "C1", "name": "  Ann  ", "email": null, "country": "us"}'),
    ("raw/customers/c-1.json", 2, '{"name": "Bo\\u00e9", "customer_id": "C2", "phone": "555"}'),
    ("raw/customers/c-1.json", 3, "42"),
    ("raw/customers/.hidden.json", 1, '{"customer_id": "HIDDEN"}'),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def in_scope(name, ingest=True):
    parts = name.split("/")
    ok = len(parts) == 3 and parts[0] == "raw" and parts[1] in SPECS and parts[2].endswith(".json")
    if ingest:
        ok = ok and not parts[2].startswith(("_", "."))
    return ok


def expected_typed(table):
    spec = SPECS[table]
    out = []
    for name, _, line in LINES:
        if not in_scope(name) or name.split("/")[1] != table or line.strip() == "":
            continue
        v = strict(line)
        if v is FAIL or not isinstance(v, dict):
            continue
        row = []
        for c in spec.columns:
            row.append(number_at(v, c.source_name) if c.target_type == "double"
                       else text_at(v, c.source_name))
        out.append(tuple(row))
    return sorted(out, key=repr)


@pytest.fixture()
def landed(spark, scratch):
    raw = f"{scratch}/raw"
    rz.land_raw_files(lines_df(spark), raw)
    return raw


def test_landing_takes_top_level_json_files_only(spark, scratch):
    got = rz.land_raw_files(lines_df(spark), f"{scratch}/raw").collect()
    names = {(r["table_name"], r["file_name"]) for r in got}
    assert names == {("orders", "o-1.json"), ("orders", "o-1-retry.json"),
                     ("orders", "_manifest.json"), ("customers", "c-1.json"),
                     ("customers", ".hidden.json")}
    assert len(got) == sum(1 for n, _, _ in LINES if in_scope(n, ingest=False))


def test_landing_again_replaces_a_name(spark, scratch):
    raw = f"{scratch}/raw"
    rz.land_raw_files(lines_df(spark), raw)
    again = spark.createDataFrame([("raw/orders/o-1.json", 1, '{"order_id": "NEW"}')],
                                  "file_name string, line_no bigint, line string")
    zone = rz.land_raw_files(again, raw)
    o1 = zone.where("file_name = 'o-1.json'").collect()
    assert [r["line"] for r in o1] == ['{"order_id": "NEW"}']
    assert zone.where("file_name = 'c-1.json'").count() == 3
    rows = zone.count()
    assert rz.land_raw_files(again, raw).count() == rows


@pytest.mark.parametrize("table", ["orders", "customers"])
def test_ingest_types_by_mapping(spark, scratch, landed, table):
    result = jobs.ingest(spark, landed, SPECS, f"{scratch}/wh")
    got = sorted((tuple(r) for r in result.tables[table].collect()), key=repr)
    assert got == expected_typed(table)


def test_rejects_and_counts(spark, scratch, landed):
    result = jobs.ingest(spark, landed, SPECS, f"{scratch}/wh")
    got = {(r["file_name"], r["line_no"]) for r in result.rejects.collect()}
    assert got == {("raw/orders/o-1.json", 6), ("raw/orders/o-1.json", 9),
                   ("raw/orders/o-1.json", 10), ("raw/customers/c-1.json", 3)}
    counts = {r["table_name"]: (r["read"], r["rejected"], r["written"]) for r in result.counts.collect()}
    assert counts["orders"] == (13, 3, 8) and counts["customers"] == (3, 1, 2)


def test_rerun_overwrite_same_rows_append_doubles(spark, scratch, landed):
    wh = f"{scratch}/wh"
    first = jobs.ingest(spark, landed, SPECS, wh).tables["orders"].count()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        jobs.ingest(spark, landed, SPECS, wh)
    assert jobs.ingest(spark, landed, SPECS, wh, mode="overwrite").tables["orders"].count() == first
    assert jobs.ingest(spark, landed, SPECS, wh, mode="append").tables["orders"].count() == 2 * first


def test_renamed_target_is_used_in_files_and_catalog(spark, scratch, landed):
    renamed = TableSpec("customers", (ColumnMapping("customer_id", "string", "id", "string"),
                                      ColumnMapping("name", "string", "full_name", "string")))
    table = jobs.ingest(spark, landed, {"customers": renamed}, f"{scratch}/wh").tables["customers"]
    assert table.columns == ["id", "full_name"]
    assert {r["full_name"] for r in table.collect()} == {"  Ann  ", "Boé"}


def test_republish_changes_columns_at_once(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([("a", 1.0)], "k string, v double")
    write_parquet(df, path)
    assert publish_table(spark, "republished", path, df.schema).columns == ["k", "v"]
    narrower = spark.createDataFrame([("a", "x")], "k string, w string")
    write_parquet(narrower, path, mode="overwrite")
    assert publish_table(spark, "republished", path, narrower.schema).collect()[0]["w"] == "x"


def test_overwriting_an_input_is_refused(spark, scratch):
    path = f"{scratch}/t"
    write_parquet(spark.range(3), path)
    with pytest.raises(ValueError):
        write_parquet(spark.read.parquet(path), path, mode="overwrite")


def test_existing_data_is_kept_unless_overwrite_is_asked_for(spark, scratch):
    path = f"{scratch}/t"
    write_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_parquet(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_mapping_rows_in_position_order():
    rows = [{"table_name": "t", "position": 2, "source_name": "b", "source_type": "string",
             "target_name": "b", "target_type": "string"},
            {"table_name": "t", "position": 1, "source_name": "a", "source_type": "double",
             "target_name": "a", "target_type": "double"}]
    assert [c.target_name for c in specs_from_rows(rows)["t"].columns] == ["a", "b"]


def test_field_inventory_on_odd_tables(spark):
    got = {(r["table_name"], r["field"]): (r["lines"], r["null_lines"], r["mapped"])
           for r in jobs.landed_field_inventory(spark, ODD).collect()}
    assert got[("orders", "amount")][2] is True
    assert not any(m for (t, f), (_, _, m) in got.items() if f in ("phone", "channel", "note"))


def test_upsert_latest_landed_record_wins(spark):
    base = spark.createDataFrame([("C1", "old", "e", "US"), ("C2", "keep", None, "GB")],
                                 "customer_id string, name string, email string, country string")
    landed = spark.createDataFrame(
        [("raw/customers/a.json", 1, "C1", "first", None, None),
         ("raw/customers/b.json", 1, "C1", "latest", None, "DE"),
         ("raw/customers/a.json", 2, "C3", "new", "n@x", None)],
        "path string, line_no bigint, customer_id string, name string, email string, country string")
    got = {r["customer_id"]: tuple(r) for r in jobs.merge_latest(base, landed, "customer_id").collect()}
    assert got == {"C1": ("C1", "latest", None, "DE"), "C2": ("C2", "keep", None, "GB"),
                   "C3": ("C3", "new", "n@x", None)}


def test_scan_json_infers_columns(spark, landed):
    df = rz.scan_json(spark, landed, "orders")
    assert {"order_id", "amount", "customer_id"} <= set(df.columns)
    assert df.count() == 8
    assert df.where(F.col("order_id") == "O1").count() == 2


def odd_landed():
    import duckdb
    return duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{ODD}/landed_lines.parquet')"
                      ).fetchall()


def odd_mapping():
    import duckdb
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{ODD}/column_mappings.parquet')").fetchall()
    cols = ("table_name", "position", "source_name", "source_type", "target_name", "target_type")
    return specs_from_rows([dict(zip(cols, r)) for r in rows])


def brute_ingest(lines, specs, skip_dot=True):
    typed, rejected = {t: [] for t in specs}, []
    for name, line_no, line in lines:
        parts = name.split("/")
        if len(parts) != 3 or parts[0] != "raw" or parts[1] not in specs or not parts[2].endswith(".json"):
            continue
        if parts[2].startswith("_") or (skip_dot and parts[2].startswith(".")):
            continue
        if line.strip() == "":
            continue
        v = strict(line)
        if v is FAIL or not isinstance(v, dict):
            rejected.append((parts[1], name, line_no, line))
            continue
        typed[parts[1]].append(tuple(
            number_at(v, c.source_name) if c.target_type == "double" else text_at(v, c.source_name)
            for c in specs[parts[1]].columns))
    return typed, rejected


def test_ingest_odd_tables_match_brute_force(spark, scratch):
    specs = odd_mapping()
    raw = f"{scratch}/raw"
    rz.land_raw_files(spark.read.parquet(f"{ODD}/landed_lines.parquet"), raw)
    result = jobs.ingest(spark, raw, specs, f"{scratch}/wh")
    typed, rejected = brute_ingest(odd_landed(), specs)
    for table in specs:
        got = sorted((tuple(r) for r in result.tables[table].collect()), key=repr)
        assert got == sorted(typed[table], key=repr), table
    got_rejects = sorted(tuple(r) for r in result.rejects.select(
        "table_name", "file_name", "line_no", "line").collect())
    assert got_rejects == sorted(rejected)


def test_landed_field_inventory_matches_brute_force(spark):
    from collections import Counter
    specs = odd_mapping()
    lines, nulls = Counter(), Counter()
    for name, _, line in odd_landed():
        parts = name.split("/")
        if len(parts) != 3 or parts[1] not in specs or not parts[2].endswith(".json") \
                or parts[2].startswith("_"):
            continue
        v = strict(line)
        if v is FAIL or not isinstance(v, dict):
            continue
        for k, x in v.items():
            lines[(parts[1], k)] += 1
            nulls[(parts[1], k)] += x is None
    got = {(r["table_name"], r["field"]): (r["lines"], r["null_lines"], r["mapped"])
           for r in jobs.landed_field_inventory(spark, ODD).collect()}
    assert got == {k: (n, nulls[k], k[1] in specs[k[0]].source_names) for k, n in lines.items()}


def test_insert_orders_sql_appends_landed_orders(spark):
    import duckdb
    typed, _ = brute_ingest(odd_landed(), odd_mapping())
    base = duckdb.sql(f"SELECT * FROM read_parquet('{ODD}/shop_orders.parquet')").fetchall()
    got = sorted((tuple(r) for r in jobs.insert_orders_sql(spark, ODD).collect()), key=repr)
    assert got == sorted(base + typed["orders"], key=repr)


@pytest.mark.parametrize("table,key", [("customers", "customer_id"), ("orders", "order_id")])
def test_upsert_matches_brute_force(spark, table, key):
    import duckdb
    specs = odd_mapping()
    latest = {}
    for name, line_no, line in sorted(odd_landed()):
        parts = name.split("/")
        if len(parts) != 3 or parts[1] != table or not parts[2].endswith(".json") \
                or parts[2].startswith(("_", ".")) or line.strip() == "":
            continue
        v = strict(line)
        if v is FAIL or not isinstance(v, dict):
            continue
        row = tuple(number_at(v, c.source_name) if c.target_type == "double"
                    else text_at(v, c.source_name) for c in specs[table].columns)
        if row[0] is not None:
            latest[row[0]] = row
    source = "shop_customers" if table == "customers" else "shop_orders"
    base = {}
    for r in duckdb.sql(f"SELECT * FROM read_parquet('{ODD}/{source}.parquet')").fetchall():
        if r[0] is not None:
            base.setdefault(r[0], set()).add(tuple(r))
    job = jobs.upsert_customers if table == "customers" else jobs.upsert_orders
    got = {r[key]: tuple(r) for r in job(spark, ODD).collect()}
    assert set(got) == set(base) | set(latest)
    for k, row in got.items():
        if k in latest:
            assert row == latest[k], k
        else:
            assert row in base[k], k


def test_landed_changes_match_brute_force(spark):
    import duckdb
    from collections import Counter
    specs = odd_mapping()
    typed, _ = brute_ingest(odd_landed(), specs)
    want = Counter()
    for table, source in (("customers", "shop_customers"), ("orders", "shop_orders")):
        rows = duckdb.sql(f"SELECT * FROM read_parquet('{ODD}/{source}.parquet')").fetchall()
        existing, ids = set(rows), {r[0] for r in rows if r[0] is not None}
        for rec in typed[table]:
            change = "unchanged" if rec in existing else "changed" if rec[0] in ids else "new"
            want[(table, change)] += 1
    got = {(r["table_name"], r["change"]): r["records"] for r in jobs.landed_changes(spark, ODD).collect()}
    assert got == dict(want)


def test_ingest_counts_match_brute_force(spark):
    from collections import Counter
    specs = odd_mapping()
    typed, rejected = brute_ingest(odd_landed(), specs)
    read = Counter()
    for name, _, _ in odd_landed():
        parts = name.split("/")
        if len(parts) == 3 and parts[1] in specs and parts[2].endswith(".json") \
                and not parts[2].startswith(("_", ".")):
            read[parts[1]] += 1
    rejects = Counter(r[0] for r in rejected)
    got = {r["table_name"]: (r["read"], r["rejected"], r["written"])
           for r in jobs.ingest_counts(spark, ODD).collect()}
    assert got == {t: (read[t], rejects[t], len(typed[t])) for t in specs}
