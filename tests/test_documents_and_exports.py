"""Document store, listing, exports and approximate aggregates."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import duckdb
import pytest
from brute import number_at
from conftest import ODD, SMALL
from pyspark.sql import functions as F

from duneflow.operators import documents as docs_op
from duneflow.operators import search
from duneflow.plans import batch, documents, reports
from duneflow.sources import document_store as store
from duneflow.sources.export import FILE_ROWS, export_delimited

T = dt.datetime(2025, 3, 1)
PUT_SCHEMA = "index_name string, doc_id string, version bigint, put_at timestamp, source string"


def puts(spark, rows):
    return spark.createDataFrame(rows, PUT_SCHEMA)


def test_newest_version_wins_and_stale_puts_change_nothing(spark, scratch):
    folder = f"{scratch}/store"
    store.put_documents(puts(spark, [
        ("articles", "1", 1, T, '{"title": "first"}'),
        ("articles", "1", 2, T + dt.timedelta(hours=1), '{"title": "second"}'),
    ]), folder)
    store.put_documents(puts(spark, [
        ("articles", "1", 1, T + dt.timedelta(hours=2), '{"title": "stale"}'),
        ("articles", "1", 2, T + dt.timedelta(hours=1), '{"title": "second"}'),
        ("tickets", "1", 1, T, '{"title": "other index"}'),
    ]), folder)
    got = {(r["index_name"], r["doc_id"]): (r["version"], json.loads(r["s"])) for r in
           store.current_sources(spark, folder).selectExpr("*", "to_json(source) s").collect()}
    assert got == {("articles", "1"): (2, {"title": "second"}),
                   ("tickets", "1"): (1, {"title": "other index"})}


def test_match_all_pages_but_counts_everything(spark):
    rows = [("articles", f"d{i:02d}", 1, T, json.dumps({"title": str(i)})) for i in range(12)]
    docs = docs_op.current_documents(puts(spark, rows))
    got = documents.match_all(docs, 10).collect()
    assert sorted(r["doc_id"] for r in got) == [f"d{i:02d}" for i in range(10)]
    assert {r["total"] for r in got} == {12}


def test_search_unknown_term_and_empty_query_give_no_hits(spark):
    docs = docs_op.current_documents(puts(spark, [("articles", "a", 1, T, '{"title": "Zélnymi KAMI"}')]))
    assert documents.search_text(docs, "articles", "nothing here", 10).count() == 0
    assert documents.search_text(docs, "articles", "  ???  ", 10).count() == 0
    hit = documents.search_text(docs, "articles", "zélnymi", 10).collect()
    assert [r["doc_id"] for r in hit] == ["a"] and hit[0]["total_hits"] == 1


def test_highlights_mark_query_words(spark):
    docs = docs_op.current_documents(puts(spark, [
        ("articles", "a", 1, T, '{"title": "Kami lo", "content": "nothing. More KAMI here! kamikaze"}')]))
    requests = spark.createDataFrame([(1, "articles", "kami", None)],
                                     "request_id bigint, index_name string, query_text string, size int")
    got = [r["passage"] for r in search.highlights(docs, requests, search.batch_search(docs, requests))
           .orderBy("passage_no").collect()]
    assert got == ["<em>Kami</em> lo nothing.", "More <em>KAMI</em> here!"]


def test_export_documents_round_trip(spark):
    got = {(r["index_name"], r["doc_id"]): json.loads(r["json"])
           for r in documents.export_documents(spark, ODD).collect()}
    current = {}
    for d in duckdb.sql(f"SELECT * FROM read_parquet('{ODD}/doc_puts.parquet')").fetchall():
        key = (d[1], d[0])
        if key not in current or (d[2], d[3]) > (current[key][2], current[key][3]):
            current[key] = d
    assert got.keys() == current.keys()
    assert all(got[k] == json.loads(d[4]) for k, d in current.items())


def test_delimited_export_reads_back_unchanged(spark, scratch):
    # Made-up cells with separators, quotes, line breaks and padding.
    rows = [("a\tb", 'say "hi"', "line1\nline2", "  padded  ", None, "", 1.5),
            ("plain", "x,y", "\\back", " ", "z", None, None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string, "
                                     "c6 string, amount double")
    got = sorted(tuple(r) for r in export_delimited(df, f"{scratch}/out", "\t").collect())
    want = sorted(tuple("" if v is None else str(v) for v in r) for r in rows)
    assert got == want


def test_materialize_query_text_cells(spark):
    rows = batch.materialize_query(spark, SMALL).collect()
    expected = {(r["customer_name"] or "", r["country"] or ""): (r["orders"], r["total_spent"])
                for r in reports.spend_by_customer(spark, SMALL).collect()}
    assert len(rows) == len(expected)
    for r in rows:
        orders, total = expected[(r["customer_name"], r["country"])]
        assert r["orders"] == str(orders)
        assert (r["total_spent"] == "" and total is None) or float(r["total_spent"]) == total


def test_export_delimited_job_keeps_all_wide_rows(spark):
    assert batch.export_delimited(spark, ODD).count() == reports.wide_table(spark, ODD).count()


def exact_distinct(wide_rows, key, value):
    seen = defaultdict(set)
    for r in wide_rows:
        if r[value] is not None:
            seen[r[key]].add(r[value])
    return seen


def test_approx_distinct_buyers_within_five_percent(spark):
    wide = reports.wide_table(spark, ODD).collect()
    exact = exact_distinct(wide, "country", "customer_id")
    got = {r["country"]: r["buyers"] for r in
           reports.approx_distinct_customers_by_country(spark, ODD).collect()}
    assert set(got) == {r["country"] for r in wide}
    for country, n in got.items():
        assert abs(n - len(exact[country])) <= max(1, 0.05 * len(exact[country])), country


def test_approx_quantiles_within_rank_error(spark):
    amounts = defaultdict(list)
    for r in reports.wide_table(spark, ODD).collect():
        if r["amount"] is not None:
            amounts[r["country"]].append(r["amount"])
    got = reports.approx_amount_quantiles_by_country(spark, ODD).collect()
    assert {r["country"] for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r["country"]])
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in values if v < r[name])
            hi = sum(1 for v in values if v <= r[name])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r["country"], name)


def test_price_percentiles_within_rank_error(spark):
    prices = defaultdict(list)
    for r in docs_op.current_documents(spark.read.parquet(f"{ODD}/doc_puts.parquet")).where(
            F.col("index_name") == "products").selectExpr("to_json(doc) j").collect():
        d = json.loads(r["j"])
        p = number_at(d, "price")
        if p is not None:
            prices[d.get("in_stock") if isinstance(d.get("in_stock"), bool) else None].append(p)
    for r in documents.approx_price_percentiles(spark, ODD).collect():
        values = sorted(prices[r["in_stock"]])
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            lo = sum(1 for v in values if v < r[name])
            hi = sum(1 for v in values if v <= r[name])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r["in_stock"], name)


@pytest.mark.parametrize("job", [documents.approx_distinct_authors, documents.put_documents,
                                 documents.search_match_all])
def test_document_jobs_cover_every_index(spark, job):
    assert job(spark, ODD).count() > 0


def test_structured_query_filters_and_metrics(spark):
    rows = [("products", "p1", 1, T, '{"price": 10, "in_stock": true, "tags": ["a"]}'),
            ("products", "p2", 1, T, '{"price": "20.5", "in_stock": false}'),
            ("products", "p3", 1, T, '{"price": null, "in_stock": true}'),
            ("products", "p4", 1, T, '{"in_stock": "yes", "price": 40}')]
    docs = docs_op.current_documents(puts(spark, rows))
    def ids(cond):
        return sorted(r["doc_id"] for r in docs_op.find(docs, cond).collect())
    assert ids(docs_op.equals("in_stock", True)) == ["p1", "p3"]
    assert ids(docs_op.between("price", 15, None)) == ["p2", "p4"]
    assert ids(docs_op.exists("price") & ~docs_op.equals("in_stock", False)) == ["p1", "p4"]
    assert ids(docs_op.exists("tags") | docs_op.equals("in_stock", False)) == ["p1", "p2"]
    assert ids(docs_op.exists("missing")) == []
    m = docs_op.metrics(docs, {"in_stock": docs_op.text("in_stock")}, {"price": docs_op.number("price")})
    got = {r["in_stock"]: (r["docs"], r["price_count"], r["price_sum"]) for r in m.collect()}
    assert got == {None: (3, 2, 30.5), "yes": (1, 1, 40.0)}


def test_approx_distinct_authors_within_five_percent(spark):
    authors = defaultdict(set)
    countries = set()
    for r in docs_op.current_documents(spark.read.parquet(f"{ODD}/doc_puts.parquet")).where(
            F.col("index_name") == "articles").selectExpr("to_json(doc) j").collect():
        d = json.loads(r["j"])
        author = d.get("author") if isinstance(d.get("author"), dict) else {}
        country = author.get("country") if isinstance(author.get("country"), str) else None
        countries.add(country)
        if isinstance(author.get("name"), str):
            authors[country].add(author["name"])
    got = {r["author_country"]: r["authors"] for r in documents.approx_distinct_authors(spark, ODD).collect()}
    assert set(got) == countries
    for country, n in got.items():
        exact = len(authors[country])
        assert abs(n - exact) <= max(1, 0.05 * exact), country


def test_exports_of_many_rows_are_several_files(spark, scratch):
    rows = spark.range(2 * FILE_ROWS + 1).coalesce(1)
    back = export_delimited(rows, f"{scratch}/export")
    assert len(back.inputFiles()) == 3 and back.select(F.count_distinct("id")).first()[0] == 2 * FILE_ROWS + 1
