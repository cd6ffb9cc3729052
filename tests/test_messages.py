"""Message jobs against plain-Python versions over the odd tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import duckdb
import pytest
from brute import FAIL, close, number_at, payload, strict, string_at
from conftest import ODD

from duneflow.plans import messages as jobs


def table(name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{ODD}/{name}.parquet')").fetchall()


@pytest.fixture(scope="module")
def queue():
    rows = table("queue_messages")
    return {r[0]: r for r in rows}, rows


def _numbers_as_floats(v):
    if isinstance(v, dict):
        return {k: _numbers_as_floats(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_numbers_as_floats(x) for x in v]
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(t):
    """Payloads compare as JSON values: 21 and 21.0 are the same number."""
    return t[0], json.dumps(_numbers_as_floats(t[1]), sort_keys=True), t[2]


def test_parse_json_or_raw(spark, queue):
    _, rows = queue
    got = [(r["message_id"], json.loads(r["p"]), r["is_raw"]) for r in
           jobs.parse_json_or_raw(spark, ODD).selectExpr("message_id", "to_json(payload) p",
                                                         "is_raw").collect()]
    want = [(r[0], payload(r[2]), strict(r[2]) is FAIL) for r in rows]
    assert Counter(map(_key, got)) == Counter(map(_key, want))


def test_unparseable_messages(spark, queue):
    by_id, _ = queue
    got = {r["message_id"]: r["body"] for r in jobs.unparseable_messages(spark, ODD).collect()}
    want = {i: r[2] for i, r in by_id.items() if strict(r[2]) is FAIL}
    assert got == want


def test_message_event_counts(spark, queue):
    by_id, _ = queue
    messages, customers = Counter(), defaultdict(set)
    for r in by_id.values():
        p = payload(r[2])
        key = (r[1], string_at(p, "event"))
        messages[key] += 1
        if string_at(p, "customer_id") is not None:
            customers[key].add(string_at(p, "customer_id"))
    got = {(r["queue_name"], r["event"]): (r["messages"], r["customers"])
           for r in jobs.message_event_counts(spark, ODD).collect()}
    assert got == {k: (n, len(customers[k])) for k, n in messages.items()}


def placed(by_id):
    for r in by_id.values():
        p = payload(r[2])
        if r[1] == "order-events" and isinstance(p, dict) and p.get("event") == "order_placed":
            yield r, p


def test_order_event_revenue(spark, queue):
    by_id, _ = queue
    want: dict = defaultdict(lambda: [0, None])
    for r, p in placed(by_id):
        cur = string_at(p, "currency")
        key = (r[3].astimezone(dt.timezone.utc).date(), cur.strip().upper() if cur else None)
        want[key][0] += 1
        amount = number_at(p, "amount")
        if amount is not None:
            want[key][1] = (want[key][1] or 0.0) + amount
    got = {(r["day"], r["currency"]): (r["orders"], r["revenue"])
           for r in jobs.order_event_revenue(spark, ODD).collect()}
    assert set(got) == set(want)
    for k, (n, rev) in want.items():
        assert got[k][0] == n and close(got[k][1], rev), k


def test_reconcile_order_events(spark, queue):
    by_id, _ = queue
    order_rows = Counter(r[0] for r in table("shop_orders"))
    want = {}
    for r, p in placed(by_id):
        oid = string_at(p, "order_id")
        n = order_rows.get(oid, 0) if oid is not None else 0
        want[r[0]] = (oid, n, n > 0)
    got = {r["message_id"]: (r["order_id"], r["order_rows"], r["matched"])
           for r in jobs.reconcile_order_events(spark, ODD).collect()}
    assert got == want


def test_customer_overview(spark, queue):
    by_id, _ = queue
    orders, spent = Counter(), {}
    for o in table("shop_orders"):
        orders[o[1]] += 1
        if o[3] is not None:
            spent[o[1]] = spent.get(o[1], 0.0) + o[3]
    events = defaultdict(set)
    for r in by_id.values():
        cid = string_at(payload(r[2]), "customer_id")
        if cid is not None:
            events[cid].add(r[0])
    current = {}
    for d in table("doc_puts"):
        key = (d[1], d[0])
        if key not in current or (d[2], d[3]) > (current[key][2], current[key][3]):
            current[key] = d
    tickets = Counter()
    for (index, _), d in current.items():
        src = json.loads(d[4])
        if index == "tickets" and string_at(src, "status") == "open" and string_at(src, "customer_id"):
            tickets[src["customer_id"]] += 1
    got = {r["customer_id"]: r for r in jobs.customer_overview(spark, ODD).collect()}
    ids = {c[0] for c in table("shop_customers")}
    assert set(got) == ids
    for cid in ids:
        r = got[cid]
        assert (r["orders"], r["events"], r["open_tickets"]) == (
            orders.get(cid, 0), len(events.get(cid, ())), tickets.get(cid, 0)), cid
        assert close(r["spent"], spent.get(cid)), cid


def test_envelope_time_is_one_value_per_run(spark):
    rows = jobs.envelope_messages(spark, ODD).select("indexed_at").distinct().collect()
    assert len(rows) == 1


def strings_of(value):
    """String values at every depth."""
    if isinstance(value, str):
        return [value]
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else []
    return [s for v in inner for s in strings_of(v)]


def test_search_messages_matches_brute_force(spark, queue):
    from brute import bm25_rank, tokens
    by_id, _ = queue
    docs = {}
    for mid, r in by_id.items():
        p = payload(r[2])
        docs[mid] = tokens(" ".join(strings_of(p)))
    requests = duckdb.sql(f"SELECT * FROM read_parquet('{ODD}/search_requests.parquet')").fetchall()
    want = {}
    for request_id, _, query_text, size in requests:
        total, top = bm25_rank(docs, query_text, size if size is not None else 10)
        for rank, (doc_id, score) in enumerate(top, 1):
            want[(request_id, rank)] = (doc_id, score, total)
    got = {(r["request_id"], r["rank"]): (r["doc_id"], r["score"], r["total_hits"])
           for r in jobs.search_messages(spark, ODD).collect()}
    assert set(got) == set(want)
    for k, (doc_id, score, total) in want.items():
        assert got[k][0] == doc_id and got[k][2] == total and close(got[k][1], score), k
