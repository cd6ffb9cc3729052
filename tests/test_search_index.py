"""The stored search index: batches add up, and misspelt words are found as by comparing all words."""

from __future__ import annotations

from pathlib import Path

import duckdb
from brute import tokens
from conftest import ODD
from pyspark.sql import functions as F

from duneflow.operators import documents, search
from duneflow.plans.documents import fuzzy_search
from duneflow.sources import search_index
from duneflow.sources.tables import doc_puts, search_requests


def test_scores_equal_a_search_over_all_texts(spark, scratch):
    puts, requests = doc_puts(spark, ODD), search_requests(spark, ODD)
    texts = search.document_text(documents.current_documents(puts))
    old = texts.withColumn("text", F.lit("kami kifenwa an older version"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    search_index.add_texts(old.where(half).withColumn("version", F.lit(1).cast("bigint")), scratch + "/index")
    search_index.add_texts(texts.withColumn("version", F.lit(2).cast("bigint")), scratch + "/index")
    rows = lambda df: {(r.request_id, r["rank"]): (r.doc_id, round(r.score, 9), r.total_hits) for r in df.collect()}
    want = rows(search.batch_search(documents.current_documents(puts), requests))
    assert want and rows(search_index.search_stored(spark, scratch + "/index", requests)) == want


def test_a_search_reads_the_folders_of_its_words(spark, scratch):
    texts = spark.createDataFrame([("i", str(k), 1, f"word{k} common") for k in range(200)], "index_name string, doc_id string, version long, text string")
    search_index.add_texts(texts, scratch + "/index")
    wanted = spark.createDataFrame([("i", "word7")], "index_name string, term string")
    own = wanted.select(search_index._bucket(F.col("term"))).first()[0]
    for folder in Path(scratch, "index").glob("bucket=*"):
        if folder.name not in ("bucket=-1", f"bucket={own}"):
            (folder / "unreadable.parquet").write_text("not a Parquet file")
    found = search_index.postings(spark, scratch + "/index", wanted, search_index.documents(spark, scratch + "/index"))
    assert [(r.doc_id, r.term) for r in found.collect()] == [("7", "word7")]


def near(a: str, b: str) -> bool:
    """Equal once at most one letter is added, left out or replaced."""
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + 1 :] == b[start + 1 :] or a[start:] == b[start + 1 :] or a[start + 1 :] == b[start:]


def test_similar_terms_equal_a_comparison_of_all(spark):
    terms = ["a", "b", "ab", "ba", "abc", "abd", "acb", "bc", "kettle", "ketle", "kettel", "kettles", "xkettle", "é", "ée", "été", "ete", "x" * 9000]
    table = spark.createDataFrame([("i", t) for t in terms], "index_name string, term string")
    got = search.similar_terms(table, table.withColumnRenamed("term", "word"))
    assert {(r.word, r.term) for r in got.collect()} == {(a, b) for a in terms for b in terms if near(a, b)}


def test_misspelt_requests(spark):
    requests = duckdb.sql(f"SELECT request_id, index_name, query_text FROM read_parquet('{ODD}/search_requests.parquet')").fetchall()
    words = {(r, i, w[:3] + w[4:]) for r, i, text in requests for w in tokens(text)}
    docs = {(r.index_name, r.doc_id): set(tokens(r.text)) for r in search.document_text(documents.current_documents(doc_puts(spark, ODD))).collect()}
    want = {}
    for request, index in {(r, i) for r, i, _ in words}:
        asked = [w for r, _, w in words if r == request]
        for (name, doc_id), held in docs.items():
            if name == index and all(any(near(w, t) for t in held) for w in asked):
                want[request, doc_id] = sum(w not in held for w in asked)
    got = fuzzy_search(doc_puts(spark, ODD), spark.createDataFrame(list(words), "request_id bigint, index_name string, term string"))
    assert want and {(r.request_id, r.doc_id): r.misspelt for r in got.collect()} == want
