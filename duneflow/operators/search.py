"""Full-text search over documents with BM25 ranking.

Text of a document is its ``title`` and ``content`` strings joined by a space;
tokens are lower-cased runs of letters, digits and ``_``. Per index, with N
documents, document frequency df(t), term count tf in a document, document
length dl and mean length avgdl, a document scores, over the distinct query
terms it holds,

    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))

with k1 = 1.2 and b = 0.75 (Robertson and Zaragoza, "The Probabilistic
Relevance Framework: BM25 and Beyond", 2009).

Everything is a join or aggregation over a postings table (index, doc, term,
tf, dl): query terms join postings on (index, term) - the query side is small
and is broadcast while its measured size allows - and scores sum per
(request, document). Ranking keeps the top hits per request in two rounds
(hash slices first), so a request that matches most documents never ranks
all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duneflow.functions.json import all_strings, field_string, select_where
from duneflow.functions.text import tokens
from duneflow.operators.messages import payload_of
from duneflow.session import configure

K1 = 1.2
B = 0.75
DEFAULT_SIZE = 10
WORD_CHAR = r"[\p{L}\p{N}_]"


def document_text(docs: DataFrame) -> DataFrame:
    """(index_name, doc_id, text) of current documents."""
    v = F.col("doc")
    text = F.concat(F.coalesce(field_string(v, "$.title"), F.lit("")), F.lit(" "),
                    F.coalesce(field_string(v, "$.content"), F.lit("")))
    return docs.select("index_name", "doc_id", text.alias("text"))


def message_text(messages: DataFrame, index_name: str = "messages") -> DataFrame:
    """(index_name, doc_id, text) of distinct messages: the doc id is the
    message id and the text joins the payload's string values at every depth
    (the raw body for a body that is not JSON)."""
    configure(messages.sparkSession)
    payload, _ = payload_of(F.col("body"))
    text = F.array_join(all_strings(payload), " ")
    # Copies of a message are identical rows: a distinct over all of them is a
    # hash aggregation that combines copies map-side.
    distinct = messages.select("message_id", "queue_name", "body", "sent_at").distinct()
    return distinct.select(F.lit(index_name).alias("index_name"), F.col("message_id").alias("doc_id"),
                           F.coalesce(text, F.lit("")).alias("text"))


def tokenized(texts: DataFrame) -> DataFrame:
    return texts.select("index_name", "doc_id", tokens(F.col("text")).alias("tokens"))


def postings(toks: DataFrame) -> DataFrame:
    """(index_name, doc_id, term, tf, dl): one row per term of a document."""
    exploded = toks.select("index_name", "doc_id", F.size("tokens").alias("dl"),
                           F.explode("tokens").alias("term"))
    return exploded.groupBy("index_name", "doc_id", "term", "dl").agg(
        F.count(F.lit(1)).alias("tf"))


def index_stats(toks: DataFrame) -> DataFrame:
    """(index_name, n_docs, avgdl) over all documents of each index."""
    return toks.groupBy("index_name").agg(F.count(F.lit(1)).alias("n_docs"),
                                          F.avg(F.size("tokens")).alias("avgdl"))


def term_statistics(toks: DataFrame) -> DataFrame:
    """(index_name, term, docs, occurrences) for every term of an index."""
    return postings(toks).groupBy("index_name", "term").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("tf").alias("occurrences"))


def query_terms(requests: DataFrame) -> DataFrame:
    """(request_id, index_name, term) for the distinct tokens of each query."""
    return requests.select("request_id", "index_name",
                           F.explode(F.array_distinct(tokens(F.col("query_text")))).alias("term"))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, by ``order`` (which must be total).

    As ``k`` is a plain number, every task first keeps its own best k rows of a
    group, so that few rows are shuffled however large a group is.
    """
    ranked = df.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_name) <= k)


def score_hits(toks: DataFrame, requests: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """(request_id, doc_id, score) for every document of the request's index
    holding at least one query token. ``stats`` overrides N and avgdl.

    Only postings of query terms are built: the exploded tokens are first
    semi-joined to the distinct (index, term) pairs of the requests - a small
    side, broadcast while its measured size allows - so the full postings of
    every term are never aggregated or shuffled. Document length comes from
    the token array of the row itself.
    """
    qterms = query_terms(requests)
    wanted = qterms.select("index_name", "term").distinct()
    exploded = toks.select("index_name", "doc_id", F.size("tokens").alias("dl"),
                           F.explode("tokens").alias("term"))
    posts = (exploded.join(wanted, ["index_name", "term"], "left_semi")
             .groupBy("index_name", "doc_id", "term", "dl").agg(F.count(F.lit(1)).alias("tf")))
    return score_postings(qterms, posts, stats if stats is not None else index_stats(toks))


def score_postings(qterms: DataFrame, posts: DataFrame, stats: DataFrame) -> DataFrame:
    """(request_id, doc_id, score) from the postings of the query terms."""
    df_t = posts.groupBy("index_name", "term").agg(F.count(F.lit(1)).alias("df"))
    m = (qterms.join(posts, ["index_name", "term"]).join(df_t, ["index_name", "term"])
         .join(stats, "index_name"))
    n, df, tf = F.col("n_docs"), F.col("df"), F.col("tf")
    idf = F.log(F.lit(1.0) + (n - df + 0.5) / (df + 0.5))
    norm = tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.col("avgdl"))
    part = idf * tf * F.lit(K1 + 1) / norm
    return m.groupBy("request_id", "doc_id").agg(F.sum(part).alias("score"))


def similar_terms(terms: DataFrame, words: DataFrame) -> DataFrame:
    """The ``terms`` (index_name, term) that equal a word of ``words``
    (index_name, word) or do so once one letter is added, left out or replaced.

    One change leaves one half of a term as it is. Terms are thus looked up by
    their length and either half, which a word can work out for each length
    that is near enough, and only terms that share a half are compared.
    """
    def half(side: str, letters: Column, run: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), letters.alias("letters"), run.alias("run"))

    def halves(text: Column, letters: Column) -> list[Column]:
        start = F.floor(letters / 2).cast("int")
        return [half("start", letters, F.left(text, start)), half("end", letters, F.right(text, letters - start))]

    t, w = F.col("term"), F.col("word")
    keyed = terms.select("index_name", "term", F.inline(F.array(*halves(t, F.length(t)))))
    asked = words.select("index_name", "word", F.inline(F.array(*[h for n in (-1, 0, 1) for h in halves(w, F.length(w) + n)])))
    return (keyed.join(asked, ["index_name", "side", "letters", "run"]).where(F.levenshtein("word", "term", 1) >= 0)
            .select("index_name", "word", "term").distinct())


def rank_hits(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Top ``size`` hits per request (null size: 10) with the true hit count:
    (request_id, rank, doc_id, score, total_hits).

    Hits are counted apart from the ranking, over the same shuffled scores. The
    largest size asked for bounds the ranking. Scores are compared after
    rounding to 10 decimals so float summation noise does not break ties that
    doc_id should break."""
    sizes = requests.select("request_id", F.coalesce("size", F.lit(DEFAULT_SIZE)).alias("size"))
    most = sizes.agg(F.max("size")).first()[0] or 0
    totals = hits.groupBy("request_id").agg(F.count("score").alias("total_hits"))
    order = [F.round("score", 10).desc(), F.col("doc_id").asc()]
    top = top_per_group(hits, ["request_id"], order, most)
    return (top.join(sizes, "request_id").where(F.col("rank") <= F.col("size")).join(totals, "request_id")
            .select("request_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score", "total_hits"))


def batch_search(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every request against the current documents of its index."""
    toks = tokenized(document_text(docs))
    return rank_hits(score_hits(toks, requests), requests)


def filtered_search(docs: DataFrame, requests: DataFrame, index_name: str = "tickets",
                    statuses: tuple[str, ...] = ("open", "pending")) -> DataFrame:
    """Search one index, keeping hits whose ``status`` is in ``statuses``.

    N, df and avgdl still count every document of the index; the filter only
    removes hits."""
    idx = docs.where(F.col("index_name") == index_name)
    toks = tokenized(document_text(idx))
    reqs = requests.where(F.col("index_name") == index_name)
    allowed = select_where(idx, field_string(F.col("doc"), "$.status").isin(*statuses), "doc_id")
    hits = score_hits(toks, reqs).join(allowed, "doc_id", "left_semi")
    return rank_hits(hits, reqs)


def phrase_matches(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, doc_id, occurrences) for documents holding a query's
    tokens (two or more) consecutively and in order.

    Documents that hold all of a query's words are found first, by one row per
    word. Only in these is the phrase looked for, within their own tokens.
    """
    toks = tokenized(document_text(docs))
    q = requests.select("request_id", "index_name", tokens(F.col("query_text")).alias("qt")).where(F.size("qt") >= 2)
    words = F.array_distinct("qt")
    terms = q.select("request_id", "index_name", F.size(words).alias("n"), F.explode(words).alias("term"))
    held = toks.select("index_name", "doc_id", F.explode(F.array_distinct("tokens")).alias("term"))
    full = (terms.join(held, ["index_name", "term"]).groupBy("request_id", "index_name", "doc_id", "n")
            .agg(F.count(F.lit(1)).alias("found")).where("found = n"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - F.size("qt") + 1, F.lit(1)))
    matches = F.size(F.filter(starts, lambda p: F.slice("tokens", p, F.size("qt")) == F.col("qt")))
    return (full.select("request_id", "index_name", "doc_id").join(toks, ["index_name", "doc_id"])
            .join(q.select("request_id", "qt"), "request_id")
            .select("request_id", "doc_id", matches.cast("bigint").alias("occurrences")).where("occurrences > 0"))


def highlight_pattern(query_tokens: Column) -> Column:
    """A case-insensitive pattern matching any query token as a whole token."""
    return F.concat(F.lit("(?iu)(?<!" + WORD_CHAR + ")("), F.array_join(query_tokens, "|"),
                    F.lit(")(?!" + WORD_CHAR + ")"))


def highlights(docs: DataFrame, requests: DataFrame, hits: DataFrame,
               open_tag: str = "<em>", close_tag: str = "</em>") -> DataFrame:
    """Passages (sentences) of each hit that hold a query token, with every
    query token marked: (request_id, rank, doc_id, passage_no, passage)."""
    texts = document_text(docs)
    q = requests.select("request_id", "index_name",
                        F.array_distinct(tokens(F.col("query_text"))).alias("qt"))
    h = (hits.join(q, "request_id").join(texts, ["index_name", "doc_id"])
         .select("request_id", "rank", "doc_id", "qt",
                 F.posexplode(F.split("text", r"(?<=[.!?;])\s+")).alias("passage_no", "passage")))
    holding = h.where(F.arrays_overlap(tokens(F.col("passage")), F.col("qt")))
    marked = F.regexp_replace("passage", highlight_pattern(F.col("qt")),
                              F.lit(open_tag + "$1" + close_tag))
    return holding.select("request_id", "rank", "doc_id", "passage_no", marked.alias("passage"))

