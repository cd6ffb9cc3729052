"""Versioned JSON documents: current versions and structured analytics.

Puts are rows ``(index_name, doc_id, version, put_at, source)``. The current
document of an (index, id) is its put with the highest version, ties to the
latest ``put_at``; a stale put arriving late or a repeated put changes
nothing. Resolution is a ``max_by`` aggregation, combined map-side, so an id
put very many times never gathers its puts in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duneflow.functions.dates import iso_day, month_start
from duneflow.functions.json import (field_boolean, field_number, field_string, json_type,
                                     object_entries, select_where)
from duneflow.session import checkpoint_root, configure


def current_documents(puts: DataFrame) -> DataFrame:
    """One row per (index_name, doc_id): its current version, put_at and
    source text, plus ``doc``, the source parsed as a VARIANT."""
    configure(puts.sparkSession)
    latest = F.max_by(F.struct("version", "put_at", "source"), F.struct("version", "put_at"))
    return (puts.groupBy("index_name", "doc_id").agg(latest.alias("cur"))
            .select("index_name", "doc_id", "cur.version", "cur.put_at", "cur.source",
                    F.try_parse_json("cur.source").alias("doc")))


def document_history(puts: DataFrame, partitions: int | None = None) -> DataFrame:
    """From when to when each version of a document was the current one.

    A put takes effect unless a higher version came before it or with it, and
    lasts until the next that does; the last has no end.

    One document may hold a large share of all puts, so puts are ranged by
    document and time, and each range works out its own part. What a document's
    earlier and later ranges add is at most one row per range, and is broadcast.
    """
    document = ["index_name", "doc_id"]
    ranges = partitions or int(puts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(puts.sparkSession)
    ranged = (puts.groupBy(*document, "put_at").agg(F.max("version").alias("version"))
              .repartitionByRange(ranges, *document, "put_at").withColumn("part", F.spark_partition_id()).checkpoint())
    slice_order = Window.partitionBy("part", *document).orderBy("put_at")
    slices = Window.partitionBy(*document).orderBy("part")
    before = (ranged.groupBy("part", *document).agg(F.max("version").alias("high"))
              .withColumn("before", F.max("high").over(slices.rowsBetween(Window.unboundedPreceding, -1)))
              .where("before is not null").drop("high"))
    current = (ranged.withColumn("high", F.max("version").over(slice_order)).join(F.broadcast(before), ["part", *document], "left")
               .where(F.col("version") >= F.greatest("high", "before")))
    after = (current.groupBy("part", *document).agg(F.min("put_at").alias("start"))
             .withColumn("after", F.lead("start").over(slices)).where("after is not null").drop("start"))
    return (current.withColumn("next", F.lead("put_at").over(slice_order)).join(F.broadcast(after), ["part", *document], "left")
            .select(*document, "version", F.col("put_at").alias("valid_from"), F.coalesce("next", "after").alias("valid_to")))


def of_index(docs: DataFrame, index_name: str) -> DataFrame:
    return docs.where(F.col("index_name") == index_name)


def field_inventory(docs: DataFrame) -> DataFrame:
    """Per (index, top-level field): documents holding it, documents where
    it is null, and the sorted JSON types of its non-null values."""
    members = docs.select("index_name", F.explode(object_entries(F.col("doc"))).alias("field", "value"))
    kind = json_type(F.col("value"))
    return (members.groupBy("index_name", "field")
            .agg(F.count(F.lit(1)).alias("docs"), F.count_if(kind == "null").alias("null_docs"),
                 F.array_sort(F.collect_set(F.when(kind != "null", kind))).alias("types")))


def tag_counts(docs: DataFrame) -> DataFrame:
    """Current documents per (index, tag); tags are the string elements of a
    top-level ``tags`` array."""
    tags = F.try_variant_get("doc", "$.tags", "array<variant>")
    elements = docs.select("index_name", "doc_id", F.explode(tags).alias("t"))
    strings = elements.where(F.schema_of_variant("t") == "STRING").select(
        "index_name", "doc_id", F.try_variant_get("t", "$", "string").alias("tag"))
    return strings.groupBy("index_name", "tag").agg(F.count_distinct("doc_id").alias("docs"))


def docs_per_month(docs: DataFrame, index_name: str = "articles") -> DataFrame:
    """Documents per month of a valid ``published`` day (``yyyy-MM-dd``)."""
    month = month_start(iso_day(field_string(F.col("doc"), "$.published")))
    return (select_where(of_index(docs, index_name), month.isNotNull(), month.alias("month"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("docs")))


def price_stats(docs: DataFrame, index_name: str = "products") -> DataFrame:
    """Documents and price statistics per ``in_stock`` value (null a group)."""
    d = of_index(docs, index_name).select(
        field_boolean(F.col("doc"), "$.in_stock").alias("in_stock"),
        field_number(F.col("doc"), "$.price").alias("price"))
    return d.groupBy("in_stock").agg(
        F.count(F.lit(1)).alias("docs"), F.count("price").alias("priced"),
        F.min("price").alias("price_min"), F.max("price").alias("price_max"),
        F.avg("price").alias("price_avg"), F.sum("price").alias("price_sum"))


def query_documents(docs: DataFrame, index_name: str = "products") -> DataFrame:
    """In-stock documents grouped by the floor of a numeric ``rating``, with
    price statistics."""
    in_stock = find(of_index(docs, index_name), equals("in_stock", True))
    m = metrics(in_stock, {"rating_floor": F.floor(number("rating")).cast("bigint")},
                {"price": number("price")}, ("count", "min", "max", "avg"))
    return m.select("rating_floor", "docs", F.col("price_count").alias("priced"),
                    F.col("price_min").alias("price_min"), F.col("price_max").alias("price_max"),
                    F.col("price_avg").alias("price_avg"))


def approx_price_percentiles(docs: DataFrame, index_name: str = "products",
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of prices per ``in_stock``."""
    price = field_number(F.col("doc"), "$.price")
    d = select_where(of_index(docs, index_name), price.isNotNull(),
                     field_boolean(F.col("doc"), "$.in_stock").alias("in_stock"), price.alias("price"))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.95], accuracy)
    return d.groupBy("in_stock").agg(q.alias("q")).select(
        "in_stock", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p95"))])


def approx_distinct_authors(docs: DataFrame, index_name: str = "articles",
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``author.name`` per ``author.country``."""
    d = of_index(docs, index_name).select(
        field_string(F.col("doc"), "$.author.country").alias("author_country"),
        field_string(F.col("doc"), "$.author.name").alias("author"))
    return d.groupBy("author_country").agg(F.approx_count_distinct("author", rsd).alias("authors"))


def open_tickets(docs: DataFrame, index_name: str = "tickets") -> DataFrame:
    """Current tickets whose ``status`` is ``open``: (doc_id, customer_id, priority)."""
    v = F.col("doc")
    return select_where(of_index(docs, index_name), field_string(v, "$.status") == "open",
                        "doc_id", field_string(v, "$.customer_id").alias("customer_id"),
                        field_string(v, "$.priority").alias("priority"))


def tickets_per_country(docs: DataFrame, customers: DataFrame) -> DataFrame:
    """Open tickets joined to customers by id, counted per customer country."""
    joined = open_tickets(docs).join(customers.select("customer_id", "country"), "customer_id")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("priority") == "urgent").alias("urgent"))


def export_rows(docs: DataFrame) -> DataFrame:
    """(index_name, doc_id, json): each current document as one line of JSON."""
    return docs.select("index_name", "doc_id", F.to_json("doc").alias("json"))


# Structured queries over documents ----------------------------------------
# Conditions are Spark columns over the parsed document ``doc``, combined with
# ``&``, ``|`` and ``~``; paths use JSON path syntax (``$.author.country``).

def _path(path: str) -> str:
    return path if path.startswith("$") else f"$.{path}"


def exists(path: str) -> Column:
    """The field is present with a non-null value."""
    kind = json_type(F.try_variant_get(F.col("doc"), _path(path), "variant"))
    return F.coalesce(kind.isNotNull() & (kind != "null"), F.lit(False))


def equals(path: str, value) -> Column:
    """The field equals ``value``, compared as the JSON type of ``value``
    (string, boolean or number; a numeric string counts as a number)."""
    doc, p = F.col("doc"), _path(path)
    if isinstance(value, bool):
        found = field_boolean(doc, p)
    elif isinstance(value, (int, float)):
        found = field_number(doc, p)
    else:
        found = field_string(doc, p)
    return F.coalesce(found == F.lit(value), F.lit(False))


def between(path: str, low: float | None = None, high: float | None = None) -> Column:
    """A numeric field within [low, high]; an open end is unbounded."""
    value = field_number(F.col("doc"), _path(path))
    cond = value.isNotNull()
    if low is not None:
        cond = cond & (value >= F.lit(low))
    if high is not None:
        cond = cond & (value <= F.lit(high))
    return F.coalesce(cond, F.lit(False))


def number(path: str) -> Column:
    return field_number(F.col("doc"), _path(path))


def text(path: str) -> Column:
    return field_string(F.col("doc"), _path(path))


def elements(docs: DataFrame, path: str, *keep: Column | str) -> DataFrame:
    """One row for each element of the array at ``path``, with its ``position``.

    The element takes the place of ``doc``, so that conditions and fields then
    speak of one and the same element; ``keep`` carries columns of the document.
    """
    return docs.select(*keep, F.posexplode(F.try_variant_get("doc", _path(path), "array<variant>")).alias("position", "doc"))


METRICS = ("count", "sum", "min", "max", "avg")


def find(docs: DataFrame, condition: Column) -> DataFrame:
    """Documents meeting ``condition`` (each document parsed once)."""
    return select_where(docs, condition, *docs.columns)


def metrics(docs: DataFrame, group_by: dict[str, Column], fields: dict[str, Column],
            wanted: tuple[str, ...] = METRICS) -> DataFrame:
    """Per group: ``docs`` (documents) and, for each field, the wanted
    metrics over its non-null values, named ``<field>_<metric>`` (``count``
    counts documents holding a value)."""
    keyed = docs.select(*[c.alias(n) for n, c in group_by.items()],
                        *[c.alias(f"_v_{n}") for n, c in fields.items()])
    functions = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg}
    aggs = [F.count(F.lit(1)).alias("docs")] + [
        functions[m](F.col(f"_v_{n}")).alias(f"{n}_{m}") for n in fields for m in wanted]
    grouped = keyed.groupBy(*group_by) if group_by else keyed.groupBy()
    return grouped.agg(*aggs)
