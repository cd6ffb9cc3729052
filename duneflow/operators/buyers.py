"""Reports on who buys: cleaned orders, linked accounts, retention, shared baskets and visits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duneflow.functions.dates import iso_day, month_start, spelled_day
from duneflow.functions.json import field_number, field_string, select_where
from duneflow.operators.graph import components
from duneflow.operators.messages import ORDER_PLACED, with_payload
from duneflow.session import new_run_folder

#: Longest pause within a visit.
PAUSE = "30 minutes"
#: Scores that one task adds up for recommendations.
WORK = 32_000_000


def _id_key(c: Column) -> Column:
    return F.upper(F.btrim(c, F.lit(" \t\r\n")))


def matched_ids(ids: DataFrame, customers: DataFrame) -> DataFrame:
    """For each ``customer_id`` of ``ids`` the known one it means, as ``known_id``.

    An id that ``customers`` holds means itself. Any other means the one known id
    that is equal but for case and white space around it, or null if there are
    several or none.
    """
    known = customers.select(F.col("customer_id").alias("known_id")).distinct()
    similar = (known.groupBy(_id_key(F.col("known_id")).alias("key"))
               .agg(F.min("known_id").alias("similar_id"), F.count(F.lit(1)).alias("ids")).where("ids = 1"))
    asked = ids.select("customer_id").where("customer_id is not null").distinct().withColumn("key", _id_key(F.col("customer_id")))
    return (asked.join(known, F.col("customer_id") == F.col("known_id"), "left").join(similar, "key", "left")
            .select("customer_id", F.coalesce("known_id", "similar_id").alias("known_id")))


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders without repeats, with days as dates and buyers as known customers.

    ``order_day`` is null where ``order_date`` names no day, ``customer_id``
    where no known customer is meant. ``conflict`` marks order ids that more
    than one row is left of, such as corrected ones.
    """
    cleaned = (orders.join(matched_ids(orders, customers), "customer_id", "left")
               .select("order_id", F.col("known_id").alias("customer_id"), "product", "amount",
                       spelled_day(F.col("order_date")).alias("order_day")).distinct())
    unclear = cleaned.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    return cleaned.join(unclear, "order_id", "left").select(
        "order_id", "customer_id", "product", "amount", "order_day", F.col("versions").isNotNull().alias("conflict"))


def linked_customers(customers: DataFrame) -> DataFrame:
    """Accounts that share an e-mail address, or name and country, directly or through others.

    Case and spaces around a value make no difference, and empty values link
    nothing. Each account of a shared value is linked with the smallest one
    there, so that a value many accounts share makes no more links than accounts.
    """
    def plain(name: str) -> Column:
        value = F.lower(F.trim(F.col(name)))
        return F.when(value != "", value)

    named = F.when(plain("name").isNotNull() & plain("country").isNotNull(), F.struct(
        plain("name").alias("value"), plain("country").alias("country")))
    mailed = F.when(plain("email").isNotNull(), F.struct(
        plain("email").alias("value"), F.lit(None).cast("string").alias("country")))
    shared = (customers.select("customer_id", F.explode(F.array(named, mailed)).alias("key")).where("key is not null")
              .select("customer_id", F.to_json("key").alias("key")).distinct())
    first = (shared.groupBy("key").agg(F.min("customer_id").alias("first_id"), F.count(F.lit(1)).alias("ids"))
             .where("ids > 1").select("key", "first_id"))
    groups = components(shared.join(first, "key"), "customer_id", "first_id").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"))
    grouped = (customers.select("customer_id").distinct().join(groups, "customer_id", "left")
               .withColumn("group_id", F.coalesce("group_id", "customer_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "accounts")


def customer_retention(orders: DataFrame) -> DataFrame:
    """By the month of their first order, how many buyers ordered again how many months later.

    Orders without a buyer or a valid ISO day do not count. Orders are first
    reduced to one row per buyer and month, so that no buyer has many.
    """
    active = (orders.select("customer_id", month_start(iso_day(F.col("order_date"))).alias("month"))
              .where("customer_id is not null and month is not null").distinct())
    first = active.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
    counts = first.groupBy("first_month", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("buyers"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("first_month"))
    return counts.select("first_month", "months_later", "buyers", (F.col("buyers") / everyone).alias("share"))


def products_bought_together(orders: DataFrame) -> DataFrame:
    """For every two products with a common buyer, how many bought both, and each.

    A buyer's orders are first reduced to the products bought, so that a buyer
    adds each pair once, however many orders there are.
    """
    bought = orders.select("customer_id", "product").where("customer_id is not null and product is not null").distinct()
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    one, other = (bought.select("customer_id", F.col("product").alias(f"product_{x}")) for x in "ab")
    pairs = (one.join(other, "customer_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers")))
    of_a, of_b = (buyers.select(F.col("product").alias(f"product_{x}"), F.col("buyers").alias(f"buyers_{x}")) for x in "ab")
    return pairs.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", "customers", "buyers_a", "buyers_b")


def _suggest(size: int):
    """A function that ranks the candidates of a block of buyers, given the lists of what is bought together."""
    def suggest(buyers: pa.Table, lists: pa.Table) -> pa.Table:
        products = lists["others"].combine_chunks()
        numbers, items = np.unique(products.flatten().to_numpy(), return_inverse=True)
        cuts = products.value_lengths().to_numpy().cumsum()[:-1]
        entries = zip(np.split(items, cuts), np.split(lists["counts"].combine_chunks().flatten().to_numpy(), cuts))
        together = dict(zip(lists["owned"].to_pylist(), entries))
        places = dict(zip(numbers.tolist(), range(len(numbers))))
        scores, found = np.zeros(len(numbers), np.int64), []
        for row, basket in enumerate(buyers["basket"].to_pylist() if together else ()):
            held = [together[owned] for owned in basket if owned in together]
            for item, count in held:
                scores[item] += count
            scores[[places[owned] for owned in basket if owned in places]] = 0
            if 8 * sum(len(item) for item, _ in held) > len(scores):
                item = scores.nonzero()[0]
            else:
                item = np.unique(np.concatenate([np.empty(0, np.int64), *[item for item, _ in held]]))
                item = item[scores[item] > 0]
            score = scores[item]
            scores[item] = 0
            if len(item) > size:
                best = score >= np.partition(score, -size)[-size]
                item, score = item[best], score[best]
            first = (-score).argsort(kind="stable")[:size]
            found.append((row, item[first], score[first]))
        sizes = np.array([len(item) for _, item, _ in found], np.int64)
        rows = np.repeat(np.array([row for row, _, _ in found], np.int64), sizes)
        item, score = (np.concatenate([np.empty(0, np.int64), *[f[k] for f in found]]) for k in (1, 2))
        rank = np.arange(1, len(rows) + 1) - np.repeat(sizes.cumsum() - sizes, sizes)
        return pa.table({"customer_id": buyers["customer_id"].take(pa.array(rows)), "rank": rank.astype(np.int32), "number": numbers[item], "score": score})

    return suggest


def product_recommendations(orders: DataFrame, size: int = 10, work: int = WORK) -> DataFrame:
    """The ``size`` products to suggest to each buyer, by what others who bought the same things bought.

    A product scores, for each product that the buyer has, the number of buyers
    who bought both. Products are numbered in their order, so that numbers break
    ties. Each has a list of those bought with it. Buyers are dealt out to blocks
    of about ``work`` scores, and each block gets the lists of what its buyers
    have, once. Should all lists together be longer than that, each block is
    worked on in parts that hold the lists' entries for some of the products.
    """
    spark = orders.sparkSession
    run = new_run_folder(spark, "recommendations")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    bought = orders.select("customer_id", "product").where("customer_id is not null and product is not null").distinct()
    products = written(bought.select("product").distinct().sort("product").withColumn("number", F.monotonically_increasing_id()), "products")
    baskets = written(bought.join(products, "product").groupBy("customer_id").agg(F.collect_list("number").alias("basket")), "baskets")
    common = written(baskets.select("basket", F.explode("basket").alias("owned")).select("owned", F.explode("basket").alias("other"))
                     .groupBy("owned", "other").agg(F.count(F.lit(1)).alias("common")), "common")
    lengths = common.groupBy("owned").agg(F.count(F.lit(1)).alias("entries"), F.max(F.when(F.col("owned") == F.col("other"), F.col("common"))).alias("buyers"))
    # Besides its scores, a purchase takes the time and memory of about 64 more.
    entries, scores = lengths.agg(F.coalesce(F.sum("entries"), F.lit(0)), F.coalesce(F.sum(F.col("buyers") * (F.col("entries") + 64)), F.lit(0))).first()
    parts, blocks = entries // work + 1, scores // work + 1

    lists = common.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(parts))).groupBy("owned", "part").agg(
        F.collect_list(F.struct("other", "common")).alias("list")).select("owned", "part", F.col("list.other").alias("others"), F.col("list.common").alias("counts"))
    dealt = baskets.withColumn("block", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)))
    needed = dealt.select("block", F.explode("basket").alias("owned")).distinct().join(lists, "owned").toDF("owned", "block", "part", "others", "counts")
    asked = dealt.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    keys = ["block", "part"]
    one, other = (df.repartition(blocks * parts, *keys).groupBy(*keys) for df in (asked, needed))
    best = one.cogroup(other).applyInArrow(_suggest(size), "customer_id string, rank int, number long, score long")
    if parts > 1:
        order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "number")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return best.join(products, "number").select("customer_id", "rank", "product", "score")


def orders_by_last_page(messages: DataFrame) -> DataFrame:
    """Views of each page, and the orders placed by customers who saw it last before.

    Orders without an earlier view stand under a null ``path``. The last page is
    first looked for among the events of the same hour, then among the last
    pages of earlier hours, so that a customer with very many events is worked
    on by the hour. Of views at one time the one with the greatest
    ``message_id`` is the last, and a view comes before an order at its time.
    """
    payload = F.col("payload")
    event, path = field_string(payload, "$.event"), field_string(payload, "$.path")
    customer = field_string(payload, "$.customer_id")
    placed, viewed = event == ORDER_PLACED, (event == "page_view") & path.isNotNull()
    events = select_where(
        with_payload(messages), customer.isNotNull() & (placed | viewed), "message_id", "sent_at", customer.alias("customer_id"),
        F.when(viewed, path).alias("path"), F.when(placed, field_number(payload, "$.amount")).alias("amount")).distinct()
    view = F.col("path").isNotNull()
    within = Window.partitionBy("customer_id", "hour").orderBy("sent_at", ~view, "message_id")
    hours = (events.withColumn("hour", F.floor(F.unix_seconds("sent_at") / 3600))
             .withColumn("seen", F.last("path", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("customer_id", "hour", "seen")
             .agg(F.count_if(view).alias("views"), F.count_if(~view).alias("orders"), F.sum("amount").alias("revenue"),
                  F.max(F.when(view, F.struct("sent_at", "message_id", "path"))).alias("latest")))
    before = F.max("latest").over(Window.partitionBy("customer_id").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1))
    return (hours.withColumn("before", before).groupBy(F.coalesce("seen", "before.path").alias("path"))
            .agg(*[F.sum(c).alias(c) for c in ("views", "orders", "revenue")]))


def customer_sessions(messages: DataFrame) -> DataFrame:
    """Visits of each customer: events with no pause of more than 30 minutes between them.

    Events of one half hour always belong to one visit and are summed up first.
    A customer then has at most 48 rows a day, however many events there are.
    """
    payload = F.col("payload")
    customer = field_string(payload, "$.customer_id")
    events = select_where(with_payload(messages), customer.isNotNull(), "message_id", "sent_at",
                          customer.alias("customer_id"), field_string(payload, "$.event").alias("event")).distinct()
    halves = events.groupBy("customer_id", F.window("sent_at", PAUSE).alias("half_hour")).agg(
        F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == "page_view").alias("page_views"), F.count_if(F.col("event") == ORDER_PLACED).alias("orders"))
    in_order = Window.partitionBy("customer_id").orderBy("first_at")
    begins = F.col("first_at") > F.lag("last_at").over(in_order) + F.expr(f"INTERVAL {PAUSE}")
    return (halves.withColumn("begins", F.coalesce(begins.cast("int"), F.lit(0)))
            .withColumn("visit", F.sum("begins").over(in_order)).groupBy("customer_id", "visit")
            .agg(F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"),
                 *[F.sum(c).alias(c) for c in ("events", "page_views", "orders")]).drop("visit"))
