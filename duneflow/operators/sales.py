"""The wide order table and the sales reports over it.

The wide table is orders inner-joined to customers on exactly equal
``customer_id``. No strategy is forced on that join: customers grow with the
data, so Spark broadcasts them only while their measured size is under the broadcast
threshold and otherwise plans a sort-merge join, whose skewed partitions (one
trading account places a large share of all orders) adaptive execution splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from duneflow.functions.dates import iso_day, month_start
from duneflow.session import checkpoint_root

# Sums of doubles differ in their last bits with the order of summation (and
# so with partitioning). Rankings compare sums rounded to this many decimals,
# so float noise never overrides the stated tie-break; reported values are
# not rounded.
RANK_DECIMALS = 6


def _by_sum(name: str) -> Column:
    return F.round(F.col(name), RANK_DECIMALS).desc_nulls_last()


# Columns of the wide table, in order.
WIDE_COLUMNS = ("order_id", "customer_id", "customer_name", "email", "country",
                "product", "amount", "order_date")

# The three reports the batch flow publishes, as Spark SQL over a wide table
# named by ``{table}``. Nulls sort last and ties go by the group keys.
SPEND_BY_CUSTOMER_SQL = """
SELECT customer_name, country, COUNT(*) AS orders, SUM(amount) AS total_spent
FROM {table}
GROUP BY customer_name, country
ORDER BY ROUND(total_spent, 6) DESC NULLS LAST, customer_name ASC NULLS LAST, country ASC NULLS LAST
"""

REVENUE_BY_COUNTRY_SQL = """
SELECT country, SUM(amount) AS revenue
FROM {table}
GROUP BY country
ORDER BY ROUND(revenue, 6) DESC NULLS LAST, country ASC NULLS LAST
"""

ORDERS_BY_DATE_SQL = """
SELECT * FROM {table} ORDER BY order_date ASC NULLS LAST, order_id ASC
"""


def wide_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders joined to their customers: one row per matching pair.

    Orders with a null or unknown ``customer_id`` drop out, customers without
    orders are absent and a customer id held by k customer rows repeats each of
    its orders k times.
    """
    cust = customers.select("customer_id", F.col("name").alias("customer_name"),
                            "email", "country")
    return orders.join(cust, "customer_id", "inner").select(*WIDE_COLUMNS)


def revenue_by_country(wide: DataFrame) -> DataFrame:
    """Sum of non-null amounts per country, largest first."""
    return (wide.groupBy("country").agg(F.sum("amount").alias("revenue"))
            .orderBy(_by_sum("revenue"), F.col("country").asc_nulls_last()))


def spend_by_customer(wide: DataFrame) -> DataFrame:
    """Order count and total per (customer name, country), largest total first."""
    return (wide.groupBy("customer_name", "country")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_spent"))
            .orderBy(_by_sum("total_spent"),
                     F.col("customer_name").asc_nulls_last(), F.col("country").asc_nulls_last()))


def orders_per_customer(wide: DataFrame) -> DataFrame:
    """Order count per customer name (namesakes merge), largest first."""
    return (wide.groupBy("customer_name").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("orders").desc(), F.col("customer_name").asc_nulls_last()))


def orders_by_date(wide: DataFrame) -> DataFrame:
    """The whole wide table by order date text, nulls last, then order id.

    The global sort range-partitions on (order_date, order_id); order ids keep
    the ranges balanced even though many orders share one day.
    """
    return wide.orderBy(F.col("order_date").asc_nulls_last(), F.col("order_id").asc())


def limit_rows(wide: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the wide table, as a preview."""
    return wide.limit(n)


def row_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of each stage of the wide-table job as (stage, rows).

    Each table is read once, for its rows per customer id. The wide table has a
    row for each pair with one id, so that the products of these counts add up
    to its size.
    """
    per_id = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c")).join(
        orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("o")), "customer_id", "full")
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    sums = per_id.agg(total(F.col("c")).alias("customers"), total(F.col("o")).alias("orders"),
                      total(F.col("c") * F.col("o")).alias("joined"))
    return sums.select(F.stack(F.lit(3), *[x for s in ("customers", "orders", "joined")
                                           for x in (F.lit(s), F.col(s))]).alias("stage", "rows"))


def unmatched_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders the inner join drops, with ``null_customer_id`` or ``unknown_customer_id``.

    An anti join keeps each order row at most once, however many customer rows
    share an id, and keeps orders whose key is null. Known ids are held in a hash
    table and orders pass by it, so that the many orders of one account are never
    sorted; those without an id are spread over all tasks.
    """
    known = customers.select("customer_id", F.lit(0).cast("long").alias("spread")).hint("shuffle_hash")
    spread = F.when(F.col("customer_id").isNull(), F.xxhash64("order_id")).otherwise(0)
    dropped = orders.withColumn("spread", spread).join(known, ["customer_id", "spread"], "left_anti")
    reason = F.when(F.col("customer_id").isNull(), F.lit("null_customer_id")).otherwise(
        F.lit("unknown_customer_id"))
    return dropped.select("order_id", "customer_id", "product", "amount", "order_date",
                          reason.alias("reason"))


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids held by two or more rows, with row and distinct-row counts.

    Rows are first collapsed to distinct versions (grouping treats nulls as
    equal), so the second aggregation sees one row per version.
    """
    versions = customers.groupBy("customer_id", "name", "email", "country").agg(
        F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("customer_id")
            .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


def country_revenue_share(wide: DataFrame) -> DataFrame:
    """Revenue per country and its share of the total of all non-null amounts.

    The total is a scalar subquery over the per-country rows, whose shuffle
    both share, so the wide table is joined once.
    """
    per_country = wide.groupBy("country").agg(F.sum("amount").alias("revenue"))
    total = per_country.agg(F.sum("revenue")).scalar()
    return per_country.select("country", "revenue",
                              F.try_divide(F.col("revenue"), total).alias("share"))


def top_customers_per_country(wide: DataFrame, k: int = 3, slices: int | None = None) -> DataFrame:
    """The ``k`` biggest-spending customer ids of each non-null country.

    Ranked by total spent (nulls last), ties by customer id. A country may hold
    a large share of all customers, so ranking runs in two rounds: first within
    hash slices of each country, as many as there are shuffle partitions unless
    ``slices`` is given, then over the at most ``slices * k`` survivors of the
    country. The top ``k`` of the survivors are exactly the top ``k`` of the
    country.
    """
    slices = slices or int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spent = (wide.where(F.col("country").isNotNull())
             .groupBy("country", "customer_id").agg(F.sum("amount").alias("total_spent")))
    order = [_by_sum("total_spent"), F.col("customer_id").asc()]
    sliced = spent.withColumn("slice", F.pmod(F.xxhash64("customer_id"), F.lit(slices)))
    first = (sliced.withColumn("r", F.row_number().over(
        Window.partitionBy("country", "slice").orderBy(*order))).where(F.col("r") <= k))
    ranked = first.withColumn("rank", F.row_number().over(
        Window.partitionBy("country").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "country", F.col("rank").cast("int").alias("rank"), "customer_id", "total_spent")


def customer_running_spend(wide: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each wide row with its customer's running total of spend up to it.

    Rows of a customer are ordered by (order_date nulls last, order_id); rows
    equal in both share one total that includes all of them (a RANGE frame).

    One customer may own a large share of all orders, so the running sum is a
    distributed prefix sum rather than one window per customer:

    1. range-partition by (customer_id, order_date, order_id), so each range
       partition holds a contiguous slice of every customer's sequence and
       equal keys share a partition;
    2. running sums within (partition, customer), plus that slice's total;
       this is checkpointed, so the partition each row was given is fixed
       once and both uses below read the same assignment;
    3. for each (partition, customer), the sum of the customer's slices in
       earlier partitions. Only the first customer of a partition can have
       earlier slices, so this offset table has at most one row per partition
       and is broadcast;
    4. add the offset to the local running sum.
    """
    spark = wide.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    date_order = F.col("order_date").asc_nulls_last()
    rows = wide.select("customer_id", "order_id", "order_date", "amount")
    ranged = (rows.repartitionByRange(n, F.col("customer_id").asc(), date_order,
                                      F.col("order_id").asc())
              .withColumn("part", F.spark_partition_id()))
    slice_w = Window.partitionBy("part", "customer_id")
    running_w = slice_w.orderBy(date_order, F.col("order_id").asc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = (ranged.withColumn("local_total", F.sum("amount").over(running_w))
             .withColumn("slice_total", F.sum("amount").over(slice_w))
             .checkpoint(eager=True))
    slices = local.groupBy("part", "customer_id").agg(F.max("slice_total").alias("slice_total"))
    earlier = Window.partitionBy("customer_id").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (slices.withColumn("earlier_slices", F.count(F.lit(1)).over(earlier))
               .withColumn("offset", F.sum("slice_total").over(earlier))
               .where(F.col("earlier_slices") > 0)
               .select("part", "customer_id", "offset"))
    joined = local.join(F.broadcast(offsets), ["part", "customer_id"], "left")
    running = F.when(F.col("local_total").isNull() & F.col("offset").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("local_total"), F.lit(0.0)) + F.coalesce(F.col("offset"), F.lit(0.0)))
    return joined.select("customer_id", "order_id", "order_date", "amount",
                         running.cast("double").alias("running_total"))


def customer_order_span(orders: DataFrame) -> DataFrame:
    """Per non-null customer id of the orders: order count, first and last
    valid order day and the number of distinct valid days."""
    day = iso_day(F.col("order_date"))
    return (orders.where(F.col("customer_id").isNotNull())
            .withColumn("day", day)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"), F.count_distinct("day").alias("active_days")))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders, distinct buyers and revenue per valid order day."""
    return (orders.withColumn("order_day", iso_day(F.col("order_date")))
            .where(F.col("order_day").isNotNull())
            .groupBy("order_day")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("buyers"),
                 F.sum("amount").alias("revenue")))


def product_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and average non-null amount per product, by revenue."""
    return (orders.groupBy("product")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"),
                 F.avg("amount").alias("avg_amount"))
            .orderBy(_by_sum("revenue"), F.col("product").asc_nulls_last()))


def revenue_by_country_month(wide: DataFrame) -> DataFrame:
    """Orders and revenue per (country, month), per country and in total.

    ``level`` is ``month``, ``country`` or ``total``; the grouping id tells a
    subtotal apart from a real null country or month. Rows are first reduced
    to one per (country, month), so the rollup expands that small table
    rather than every order; a sum of sums is null only when every amount
    is null, as a direct sum would be.
    """
    month = month_start(iso_day(F.col("order_date")))
    monthly = (wide.groupBy("country", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")))
    rolled = (monthly.rollup("country", "month")
              .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("month"))
             .when(F.col("gid") == 1, F.lit("country")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "country", "month",
                         F.col("orders").cast("bigint").alias("orders"), "revenue")


def approx_distinct_buyers(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer ids per country."""
    return wide.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers"))


def approx_amount_quantiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per country.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (wide.where(F.col("amount").isNotNull()).groupBy("country").agg(q.alias("q"))
            .select("country", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, empty strings and distinct non-null values per column.

    Each column is an aggregation of its own that reads no other column, since
    several distinct counts in one would copy every row once per column.
    """
    def profile(field: StructField) -> DataFrame:
        c = F.col(field.name)
        empties = F.count_if(c == "") if field.dataType == StringType() else F.lit(0).cast("bigint")
        return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(c.isNull()).alias("nulls"), empties.alias("empties"),
                      F.count_distinct(c).alias("distinct_values")).select(
            F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"),
            "rows", "nulls", "empties", "distinct_values")

    return reduce(DataFrame.unionByName, map(profile, df.schema.fields))


def order_id_conflicts(orders: DataFrame) -> DataFrame:
    """Order ids held by two or more order rows: how many rows and how many
    distinct versions (a corrected amount is a second version)."""
    versions = orders.groupBy("order_id", "customer_id", "product", "amount", "order_date").agg(
        F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("order_id")
            .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


def order_date_formats(orders: DataFrame) -> DataFrame:
    """Orders per spelling of the order date (iso, slashed, dotted, empty,
    null, other), with how many of them name a valid ``yyyy-MM-dd`` day."""
    d = F.col("order_date")
    form = (F.when(d.isNull(), F.lit("null")).when(d == "", F.lit("empty"))
            .when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit("yyyy-MM-dd"))
            .when(d.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.lit("yyyy/MM/dd"))
            .when(d.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.lit("dd.MM.yyyy"))
            .otherwise(F.lit("other")))
    return orders.groupBy(form.alias("form")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(iso_day(d)).alias("valid_days"))


def near_miss_customer_ids(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id names no customer exactly but does once both
    sides are trimmed and upper-cased: (order_id, customer_id,
    candidate_id), one row per candidate customer id."""
    def norm(c: Column) -> Column:
        return F.upper(F.trim(c))
    dropped = unmatched_orders(orders, customers).where(F.col("customer_id").isNotNull())
    known = (customers.select(F.col("customer_id").alias("candidate_id")).distinct()
             .withColumn("key", norm(F.col("candidate_id"))))
    return (dropped.withColumn("key", norm(F.col("customer_id"))).join(known, "key")
            .select("order_id", "customer_id", "candidate_id"))


def net_revenue_by_country(wide: DataFrame) -> DataFrame:
    """Per country: orders, refunds (rows with a negative amount), gross
    (sum of positive amounts), refunded (sum of negative amounts) and net
    (sum of all non-null amounts); sums are null when nothing counts."""
    amount = F.col("amount")
    return wide.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(amount < 0).alias("refunds"),
        F.sum(F.when(amount > 0, amount)).alias("gross"),
        F.sum(F.when(amount < 0, amount)).alias("refunded"),
        F.sum(amount).alias("net"))
