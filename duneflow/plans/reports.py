"""Sales report jobs over the shop's order and customer tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duneflow.operators import buyers, sales
from duneflow.session import new_run_folder
from duneflow.sources import daily_summaries
from duneflow.sources.tables import shop_customers, shop_orders


def wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders joined to customers (see :func:`sales.wide_orders`)."""
    return sales.wide_orders(shop_orders(spark, tables_dir), shop_customers(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total order amount per customer country, largest first."""
    return sales.revenue_by_country(wide_table(spark, tables_dir))


def spend_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and total spend per customer name and country."""
    return sales.spend_by_customer(wide_table(spark, tables_dir))


def orders_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders per customer name, largest first."""
    return sales.orders_per_customer(wide_table(spark, tables_dir))


def orders_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole wide table in ascending order of the order date text."""
    return sales.orders_by_date(wide_table(spark, tables_dir))


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A preview of five rows of the wide table."""
    return sales.limit_rows(wide_table(spark, tables_dir), 5)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both inputs and of the join."""
    return sales.row_counts(shop_orders(spark, tables_dir), shop_customers(spark, tables_dir))


def unmatched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders the wide-table join drops, with the reason."""
    return sales.unmatched_orders(shop_orders(spark, tables_dir), shop_customers(spark, tables_dir))


def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids held by more than one customer row."""
    return sales.duplicate_customer_ids(shop_customers(spark, tables_dir))


def country_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's revenue and share of the total."""
    return sales.country_revenue_share(wide_table(spark, tables_dir))


def top_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three biggest-spending customer ids of each country."""
    return sales.top_customers_per_country(wide_table(spark, tables_dir), 3)


def customer_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its customer's running total of spend."""
    return sales.customer_running_spend(wide_table(spark, tables_dir))


def customer_order_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last order day, orders and active days per buyer."""
    return sales.customer_order_span(shop_orders(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, buyers and revenue per valid order day."""
    return sales.daily_revenue(shop_orders(spark, tables_dir))


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and average order value per product."""
    return sales.product_revenue(shop_orders(spark, tables_dir))


def revenue_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per country and month with subtotals and a grand total."""
    return sales.revenue_by_country_month(wide_table(spark, tables_dir))


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buying customer ids per country."""
    return sales.approx_distinct_buyers(wide_table(spark, tables_dir))


def approx_amount_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per country."""
    return sales.approx_amount_quantiles(wide_table(spark, tables_dir))


def rolling_sales_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers and typical order values of the 28 days up to each day, from daily summaries that are stored first."""
    folder = f"{new_run_folder(spark, 'daily-summaries')}/days"
    daily_summaries.add_orders(shop_orders(spark, tables_dir), folder)
    return daily_summaries.rolling(spark, folder, 28)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality profile of the customer and order tables."""
    return sales.column_profile(shop_customers(spark, tables_dir), "shop_customers").unionByName(
        sales.column_profile(shop_orders(spark, tables_dir), "shop_orders"))


def order_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids repeated in the order table, with copies and versions."""
    return sales.order_id_conflicts(shop_orders(spark, tables_dir))


def order_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per spelling of the order date."""
    return sales.order_date_formats(shop_orders(spark, tables_dir))


def near_miss_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose customer id matches a customer only after trim and case-fold."""
    return sales.near_miss_customer_ids(shop_orders(spark, tables_dir),
                                        shop_customers(spark, tables_dir))


def net_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, refunds, gross, refunded and net amounts per country."""
    return sales.net_revenue_by_country(wide_table(spark, tables_dir))


def linked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer accounts grouped by shared contact details."""
    return buyers.linked_customers(shop_customers(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buyers of each first month came back in each later month."""
    return buyers.customer_retention(shop_orders(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers bought both of every two products."""
    return buyers.products_bought_together(shop_orders(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products to suggest to each buyer next."""
    return buyers.product_recommendations(shop_orders(spark, tables_dir))
