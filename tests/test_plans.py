"""Plan shape: no Python evaluation, pruned scans, partition-independent results."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest
from compare import compare_sql, duck
from conftest import ODD, SMALL

from duneflow.operators import sales
from duneflow.plans import batch, documents, ingest, messages, reports
from duneflow.plans.sql import expected_sql

LAZY_JOBS = [
    reports.revenue_by_country, reports.spend_by_customer, reports.orders_by_date,
    reports.top_customers_per_country, reports.customer_order_span, reports.revenue_by_country_month,
    reports.column_profile, messages.message_event_counts, messages.order_event_revenue,
    messages.reconcile_order_events, messages.customer_overview, documents.field_inventory,
    documents.tag_counts, documents.batch_search, documents.phrase_search, documents.search_highlights,
    messages.search_messages,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = plan_text(job(spark, SMALL))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(reports.revenue_by_country(spark, SMALL))
    assert "ReadSchema: struct<customer_id:string,amount:double>" in plan
    assert "ReadSchema: struct<customer_id:string,country:string>" in plan


def test_filter_reaches_the_scan(spark):
    plan = plan_text(documents.price_stats(spark, SMALL))
    assert "PushedFilters: [IsNotNull(index_name), EqualTo(index_name,products)]" in plan


def test_preview_is_a_limit(spark):
    plan = plan_text(reports.limit_rows(spark, SMALL))
    assert "Limit" in plan


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_running_spend_does_not_depend_on_partitions(spark, partitions):
    wide = reports.wide_table(spark, ODD)
    result = sales.customer_running_spend(wide, partitions)
    problem = compare_sql(result, duck(ODD), expected_sql("customer_running_spend"))
    assert problem is None, problem


def test_row_counts_match_observed_counts(spark, scratch):
    from duneflow.sources.tables import shop_customers, shop_orders
    built = batch.build_customer_orders(shop_orders(spark, SMALL), shop_customers(spark, SMALL),
                                        f"{scratch}/wide")
    counts = {r["stage"]: r["rows"] for r in reports.row_counts(spark, SMALL).collect()}
    assert built.counts == {"orders": counts["orders"], "customers": counts["customers"],
                            "joined": counts["joined"]}


def test_totals_agree_across_reports(spark):
    total = reports.wide_table(spark, SMALL).agg({"amount": "sum"}).first()[0]
    by_country = sum(r["revenue"] or 0 for r in reports.revenue_by_country(spark, SMALL).collect())
    by_customer = sum(r["total_spent"] or 0 for r in reports.spend_by_customer(spark, SMALL).collect())
    assert by_country == pytest.approx(total) and by_customer == pytest.approx(total)


def test_sales_run_rerun_gives_equal_results(spark):
    first = sorted(map(tuple, batch.sales_reports_run(spark, SMALL).collect()), key=repr)
    second = sorted(map(tuple, batch.sales_reports_run(spark, SMALL).collect()), key=repr)
    assert first == second


def test_ingest_job_rows(spark):
    assert ingest.ingest_tables(spark, SMALL).count() > 0


def test_hot_customer_partition_is_split(spark):
    """With broadcast off and small skew thresholds (standing in for a large
    cluster's sizes), the orders of the one trading account that places a
    large share of all orders are split across several join tasks. A skewed
    partition splits along map outputs, so the small input is first spread
    over several map tasks, as a large input is by its file splits."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        from duneflow.sources.tables import shop_customers, shop_orders
        orders = shop_orders(spark, SMALL).repartition(8)
        wide = sales.wide_orders(orders, shop_customers(spark, SMALL))
        wide.collect()
        plan = plan_text(wide)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan


def test_unmatched_orders_are_found_without_sorting_orders(spark):
    from duneflow.sources.tables import shop_customers, shop_orders
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dropped = sales.unmatched_orders(shop_orders(spark, SMALL), shop_customers(spark, SMALL))
        dropped.collect()
        plan = plan_text(dropped)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_search_filters_tokens_to_query_terms_before_aggregating(spark):
    plan = plan_text(documents.batch_search(spark, SMALL))
    semi = [line for line in plan.split("\n") if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)


def test_raw_zone_scans_its_lines_once(spark, scratch):
    from duneflow.sources import raw_zone as rz
    zone = rz.land_raw_files(spark.read.parquet(f"{SMALL}/landed_lines.parquet"), f"{scratch}/raw")
    plan = plan_text(zone)
    assert "LeftSemi" in plan and plan.count("line_no:bigint") == 1


@pytest.mark.parametrize("job", [reports.revenue_by_country, reports.spend_by_customer,
                                 reports.top_customers_per_country, reports.revenue_by_country_month,
                                 documents.batch_search, messages.order_event_revenue],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, job):
    from compare import rows_of
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of([tuple(r) for r in job(spark, ODD).collect()])
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows_of([tuple(r) for r in job(spark, ODD).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert one == seven


def test_sizing_scales_partitions_with_input():
    from duneflow.session import sizing
    small, large = sizing(10**9), sizing(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "32768"
    assert sizing(2**40)["spark.sql.shuffle.partitions"] == "4096"
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 2**20)


def test_ranking_limits_rows_before_they_are_shuffled(spark):
    from duneflow.operators.search import top_per_group
    hits = spark.createDataFrame([(1, "a", 1.0)], "request_id long, doc_id string, score double").repartition(4)
    plan = plan_text(top_per_group(hits, ["request_id"], [F.col("score").desc()], 10))
    before, after = plan.split("hashpartitioning(request_id", 1)
    assert "WindowGroupLimit" in before and "WindowGroupLimit" in after
