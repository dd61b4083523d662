"""Plan shape: built-in expressions only, no pair-producing joins, pruned scans."""

import re

import pytest

from folders import data_dir
from pawstar import jobs

REPORTS = [
    "load_raw_sales", "insert_new_customers", "insert_new_products", "load_facts_batch", "strict_fact_lookup",
    "star_constraint_violations", "strict_load_violations", "raw_quality_profile", "raw_bad_values",
    "natural_key_conflicts", "near_duplicate_emails", "unmatched_raw_keys", "customer_change_preview",
    "file_load_summary", "batch_stream_disagreements", "check_products_top10", "check_revenue_by_category",
    "check_product_ratings", "products_top10", "revenue_by_category", "customer_avg_check", "time_revenue_comp",
    "stores_geo", "suppliers_avg_price", "products_best", "rating_sales_corr", "publish_sales_events",
    "decode_sales_messages", "clean_sales_events", "event_status", "upsert_customers_stream", "load_facts_stream",
]
FORBIDDEN = re.compile(r"PythonUDF|BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_uses_no_python_and_no_pairs(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.search(plan), plan


def test_mart_scan_reads_only_needed_columns(spark):
    df = jobs.revenue_by_category(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("sale_date" not in s and "customer_id" not in s for s in schemas)
    assert any(s == "product_id:bigint,sale_total_price:double" for s in schemas)
