"""Every job returns the specified column names and Spark types, in order."""

import pytest
from pyspark.sql import types as T

from tillstar import jobs

# Column names and types of each job's result.
SCHEMAS = {
    'refresh_run_log': [
        ('step_no', 'LongType'),
        ('status', 'StringType'),
        ('table_name', 'StringType'),
        ('progress', 'LongType'),
        ('records', 'LongType'),
        ('seconds', 'DoubleType'),
    ],
    'pseudonymised_star': [
        ('customer_id', 'LongType'),
        ('customer_first_name', 'StringType'),
        ('customer_last_name', 'StringType'),
        ('customer_email', 'StringType'),
        ('customer_phone', 'StringType'),
        ('customer_city', 'StringType'),
        ('customer_province', 'StringType'),
        ('customer_loyalty_tier', 'StringType'),
        ('customer_since', 'TimestampNTZType'),
    ],
    'supplier_order_proposals': [
        ('store_name', 'StringType'),
        ('sku', 'StringType'),
        ('supplier', 'StringType'),
        ('units_28d', 'DoubleType'),
        ('order_units', 'LongType'),
        ('cost_price', 'DoubleType'),
        ('order_value', 'DoubleType'),
    ],
    'weekly_units_forecast_backtest': [
        ('store_name', 'StringType'),
        ('n_series', 'LongType'),
        ('actual_units', 'DoubleType'),
        ('forecast_units', 'DoubleType'),
        ('abs_error', 'DoubleType'),
        ('squared_error', 'DoubleType'),
        ('naive_squared_error', 'DoubleType'),
    ],
    'delivery_drift_report': [
        ('file_id', 'LongType'),
        ('column_name', 'StringType'),
        ('n', 'LongType'),
        ('missing', 'LongType'),
        ('earlier_n', 'LongType'),
        ('median', 'DoubleType'),
        ('drift', 'DoubleType'),
    ],
    'stream_refund_check': [
        ('refund_src_pos', 'LongType'),
        ('sale_src_pos', 'LongType'),
    ],
    'products_bought_together': [
        ('sku_a', 'StringType'),
        ('sku_b', 'StringType'),
        ('baskets_together', 'LongType'),
        ('baskets_a', 'LongType'),
        ('baskets_b', 'LongType'),
        ('lift', 'DoubleType'),
    ],
    'apply_corrected_deliveries': [
        ('file_name', 'StringType'),
        ('current_file_id', 'LongType'),
        ('replaced', 'LongType'),
        ('n_lines', 'LongType'),
        ('lines_added', 'LongType'),
        ('lines_removed', 'LongType'),
    ],
    'month_close_restatement': [
        ('sale_month', 'DateType'),
        ('known_month', 'DateType'),
        ('new_lines', 'LongType'),
        ('n_lines', 'LongType'),
        ('net_revenue', 'DoubleType'),
    ],
    'customer_master_records': [
        ('person_id', 'LongType'),
        ('n_members', 'LongType'),
        ('customer_first_name', 'StringType'),
        ('customer_last_name', 'StringType'),
        ('customer_email', 'StringType'),
        ('customer_phone', 'StringType'),
        ('customer_city', 'StringType'),
        ('customer_province', 'StringType'),
        ('customer_loyalty_tier', 'StringType'),
        ('customer_since', 'TimestampNTZType'),
    ],
    'delivery_date_order': [
        ('src_pos', 'LongType'),
        ('file_id', 'LongType'),
        ('date_order', 'StringType'),
        ('transaction_date', 'TimestampNTZType'),
    ],
    'customer_rolling_spend': [
        ('sale_id', 'LongType'),
        ('customer_email', 'StringType'),
        ('transaction_date', 'TimestampNTZType'),
        ('lines_28d', 'LongType'),
        ('spend_28d', 'DoubleType'),
    ],
    'customers_any_period': [
        ('all_regions', 'BooleanType'),
        ('store_region', 'StringType'),
        ('from_month', 'DateType'),
        ('to_month', 'DateType'),
        ('customers', 'LongType'),
    ],
    'misspelt_customer_names': [
        ('name_a', 'StringType'),
        ('name_b', 'StringType'),
        ('persons_a', 'LongType'),
        ('persons_b', 'LongType'),
        ('same_person', 'BooleanType'),
    ],
    'allocate_basket_discounts': [
        ('sale_id', 'LongType'),
        ('transaction_id', 'LongType'),
        ('line_discount', 'DoubleType'),
    ],
    'basket_total_reconciliation': [
        ('transaction_id', 'LongType'),
        ('recorded_amount', 'DoubleType'),
        ('n_lines', 'LongType'),
        ('lines_amount', 'DoubleType'),
        ('difference', 'DoubleType'),
        ('status', 'StringType'),
    ],
    'customer_lifetime_value': [
        ('person_id', 'LongType'),
        ('n_members', 'LongType'),
        ('first_purchase', 'TimestampNTZType'),
        ('last_purchase', 'TimestampNTZType'),
        ('n_transactions', 'LongType'),
        ('n_lines', 'LongType'),
        ('net_spend', 'DoubleType'),
    ],
    'repair_missing_measures': [
        ('sale_id', 'LongType'),
        ('qty', 'DoubleType'),
        ('unit_price', 'DoubleType'),
        ('line_amount', 'DoubleType'),
        ('repaired', 'StringType'),
    ],
    'append_files_to_star': [
        ('file_id', 'LongType'),
        ('new_customers', 'LongType'),
        ('new_stores', 'LongType'),
        ('new_products', 'LongType'),
        ('new_transactions', 'LongType'),
        ('new_sales', 'LongType'),
    ],
    'approx_distinct_customers_by_store': [
        ('store_name', 'StringType'),
        ('n_lines', 'LongType'),
        ('approx_customers', 'LongType'),
    ],
    'approx_line_amount_quantiles': [
        ('category', 'StringType'),
        ('n', 'LongType'),
        ('p50', 'DoubleType'),
        ('p90', 'DoubleType'),
        ('p99', 'DoubleType'),
    ],
    'approx_top_products': [
        ('sku', 'StringType'),
        ('approx_lines', 'LongType'),
    ],
    'basket_size_distribution': [
        ('basket_lines', 'LongType'),
        ('transactions', 'LongType'),
    ],
    'busy_stores_above_average': [
        ('store_id', 'LongType'),
        ('n_lines', 'LongType'),
    ],
    'cashier_activity': [
        ('store_name', 'StringType'),
        ('cashier_name', 'StringType'),
        ('n_transactions', 'LongType'),
        ('n_lines', 'LongType'),
        ('net_revenue', 'DoubleType'),
        ('refund_lines', 'LongType'),
    ],
    'clean_extract': [
        ('src_pos', 'LongType'),
        ('transaction_date', 'TimestampNTZType'),
        ('payment_method', 'StringType'),
        ('cashier_name', 'StringType'),
        ('transaction_amount', 'DoubleType'),
        ('transaction_discount', 'DoubleType'),
        ('customer_first_name', 'StringType'),
        ('customer_last_name', 'StringType'),
        ('customer_email', 'StringType'),
        ('customer_phone', 'StringType'),
        ('customer_city', 'StringType'),
        ('customer_province', 'StringType'),
        ('customer_loyalty_tier', 'StringType'),
        ('customer_since', 'TimestampNTZType'),
        ('store_name', 'StringType'),
        ('store_city', 'StringType'),
        ('store_province', 'StringType'),
        ('store_region', 'StringType'),
        ('store_manager', 'StringType'),
        ('sku', 'StringType'),
        ('product_name', 'StringType'),
        ('category', 'StringType'),
        ('sub_category', 'StringType'),
        ('unit_price', 'DoubleType'),
        ('cost_price', 'DoubleType'),
        ('supplier', 'StringType'),
        ('qty', 'DoubleType'),
        ('line_amount', 'DoubleType'),
        ('stock_on_hand', 'DoubleType'),
        ('reorder_threshold', 'DoubleType'),
        ('transaction_type', 'StringType'),
    ],
    'column_quality_report': [
        ('column_name', 'StringType'),
        ('missing', 'LongType'),
        ('blank', 'LongType'),
        ('unparsed', 'LongType'),
    ],
    'cross_store_customers': [
        ('customer_email', 'StringType'),
        ('n_stores', 'LongType'),
        ('main_store', 'StringType'),
        ('main_share', 'DoubleType'),
    ],
    'customer_cohort_retention': [
        ('cohort_month', 'DateType'),
        ('months_since', 'IntegerType'),
        ('active_customers', 'LongType'),
        ('cohort_size', 'LongType'),
    ],
    'customer_dimension': [
        ('customer_id', 'LongType'),
        ('customer_first_name', 'StringType'),
        ('customer_last_name', 'StringType'),
        ('customer_email', 'StringType'),
        ('customer_phone', 'StringType'),
        ('customer_city', 'StringType'),
        ('customer_province', 'StringType'),
        ('customer_loyalty_tier', 'StringType'),
        ('customer_since', 'TimestampNTZType'),
    ],
    'customer_identity_resolution': [
        ('customer_id', 'LongType'),
        ('person_id', 'LongType'),
        ('group_size', 'LongType'),
    ],
    'customer_purchase_summary': [
        ('customer_email', 'StringType'),
        ('first_purchase', 'TimestampNTZType'),
        ('last_purchase', 'TimestampNTZType'),
        ('n_lines', 'LongType'),
        ('n_transactions', 'LongType'),
        ('stores_visited', 'LongType'),
        ('net_spend', 'DoubleType'),
    ],
    'customer_tier_changes': [
        ('customer_email', 'StringType'),
        ('tiers', 'ArrayType(StringType)'),
        ('n_members', 'LongType'),
    ],
    'customers_without_refund': [
        ('customer_id', 'LongType'),
    ],
    'daily_store_revenue': [
        ('store_name', 'StringType'),
        ('sale_date', 'DateType'),
        ('n_lines', 'LongType'),
        ('units', 'DoubleType'),
        ('net_revenue', 'DoubleType'),
    ],
    'dearer_prices_same_sku': [
        ('product_id', 'LongType'),
        ('dearer_id', 'LongType'),
    ],
    'dedupe_raw_lines': [
        ('first_src_pos', 'LongType'),
        ('copies', 'LongType'),
    ],
    'file_arrival_refresh': [
        ('file_id', 'LongType'),
        ('accepted', 'BooleanType'),
        ('rows', 'LongType'),
        ('customers', 'LongType'),
        ('stores', 'LongType'),
        ('products', 'LongType'),
        ('transactions', 'LongType'),
        ('sales', 'LongType'),
    ],
    'file_quality_report': [
        ('file_id', 'LongType'),
        ('file_name', 'StringType'),
        ('n_lines', 'LongType'),
        ('repeat_lines', 'LongType'),
        ('unparsed_dates', 'LongType'),
        ('unparsed_numbers', 'LongType'),
    ],
    'full_refresh': [
        ('rows', 'LongType'),
        ('customers', 'LongType'),
        ('stores', 'LongType'),
        ('products', 'LongType'),
        ('transactions', 'LongType'),
        ('sales', 'LongType'),
    ],
    'hourly_sales_profile': [
        ('weekday', 'IntegerType'),
        ('hour', 'IntegerType'),
        ('n_transactions', 'LongType'),
        ('gross_amount', 'DoubleType'),
    ],
    'largest_lines_second_page': [
        ('sale_id', 'LongType'),
        ('line_amount', 'DoubleType'),
    ],
    'late_line_report': [
        ('lag_days', 'IntegerType'),
        ('n_lines', 'LongType'),
    ],
    'load_star_database': [
        ('sale_id', 'LongType'),
        ('transaction_id', 'LongType'),
        ('customer_id', 'LongType'),
        ('store_id', 'LongType'),
        ('product_id', 'LongType'),
        ('qty', 'DoubleType'),
        ('line_amount', 'DoubleType'),
        ('stock_on_hand', 'DoubleType'),
        ('reorder_threshold', 'DoubleType'),
    ],
    'low_stock_latest': [
        ('store_name', 'StringType'),
        ('sku', 'StringType'),
        ('as_of', 'TimestampNTZType'),
        ('stock_on_hand', 'DoubleType'),
        ('reorder_threshold', 'DoubleType'),
    ],
    'measure_type_inference': [
        ('column_name', 'StringType'),
        ('present', 'LongType'),
        ('unparseable', 'LongType'),
        ('inferred_type', 'StringType'),
    ],
    'monthly_new_members': [
        ('dimension', 'StringType'),
        ('first_month', 'DateType'),
        ('new_members', 'LongType'),
    ],
    'monthly_region_category_rollup': [
        ('level', 'IntegerType'),
        ('sale_month', 'DateType'),
        ('store_region', 'StringType'),
        ('category', 'StringType'),
        ('n_lines', 'LongType'),
        ('net_revenue', 'DoubleType'),
    ],
    'payment_mix_by_month': [
        ('sale_month', 'DateType'),
        ('payment_method', 'StringType'),
        ('n_transactions', 'LongType'),
        ('share', 'DoubleType'),
    ],
    'product_dimension': [
        ('product_id', 'LongType'),
        ('sku', 'StringType'),
        ('product_name', 'StringType'),
        ('category', 'StringType'),
        ('sub_category', 'StringType'),
        ('unit_price', 'DoubleType'),
        ('cost_price', 'DoubleType'),
        ('supplier', 'StringType'),
    ],
    'product_margin': [
        ('sku', 'StringType'),
        ('units', 'DoubleType'),
        ('revenue', 'DoubleType'),
        ('margin', 'DoubleType'),
        ('margin_share', 'DoubleType'),
    ],
    'product_stock_movement': [
        ('sale_id', 'LongType'),
        ('amount_rank', 'LongType'),
        ('previous_stock', 'DoubleType'),
        ('recent_qty', 'DoubleType'),
    ],
    'quarantine_unusable_lines': [
        ('src_pos', 'LongType'),
        ('reason', 'StringType'),
    ],
    'raw_measure_profile': [
        ('column_name', 'StringType'),
        ('n', 'LongType'),
        ('mean', 'DoubleType'),
        ('stddev', 'DoubleType'),
        ('min', 'DoubleType'),
        ('p25', 'DoubleType'),
        ('p50', 'DoubleType'),
        ('p75', 'DoubleType'),
        ('max', 'DoubleType'),
    ],
    'redelivered_files': [
        ('file_name', 'StringType'),
        ('deliveries', 'LongType'),
        ('first_file_id', 'LongType'),
        ('last_file_id', 'LongType'),
        ('same_lines', 'BooleanType'),
    ],
    'refund_original_sale': [
        ('refund_sale_id', 'LongType'),
        ('original_sale_id', 'LongType'),
        ('days_between', 'IntegerType'),
    ],
    'refund_rate_by_store': [
        ('store_name', 'StringType'),
        ('n_lines', 'LongType'),
        ('refund_lines', 'LongType'),
        ('refund_share', 'DoubleType'),
        ('refund_amount', 'DoubleType'),
    ],
    'region_category_revenue': [
        ('store_region', 'StringType'),
        ('category', 'StringType'),
        ('n_lines', 'LongType'),
        ('net_revenue', 'DoubleType'),
    ],
    'region_category_revenue_tpch': [
        ('store_region', 'StringType'),
        ('category', 'StringType'),
        ('n_lines', 'LongType'),
        ('net_revenue', 'DoubleType'),
    ],
    'reorder_alerts': [
        ('sale_id', 'LongType'),
        ('stock_state', 'StringType'),
    ],
    'repeated_sql_texts': [
        ('sql_text', 'StringType'),
        ('times', 'LongType'),
        ('users', 'LongType'),
        ('accepted', 'BooleanType'),
    ],
    'result_as_text': [
        ('transaction_id', 'StringType'),
        ('transaction_date', 'StringType'),
        ('payment_method', 'StringType'),
        ('cashier_name', 'StringType'),
        ('transaction_amount', 'StringType'),
        ('transaction_discount', 'StringType'),
        ('transaction_type', 'StringType'),
    ],
    'sales_fact': [
        ('sale_id', 'LongType'),
        ('transaction_id', 'LongType'),
        ('customer_id', 'LongType'),
        ('store_id', 'LongType'),
        ('product_id', 'LongType'),
        ('qty', 'DoubleType'),
        ('line_amount', 'DoubleType'),
        ('stock_on_hand', 'DoubleType'),
        ('reorder_threshold', 'DoubleType'),
    ],
    'sku_price_history': [
        ('sku', 'StringType'),
        ('unit_price', 'DoubleType'),
        ('first_seen', 'TimestampNTZType'),
        ('last_seen', 'TimestampNTZType'),
        ('n_lines', 'LongType'),
    ],
    'sql_request_gate': [
        ('request_id', 'LongType'),
        ('accepted', 'BooleanType'),
        ('reason', 'StringType'),
    ],
    'sql_request_rejections_by_user': [
        ('user_name', 'StringType'),
        ('requests', 'LongType'),
        ('rejected', 'LongType'),
        ('rejected_share', 'DoubleType'),
        ('first_submitted', 'TimestampNTZType'),
        ('last_submitted', 'TimestampNTZType'),
    ],
    'stage_extract': [
        ('src_pos', 'LongType'),
        ('transaction_date', 'StringType'),
        ('payment_method', 'StringType'),
        ('cashier_name', 'StringType'),
        ('transaction_amount', 'StringType'),
        ('transaction_discount', 'StringType'),
        ('customer_first_name', 'StringType'),
        ('customer_last_name', 'StringType'),
        ('customer_email', 'StringType'),
        ('customer_phone', 'StringType'),
        ('customer_city', 'StringType'),
        ('customer_province', 'StringType'),
        ('customer_loyalty_tier', 'StringType'),
        ('customer_since', 'StringType'),
        ('store_name', 'StringType'),
        ('store_city', 'StringType'),
        ('store_province', 'StringType'),
        ('store_region', 'StringType'),
        ('store_manager', 'StringType'),
        ('sku', 'StringType'),
        ('product_name', 'StringType'),
        ('category', 'StringType'),
        ('sub_category', 'StringType'),
        ('unit_price', 'StringType'),
        ('cost_price', 'StringType'),
        ('supplier', 'StringType'),
        ('qty', 'StringType'),
        ('line_amount', 'StringType'),
        ('stock_on_hand', 'StringType'),
        ('reorder_threshold', 'StringType'),
    ],
    'star_roundtrip_check': [
        ('check_name', 'StringType'),
        ('failures', 'LongType'),
        ('passed', 'BooleanType'),
    ],
    'store_customer_set_ops': [
        ('customer_id', 'LongType'),
    ],
    'store_dimension': [
        ('store_id', 'LongType'),
        ('store_name', 'StringType'),
        ('store_city', 'StringType'),
        ('store_province', 'StringType'),
        ('store_region', 'StringType'),
        ('store_manager', 'StringType'),
    ],
    'store_manager_changes': [
        ('store_name', 'StringType'),
        ('store_manager', 'StringType'),
        ('first_seen', 'TimestampNTZType'),
        ('last_seen', 'TimestampNTZType'),
        ('n_lines', 'LongType'),
    ],
    'stream_hourly_store_revenue': [
        ('store_name', 'StringType'),
        ('hour_start', 'TimestampNTZType'),
        ('n_lines', 'LongType'),
        ('net_revenue', 'DoubleType'),
    ],
    'stream_new_customers_per_file': [
        ('file_id', 'LongType'),
        ('new_emails', 'LongType'),
        ('seen_emails', 'LongType'),
    ],
    'stream_running_store_totals': [
        ('file_id', 'LongType'),
        ('store_name', 'StringType'),
        ('total_lines', 'LongType'),
        ('total_revenue', 'DoubleType'),
    ],
    'table_preview': [
        ('customer_id', 'LongType'),
        ('customer_first_name', 'StringType'),
        ('customer_last_name', 'StringType'),
        ('customer_email', 'StringType'),
        ('customer_phone', 'StringType'),
        ('customer_city', 'StringType'),
        ('customer_province', 'StringType'),
        ('customer_loyalty_tier', 'StringType'),
        ('customer_since', 'TimestampNTZType'),
    ],
    'tier_buyers_and_returns': [
        ('customer_loyalty_tier', 'StringType'),
        ('buyers', 'LongType'),
        ('returned_lines', 'LongType'),
    ],
    'top_products_per_category': [
        ('category', 'StringType'),
        ('rank', 'IntegerType'),
        ('sku', 'StringType'),
        ('n_lines', 'LongType'),
        ('net_revenue', 'DoubleType'),
    ],
    'transaction_dimension': [
        ('transaction_id', 'LongType'),
        ('transaction_date', 'TimestampNTZType'),
        ('payment_method', 'StringType'),
        ('cashier_name', 'StringType'),
        ('transaction_amount', 'DoubleType'),
        ('transaction_discount', 'DoubleType'),
        ('transaction_type', 'StringType'),
    ],
    'transaction_scalar_functions': [
        ('transaction_id', 'LongType'),
        ('method_code', 'StringType'),
        ('sale_year', 'LongType'),
        ('gross_amount', 'DoubleType'),
    ],
    'validate_extract_headers': [
        ('file_id', 'LongType'),
        ('file_name', 'StringType'),
        ('missing_columns', 'ArrayType(StringType)'),
        ('extra_columns', 'ArrayType(StringType)'),
        ('accepted', 'BooleanType'),
    ],
    'weekly_store_sku_units': [
        ('store_name', 'StringType'),
        ('sku', 'StringType'),
        ('week_start', 'DateType'),
        ('n_lines', 'LongType'),
        ('units', 'DoubleType'),
        ('net_revenue', 'DoubleType'),
    ],
}


def type_name(dt) -> str:
    if isinstance(dt, T.ArrayType):
        return f"ArrayType({type_name(dt.elementType)})"
    return type(dt).__name__


@pytest.mark.parametrize("name", sorted(n for n in SCHEMAS if hasattr(jobs, f"run_{n}")))
def test_schema(spark, small_dir, name):
    df = getattr(jobs, f"run_{name}")(spark, small_dir)
    got = [(f.name, type_name(f.dataType)) for f in df.schema.fields]
    assert got == SCHEMAS[name]

