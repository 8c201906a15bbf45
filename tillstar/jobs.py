"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``pos_extract.parquet``, ``extract_files.parquet`` and
``sql_requests.parquet``. Reports over the star first run the full refresh into
a warehouse under the shared checkpoint folder; within one application the star
of a folder is built once and reused by later reports, until the folder's extract changes.
"""

from __future__ import annotations

import secrets
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.sketches import approx_distinct_by, approx_quantiles_by, frequent_items
from tillstar.plans import analytics as A
from tillstar.plans import quality as Q
from tillstar.plans import sqlgate as G
from tillstar.plans.baskets import (
    allocate_basket_discounts,
    basket_total_reconciliation,
    products_bought_together,
    repair_missing_measures,
)
from tillstar.plans.checks import kept_digests, star_roundtrip_check
from tillstar.plans.clean import count_raw_repeats
from tillstar.plans.customers import customer_rolling_spend, customers_any_period, monthly_customers
from tillstar.plans.deliveries import apply_corrected_deliveries, delivery_date_order, month_close_restatement
from tillstar.plans.drift import delivery_drift_report, delivery_summaries
from tillstar.plans.forecast import weekly_units_forecast, weekly_units_forecast_backtest
from tillstar.plans.identity import (
    customer_identity_resolution,
    customer_lifetime_value,
    customer_master_records,
    misspelt_customer_names,
)
from tillstar.plans.orders import supplier_order_proposals
from tillstar.plans.privacy import pseudonymised_star
from tillstar.plans.refresh import RefreshResult, full_refresh
from tillstar.plans.runlog import read_run_log
from tillstar.plans.star import star_lines
from tillstar.schema import POS
from tillstar.session import scratch_path
from tillstar.sources.deliveries import validate_headers
from tillstar.sources.extract import read_extract_table, stage_lines, write_staging
from tillstar.sources.jdbc import load_tables_jdbc, read_table_jdbc
from tillstar.sources.warehouse import read_star
from tillstar.streaming.arrival_refresh import file_arrival_refresh
from tillstar.streaming.hourly_revenue import stream_hourly_store_revenue
from tillstar.streaming.incremental import append_files_to_star
from tillstar.streaming.new_customers import stream_new_customers_per_file
from tillstar.streaming.refund_check import stream_refund_check
from tillstar.streaming.running_totals import stream_running_store_totals

_lock = threading.Lock()
_published: dict[tuple[str, str, int, int], RefreshResult] = {}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_extract_table(spark, f"{tables_dir.rstrip('/')}/pos_extract.parquet")


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines with null tokens as nulls, keeping delivery id and line number."""
    return stage_lines(extract(spark, tables_dir), keep=("file_id", "line_no"))


def _extract_version(spark: SparkSession, tables_dir: str) -> tuple[int, int]:
    """Number of the extract's files, and a digest of their names, sizes and times. Their contents aren't read."""
    files = spark.read.format("binaryFile").load(f"{tables_dir.rstrip('/')}/pos_extract.parquet").select("path", "length", "modificationTime")
    return tuple(files.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0))).first())


def published(spark: SparkSession, tables_dir: str) -> RefreshResult:
    """The full refresh of the folder's extract, run once per application, folder and state of its files."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), *_extract_version(spark, tables_dir))
    with _lock:
        if key not in _published:
            root = scratch_path(spark, "warehouse")
            _published[key] = full_refresh(extract(spark, tables_dir), f"{root}/staging", f"{root}/star")
        return _published[key]


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return published(spark, tables_dir).tables


# Staging, dedupe and raw quality -------------------------------------------------


def run_stage_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staging copy (replacing any previous one) and return it as read back."""
    staged, _ = write_staging(stage_lines(extract(spark, tables_dir)), scratch_path(spark, "staging"))
    return staged


def run_dedupe_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First position and copy count of each distinct raw line, as the load removes repeats before cleaning."""
    return count_raw_repeats(stage_lines(extract(spark, tables_dir))).select(f"first_{POS}", "copies")


def run_measure_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: present values, values that are not plain numbers, and the type a load would infer."""
    return Q.measure_type_inference(stage_lines(extract(spark, tables_dir)))


def run_raw_measure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of the numbers in each raw measure column."""
    return Q.raw_measure_profile(stage_lines(extract(spark, tables_dir)))


def run_column_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and unparseable values per raw column over every line."""
    return Q.column_quality_report(extract(spark, tables_dir))


def run_file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, repeats of earlier lines and unparseable dates and numbers per delivery."""
    return Q.file_quality_report(table(spark, tables_dir, "extract_files"), staged(spark, tables_dir))


def run_late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines arrived each number of days after their sale date."""
    return Q.late_line_report(table(spark, tables_dir, "extract_files"), staged(spark, tables_dir))


def run_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names delivered more than once and whether the deliveries carry the same lines."""
    return Q.redelivered_files(table(spark, tables_dir, "extract_files"), staged(spark, tables_dir))


def run_validate_extract_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and extra header names per delivery and whether it may be loaded."""
    return validate_headers(table(spark, tables_dir, "extract_files"))


# The star -------------------------------------------------------------------------


def run_clean_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned lines behind the published star."""
    return star_lines(published(spark, tables_dir).star)


def run_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a fresh full refresh and return its one-row report."""
    root = scratch_path(spark, "refresh")
    result = full_refresh(extract(spark, tables_dir), f"{root}/staging", f"{root}/star")
    return result.report(spark)


def run_refresh_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a fresh full refresh and return the log of its steps."""
    root = scratch_path(spark, "logged-refresh")
    full_refresh(extract(spark, tables_dir), f"{root}/staging", f"{root}/star", log_path=f"{root}/log")
    return read_run_log(spark, f"{root}/log")


def run_pseudonymised_star(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Publish a copy of the star without people's names and contacts; return its customers table.

    The secret comes from the argument or the session's ``spark.tillstar.pseudonym.secret``.
    Without either, a new one is drawn and forgotten, so that nobody can link the copy to people.
    """
    secret = secret or spark.conf.get("spark.tillstar.pseudonym.secret", None) or secrets.token_hex(32)
    return pseudonymised_star(spark, _tables(spark, tables_dir), secret, scratch_path(spark, "pseudonymised"))["customers"]


def run_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published customers table."""
    return _tables(spark, tables_dir)["customers"]


def run_store_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published stores table."""
    return _tables(spark, tables_dir)["stores"]


def run_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published products table."""
    return _tables(spark, tables_dir)["products"]


def run_transaction_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published transactions table."""
    return _tables(spark, tables_dir)["transactions"]


def run_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published sales table."""
    return _tables(spark, tables_dir)["sales"]


def run_quarantine_unusable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write quarantined and usable lines apart; return the quarantine (position, reason)."""
    quarantined, usable = Q.split_unusable_lines(run_clean_extract(spark, tables_dir))
    root = scratch_path(spark, "quarantine")
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantined")
    usable.write.mode("overwrite").parquet(f"{root}/usable")
    return spark.read.parquet(f"{root}/quarantined").select(POS, "reason")


# Reports over the star ----------------------------------------------------------


def run_region_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and net revenue per store region and category, largest first."""
    t = _tables(spark, tables_dir)
    return A.region_category_revenue(t["sales"], t["stores"], t["products"])


def run_daily_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lines, units and net revenue per store name."""
    t = _tables(spark, tables_dir)
    return A.daily_store_revenue(t["sales"], t["stores"], t["transactions"])


def run_monthly_region_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, region and category revenue with subtotals and a grand total."""
    t = _tables(spark, tables_dir)
    return A.monthly_region_category_rollup(t["sales"], t["stores"], t["products"], t["transactions"])


def run_refund_rate_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of refund lines and refunded value per store name."""
    t = _tables(spark, tables_dir)
    return A.refund_rate_by_store(t["sales"], t["stores"], t["transactions"])


def run_top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five SKUs with the highest net revenue in each category."""
    t = _tables(spark, tables_dir)
    return A.top_products_per_category(t["sales"], t["products"])


def run_basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions by number of sales lines."""
    return A.basket_size_distribution(_tables(spark, tables_dir)["sales"])


def run_customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last purchase, lines, baskets, stores and spend per customer email."""
    t = _tables(spark, tables_dir)
    return A.customer_purchase_summary(t["sales"], t["customers"], t["stores"], t["transactions"])


def run_cashier_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, lines, revenue and refund lines per store and cashier."""
    t = _tables(spark, tables_dir)
    return A.cashier_activity(t["sales"], t["stores"], t["transactions"])


def run_payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly count and share of transactions per payment method."""
    return A.payment_mix_by_month(_tables(spark, tables_dir)["transactions"])


def run_product_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and gross margin per SKU."""
    t = _tables(spark, tables_dir)
    return A.product_margin(t["sales"], t["products"])


def run_sku_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each price of a multi-price SKU was first and last seen."""
    t = _tables(spark, tables_dir)
    return A.sku_price_history(t["sales"], t["products"], t["transactions"])


def run_weekly_store_sku_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units and revenue per store and SKU."""
    t = _tables(spark, tables_dir)
    return A.weekly_store_sku_units(t["sales"], t["stores"], t["products"], t["transactions"])


def run_hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed transactions and gross amount by weekday and hour."""
    return A.hourly_sales_profile(_tables(spark, tables_dir)["transactions"])


def run_refund_original_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refund line matched to the latest earlier sale of its SKU to its email."""
    t = _tables(spark, tables_dir)
    return A.refund_original_sale(t["sales"], t["customers"], t["products"], t["transactions"])


def run_monthly_new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer, store and product members by month of first dated sale."""
    t = _tables(spark, tables_dir)
    return A.monthly_new_members(t["sales"], t["transactions"])


def run_low_stock_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and SKU pairs whose latest stock reading is at or below the threshold."""
    t = _tables(spark, tables_dir)
    return A.low_stock_latest(t["sales"], t["stores"], t["products"], t["transactions"])


def run_supplier_order_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each store should order from which supplier to cover four more weeks."""
    t = _tables(spark, tables_dir)
    return supplier_order_proposals(run_low_stock_latest(spark, tables_dir), t["sales"], t["stores"], t["products"], t["transactions"])


def run_customer_tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails whose members carry more than one loyalty tier."""
    return A.customer_tier_changes(_tables(spark, tables_dir)["customers"])


def run_store_manager_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores seen under several managers, with first and last sighting of each."""
    t = _tables(spark, tables_dir)
    return A.store_manager_changes(t["sales"], t["stores"], t["transactions"])


def run_customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active emails per first-purchase cohort and month since."""
    t = _tables(spark, tables_dir)
    return A.customer_cohort_retention(t["sales"], t["customers"], t["transactions"])


def run_cross_store_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails that bought at two or more stores, with their main store."""
    t = _tables(spark, tables_dir)
    return A.cross_store_customers(t["sales"], t["customers"], t["stores"])


def run_reorder_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines at or below the reorder threshold, marked out or low."""
    return A.reorder_alerts(_tables(spark, tables_dir)["sales"])


def run_dearer_prices_same_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product members with the members of the same SKU at a higher price."""
    return A.dearer_prices_same_sku(_tables(spark, tables_dir)["products"])


def run_customers_without_refund(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer members never on a line of a refund transaction."""
    t = _tables(spark, tables_dir)
    return A.customers_without_refund(t["customers"], t["sales"], t["transactions"])


def run_tier_buyers_and_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers and returned lines per loyalty tier."""
    t = _tables(spark, tables_dir)
    return A.tier_buyers_and_returns(t["sales"], t["customers"])


def run_product_stock_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount rank, previous stock reading and recent quantity per line within its product."""
    return A.product_stock_movement(_tables(spark, tables_dir)["sales"])


def run_largest_lines_second_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second page of ten of the largest lines by amount."""
    return A.largest_lines_second_page(_tables(spark, tables_dir)["sales"])


def run_store_customer_set_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of store 1 or 2 with a return, less bulk buyers at store 3."""
    return A.store_customer_set_ops(_tables(spark, tables_dir)["sales"])


def run_transaction_scalar_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment code, sale year and gross amount per transaction."""
    return A.transaction_scalar_functions(_tables(spark, tables_dir)["transactions"])


def run_busy_stores_above_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores with more lines than the average store."""
    return A.busy_stores_above_average(_tables(spark, tables_dir)["sales"])


def run_table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten customers by key, as a table preview."""
    return A.table_preview(_tables(spark, tables_dir)["customers"], "customer_id", 10)


def run_result_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions table rendered as display text."""
    return A.result_as_text(_tables(spark, tables_dir)["transactions"])


def run_basket_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's recorded total against the sum of its lines."""
    t = _tables(spark, tables_dir)
    return basket_total_reconciliation(t["sales"], t["transactions"])


def run_allocate_basket_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket's discount spread over its lines by their amounts."""
    t = _tables(spark, tables_dir)
    return allocate_basket_discounts(t["sales"], t["transactions"])


def run_repair_missing_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, price and amount of each line, a single missing one derived from the others."""
    t = _tables(spark, tables_dir)
    return repair_missing_measures(t["sales"], t["products"])


# SQL requests ---------------------------------------------------------------------


def run_sql_request_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-only rule verdict and reason per submitted SQL text."""
    return G.sql_request_gate(table(spark, tables_dir, "sql_requests"))


def run_sql_request_rejections_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests, their share and the activity span per user."""
    return G.sql_request_rejections_by_user(table(spark, tables_dir, "sql_requests"))


def run_repeated_sql_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed SQL texts submitted at least twice, with users and verdict."""
    return G.repeated_sql_texts(table(spark, tables_dir, "sql_requests"))


def run_run_accepted_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted request run against the published star: its columns and row count or error, and its rows."""
    result = published(spark, tables_dir)
    read_star(spark, result.warehouse, register=True)
    return G.run_accepted_requests(spark, table(spark, tables_dir, "sql_requests"), scratch_path(spark, "sql-results"))


# Checks, sketches and modelling ---------------------------------------------------


def run_star_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense keys, resolving foreign keys, row counts, round trip and unique members of the star."""
    result = published(spark, tables_dir)
    return star_roundtrip_check(spark, result.tables, kept_digests(result.star))


def run_approx_distinct_customers_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lines and approximate distinct customer emails per store."""
    t = _tables(spark, tables_dir)
    lines = t["sales"].select("customer_id", "store_id").join(t["customers"].select("customer_id", "customer_email"), "customer_id", "left").join(
        t["stores"].select("store_id", "store_name"), "store_id", "left"
    )
    return approx_distinct_by(lines, ["store_name"], "customer_email", "approx_customers")


def run_approx_line_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amount per category."""
    t = _tables(spark, tables_dir)
    lines = t["sales"].select("product_id", "line_amount").join(t["products"].select("product_id", "category"), "product_id", "left")
    return approx_quantiles_by(lines, ["category"], "line_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def run_approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs on at least one percent of the sales lines."""
    t = _tables(spark, tables_dir)
    lines = t["sales"].select("product_id").join(t["products"].select("product_id", "sku"), "product_id", "left")
    return frequent_items(lines, "sku", 0.01)


def run_customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person id and group size per customer member, linking shared emails and phones."""
    return customer_identity_resolution(_tables(spark, tables_dir)["customers"])


def run_customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime purchases and net spend per person."""
    t = _tables(spark, tables_dir)
    return customer_lifetime_value(t["sales"], t["customers"], t["transactions"])


def run_weekly_units_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-week units per store and SKU from the recent weekly series."""
    t = _tables(spark, tables_dir)
    return weekly_units_forecast(t["sales"], t["stores"], t["products"], t["transactions"])


def run_weekly_units_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the weekly forecast misses the last four whole weeks, per store."""
    t = _tables(spark, tables_dir)
    return weekly_units_forecast_backtest(t["sales"], t["stores"], t["products"], t["transactions"])


def run_load_star_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the star into an in-process Derby database private to this job; read sales back."""
    import uuid

    url = f"jdbc:derby:memory:tillstar_{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    load_tables_jdbc(_tables(spark, tables_dir), url, props)
    return read_table_jdbc(spark, url, "sales", props)


# Corrections and late knowledge ---------------------------------------------------


def run_apply_corrected_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the star from each file's current delivery alone; report what each correction changed."""
    return apply_corrected_deliveries(table(spark, tables_dir, "extract_files"), extract(spark, tables_dir), scratch_path(spark, "corrected"))


def run_month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each sales month as known at the end of each month of delivery."""
    return month_close_restatement(table(spark, tables_dir, "extract_files"), staged(spark, tables_dir))


def run_delivery_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's date, read in the order that its delivery uses; the evidence is written beside it."""
    lines, evidence = delivery_date_order(staged(spark, tables_dir))
    evidence.write.parquet(scratch_path(spark, "date-order-evidence"))
    return lines


def run_delivery_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each delivery's measures from all earlier deliveries, from summaries that are written for later ones."""
    path = scratch_path(spark, "delivery-summaries")
    delivery_summaries(staged(spark, tables_dir)).write.parquet(path)
    return delivery_drift_report(spark.read.parquet(path), table(spark, tables_dir, "extract_files"))


# Customers and baskets ------------------------------------------------------------


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs bought together, how often, and how much more often than by chance."""
    t = _tables(spark, tables_dir)
    return products_bought_together(t["sales"], t["products"], t["transactions"])


def run_customer_master_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per person with the latest known value of each customer attribute."""
    result = published(spark, tables_dir)
    return customer_master_records(result.star.lines, staged(spark, tables_dir), result.tables["sales"], result.tables["customers"])


def run_misspelt_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names one typing error apart, as candidates for customers who are in the warehouse twice."""
    return misspelt_customer_names(_tables(spark, tables_dir)["customers"])


def run_customer_rolling_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer had spent in the 28 days up to each purchase."""
    t = _tables(spark, tables_dir)
    return customer_rolling_spend(t["sales"], t["customers"], t["transactions"])


def run_customers_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers of every period of months, from bitmaps that are written for reuse."""
    t = _tables(spark, tables_dir)
    path = scratch_path(spark, "monthly-customers")
    monthly_customers(t["sales"], t["customers"], t["stores"], t["transactions"]).write.parquet(path)
    return customers_any_period(spark.read.parquet(path))


# Streams over deliveries ------------------------------------------------------------


def _deliveries_glob(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/extract_files*.parquet"


def _lines_glob(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/pos_extract*.parquet"


def run_file_arrival_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivery log; each accepted delivery republishes the star of its own lines."""
    return file_arrival_refresh(spark, _deliveries_glob(tables_dir), extract(spark, tables_dir), scratch_path(spark, "arrival"))


def run_append_files_to_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivery log; merge each accepted delivery into the star, keeping existing keys."""
    return append_files_to_star(spark, _deliveries_glob(tables_dir), extract(spark, tables_dir), scratch_path(spark, "merge"))


def run_stream_hourly_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the extract lines; hourly net revenue per store, late lines updating their hour."""
    return stream_hourly_store_revenue(spark, _lines_glob(tables_dir), scratch_path(spark, "hourly"))


def run_stream_running_store_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the extract lines; running per-store totals after each delivery."""
    return stream_running_store_totals(
        spark, _lines_glob(tables_dir), table(spark, tables_dir, "extract_files"), scratch_path(spark, "running")
    )


def run_stream_new_customers_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the extract lines; first-seen and seen emails per delivery."""
    return stream_new_customers_per_file(
        spark, _lines_glob(tables_dir), table(spark, tables_dir, "extract_files"), scratch_path(spark, "new-emails")
    )


def run_stream_refund_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the extract lines; each refund with the latest recent sale of its SKU to its customer."""
    return stream_refund_check(spark, _lines_glob(tables_dir), table(spark, tables_dir, "extract_files"), scratch_path(spark, "refunds"))
