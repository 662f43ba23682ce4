"""One entry point per report: ``job(spark, base_dir, **params)``.

``base_dir`` is the folder holding the source extracts as
``<table>.parquet``.  Each job reads only the tables its report needs,
under their declared schemas, and returns the report as a DataFrame.
Jobs whose report must also be stored (cleaned exports, merges, streams)
write below the session's shared folder and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight import streaming
from stocksight.streaming import jobs as stream_jobs
from stocksight.operators import cleaning, profiling, ranking
from stocksight.plans import (approx, charts, clusters, customers, exports, forecast,
                             inventory, matching, operations, orders, quality, stock)
from stocksight.session import fresh_dir, ship_package
from stocksight.sources import extracts, workbooks
from stocksight.sources.tables import SCHEMAS, read_tables
from stocksight.sources.stored import exists, read_changes, write_table

STOCK_IN = ("warehouse_stock", "pack", "item", "language_text")
STOCK_OUT = ("stock_history_arc", "stock_transaction", "pack", "item",
             "language_text")
STOCK_BOTH = tuple(dict.fromkeys(STOCK_IN + STOCK_OUT))


def _t(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return read_tables(spark, base_dir, names)


# Warehouse stock

def stock_in_monthly(spark, base_dir, language_id=None) -> DataFrame:
    return stock.stock_in_monthly(_t(spark, base_dir, STOCK_IN), language_id)


def stock_out_monthly(spark, base_dir, language_id=None) -> DataFrame:
    return stock.stock_out_monthly(_t(spark, base_dir, STOCK_OUT), language_id)


def stock_movement_monthly(spark, base_dir, language_id=None) -> DataFrame:
    return stock.stock_movement_monthly(_t(spark, base_dir, STOCK_BOTH),
                                        language_id)


def stock_movement_monthly_by_language(spark, base_dir,
                                       language_id=2) -> DataFrame:
    return stock.stock_movement_monthly(_t(spark, base_dir, STOCK_BOTH),
                                        language_id)


def stock_movement_daily(spark, base_dir, language_id=None) -> DataFrame:
    return stock.stock_movement_daily(_t(spark, base_dir, STOCK_BOTH),
                                      language_id)


def pack_net_movement_monthly(spark, base_dir) -> DataFrame:
    return stock.pack_net_movement_monthly(
        _t(spark, base_dir, ("stock_history_arc", "stock_transaction")))


def pack_stock_running_balance(spark, base_dir) -> DataFrame:
    return stock.pack_stock_running_balance(
        _t(spark, base_dir, ("stock_history_arc", "stock_transaction")))


def warehouse_pack_holdings(spark, base_dir) -> DataFrame:
    return stock.warehouse_pack_holdings(_t(spark, base_dir, ("warehouse_stock",)))


# Customers and payments

CUSTOMER_ORDERS = ("sales_order", "customer_master")
CUSTOMER_PAYMENTS = ("customer_payment", "customer_master")
CUSTOMER_BOTH = ("sales_order", "customer_payment", "customer_master")


def customer_payment_totals(spark, base_dir) -> DataFrame:
    return customers.customer_payment_totals(_t(spark, base_dir, CUSTOMER_PAYMENTS))


def customer_order_totals(spark, base_dir) -> DataFrame:
    return customers.customer_order_totals(_t(spark, base_dir, CUSTOMER_ORDERS))


def customer_orders_vs_payments(spark, base_dir) -> DataFrame:
    return customers.customer_orders_vs_payments(_t(spark, base_dir, CUSTOMER_BOTH))


def customer_balance(spark, base_dir) -> DataFrame:
    return customers.customer_balance(_t(spark, base_dir, CUSTOMER_BOTH))


def top_customers_by_payment(spark, base_dir, k=10) -> DataFrame:
    return customers.top_customers_by_payment(_t(spark, base_dir, CUSTOMER_BOTH), k)


def collections_monthly(spark, base_dir) -> DataFrame:
    return customers.collections_monthly(_t(spark, base_dir, CUSTOMER_PAYMENTS))


def customer_monthly_activity(spark, base_dir) -> DataFrame:
    return customers.customer_monthly_activity(_t(spark, base_dir, CUSTOMER_BOTH))


def monthly_orders_vs_collections(spark, base_dir) -> DataFrame:
    return customers.monthly_orders_vs_collections(
        _t(spark, base_dir, ("sales_order", "customer_payment")))


def payment_dedup(spark, base_dir) -> DataFrame:
    return customers.payment_dedup(_t(spark, base_dir, ("customer_payment",)))


def customer_code_duplicates(spark, base_dir) -> DataFrame:
    return customers.customer_code_duplicates(_t(spark, base_dir, ("customer_master",)))


def customer_retention_cohorts(spark, base_dir) -> DataFrame:
    return customers.customer_retention_cohorts(_t(spark, base_dir, ("sales_order",)))


def receivables_aging(spark, base_dir, as_of=None) -> DataFrame:
    return customers.receivables_aging(_t(spark, base_dir, CUSTOMER_BOTH), as_of)


# Orders

HEADERS = ("sales_order", "account_owner", "language_text")
LINES = ("sales_order_detail", "customer_master", "pack", "language_text")
SALES = ("sales_order", "sales_order_detail", "employee", "pack", "item",
         "language_text")


def orders_by_employee(spark, base_dir) -> DataFrame:
    return orders.orders_by_employee(_t(spark, base_dir, ("sales_order", "employee")))


def order_headers(spark, base_dir, language_id=2) -> DataFrame:
    return orders.order_headers(_t(spark, base_dir, HEADERS), language_id)


def order_headers_with_updater(spark, base_dir, language_id=2) -> DataFrame:
    return orders.order_headers_with_updater(_t(spark, base_dir, HEADERS), language_id)


def order_lines(spark, base_dir, language_id=2) -> DataFrame:
    return orders.order_lines(_t(spark, base_dir, LINES), language_id)


def order_status_monthly(spark, base_dir) -> DataFrame:
    return orders.order_status_monthly(_t(spark, base_dir, ("sales_order",)))


def orders_per_employee_monthly(spark, base_dir) -> DataFrame:
    return orders.orders_per_employee_monthly(
        _t(spark, base_dir, ("sales_order", "employee")))


def sales_by_order_taker(spark, base_dir, language_id=2) -> DataFrame:
    return orders.sales_by_order_taker(_t(spark, base_dir, SALES), language_id)


def monthly_overview(spark, base_dir, language_id=2) -> DataFrame:
    names = tuple(dict.fromkeys(SALES + STOCK_IN + CUSTOMER_PAYMENTS))
    return orders.monthly_overview(_t(spark, base_dir, names), language_id)


def monthly_sales_by_item(spark, base_dir) -> DataFrame:
    return orders.monthly_sales_by_item(
        _t(spark, base_dir, ("sales_order", "sales_order_detail", "pack")))


def order_total_reconciliation(spark, base_dir) -> DataFrame:
    return orders.order_total_reconciliation(
        _t(spark, base_dir, ("sales_order", "sales_order_detail")))


def late_entered_orders(spark, base_dir, days=30) -> DataFrame:
    return orders.late_entered_orders(_t(spark, base_dir, ("sales_order",)), days)


def items_bought_together(spark, base_dir) -> DataFrame:
    return orders.items_bought_together(_t(spark, base_dir, ("sales_order_detail", "pack")))


def order_status_history(spark, base_dir) -> DataFrame:
    return orders.order_status_history(_t(spark, base_dir, ("sales_order",)))


# Cleaned exports and chart datasets

def cleaned_order_lines(spark, base_dir) -> DataFrame:
    return exports.cleaned_order_lines(_t(spark, base_dir, LINES))


def cleaned_order_headers(spark, base_dir) -> DataFrame:
    return exports.cleaned_order_headers(_t(spark, base_dir, HEADERS))


def product_sales(spark, base_dir) -> DataFrame:
    return charts.product_sales(cleaned_order_lines(spark, base_dir))


def top_products_by_sales(spark, base_dir, k=10) -> DataFrame:
    return charts.top_products_by_sales(cleaned_order_lines(spark, base_dir), k)


def top_products_by_frequency(spark, base_dir, k=10) -> DataFrame:
    return charts.top_products_by_frequency(cleaned_order_lines(spark, base_dir), k)


def orders_per_creator(spark, base_dir) -> DataFrame:
    return charts.orders_per_creator(cleaned_order_headers(spark, base_dir))


def pack_price_histogram(spark, base_dir, bins=30) -> DataFrame:
    return charts.pack_price_histogram(cleaned_order_lines(spark, base_dir), bins)


def gross_total_histogram(spark, base_dir, bins=20) -> DataFrame:
    return charts.gross_total_histogram(cleaned_order_headers(spark, base_dir), bins)


def pack_price_density(spark, base_dir, bins=30, grid=200) -> DataFrame:
    return charts.pack_price_density(cleaned_order_lines(spark, base_dir), bins, grid)


def gross_total_density(spark, base_dir, bins=20, grid=200) -> DataFrame:
    return charts.gross_total_density(cleaned_order_headers(spark, base_dir), bins, grid)


def number_rows(spark, base_dir) -> DataFrame:
    return exports.numbered_order_lines(_t(spark, base_dir, LINES))


def profile_columns(spark, base_dir, table="sales_order") -> DataFrame:
    return profiling.profile_columns(_t(spark, base_dir, (table,))[table])


def preview_rows(spark, base_dir, table="sales_order_detail", n=5) -> DataFrame:
    return ranking.preview_rows(_t(spark, base_dir, (table,))[table], n)


# Extract quality

def reference_integrity_report(spark, base_dir) -> DataFrame:
    return quality.reference_integrity_report(_t(spark, base_dir, (
        "sales_order", "sales_order_detail", "stock_history_arc",
        "stock_transaction", "warehouse_stock", "customer_master",
        "account_owner", "language_text", "pack", "item", "employee")))


def localized_product_catalog(spark, base_dir) -> DataFrame:
    return quality.localized_product_catalog(
        _t(spark, base_dir, ("pack", "item", "language_text")))


# Stored outputs: cleaned exports, validated lines, merged headers, exports

def _store_cleaned(spark, raw: DataFrame, clean, out: str) -> DataFrame:
    """Store an export, the column profile of it and its cleaned rows.

    ``<out>/export`` holds the uncleaned rows, ``<out>/profile`` their
    column profile and ``<out>/cleaned`` the cleaned rows, which are
    returned as stored.  The export is computed once; profile and cleaning
    both read the stored copy.
    """
    stored = write_table(raw, f"{out}/export")
    write_table(profiling.profile_columns(stored), f"{out}/profile")
    return write_table(clean(stored), f"{out}/cleaned")


def clean_order_headers(spark, base_dir, out_dir=None, language_id=2) -> DataFrame:
    """Export the order headers, profile the export, clean it and store it."""
    raw = orders.order_headers(_t(spark, base_dir, HEADERS), language_id, sort=False)
    return _store_cleaned(spark, raw, cleaning.clean_order_headers,
                          out_dir or fresh_dir(spark, "clean_order_headers"))


def clean_order_lines(spark, base_dir, out_dir=None, language_id=2) -> DataFrame:
    """Clean the order line export and store it, also as 'Cleaned Data' workbooks.

    The cleaned rows are stored once as Parquet (``<out>/cleaned``); the
    workbooks (``<out>/workbooks``) are written from that stored copy, so
    the cleaning runs a single time.
    """
    out = out_dir or fresh_dir(spark, "clean_order_lines")
    cleaned = exports.cleaned_order_lines(_t(spark, base_dir, LINES), language_id)
    stored = write_table(cleaned, f"{out}/cleaned")
    workbooks.write_workbooks(stored, f"{out}/workbooks", "Cleaned Data")
    return stored


def clean_exported_workbooks(spark, folder, report="order_headers", out_dir=None) -> DataFrame:
    """Clean a folder of workbooks exported from one report and store the result.

    ``report`` is 'order_headers' or 'order_lines'.  The first sheets of
    all workbooks form one table, so a row repeated in another workbook is
    dropped too.  Besides the folders of :func:`_store_cleaned`, the
    cleaned rows go to workbooks in ``<out>/workbooks``.
    """
    schema, clean, sheet = exports.EXPORTED[report]
    out = out_dir or fresh_dir(spark, "clean_exported_workbooks")
    cleaned = _store_cleaned(spark, workbooks.read_workbooks(spark, folder, schema), clean, out)
    workbooks.write_workbooks(cleaned, f"{out}/workbooks", sheet)
    return cleaned


def export_and_clean_workbooks(spark, base_dir, report="order_headers") -> DataFrame:
    """Export one report as workbooks, then clean and store what they hold."""
    out = fresh_dir(spark, "exported-workbooks")
    export_report_workbooks(spark, base_dir, report, out)
    return clean_exported_workbooks(spark, f"{out}/{report}", report)


def write_workbooks(spark, base_dir, out_dir=None) -> DataFrame:
    """Write the cleaned order lines as workbooks and read every row back."""
    lines = cleaned_order_lines(spark, base_dir)
    out = out_dir or fresh_dir(spark, "workbooks")
    workbooks.write_workbooks(lines, out, "Cleaned Data")
    return workbooks.read_workbooks(spark, out, lines.schema, "Cleaned Data")


def validate_order_lines(spark, base_dir, out_dir=None) -> DataFrame:
    """Store accepted and quarantined order lines; return the quarantined ones.

    The validation runs once: every line is stored with its Reason (NULL
    when accepted) under ``<out>/lines``, and the ``accepted`` and
    ``quarantined`` tables are then split off that stored copy.
    """
    t = _t(spark, base_dir, ("sales_order_detail", "sales_order", "pack"))
    out = out_dir or fresh_dir(spark, "validated_order_lines")
    stored = write_table(quality.validated_order_lines(t), f"{out}/lines")
    write_table(stored.filter(F.col("Reason").isNull()).drop("Reason"), f"{out}/accepted")
    return write_table(stored.filter(F.col("Reason").isNotNull()), f"{out}/quarantined")


def merge_order_headers(spark, table_dir: str, updates: DataFrame) -> DataFrame:
    """Merge order header versions into the table at ``table_dir``: one current row per OrderID.

    New orders are inserted and older versions replaced; merging the same rows
    again changes nothing.  Rows with a NULL OrderID are not merged.  The merged
    rows are written once and take the table's place; they are returned.
    """
    rows = updates.select(*SCHEMAS["sales_order"].names)
    if exists(spark, table_dir):
        rows = rows.unionByName(spark.read.schema(SCHEMAS["sales_order"]).parquet(table_dir))
    return write_table(orders.latest_versions(rows), table_dir)


def order_header_latest(spark, base_dir, table_dir=None) -> DataFrame:
    """Upsert every order header version into one current row per order."""
    table = table_dir or fresh_dir(spark, "order_header_latest")
    return merge_order_headers(spark, table, _t(spark, base_dir, ("sales_order",))
                               ["sales_order"])


def export_report(spark, base_dir, report="order_headers", out_dir=None,
                  format="parquet") -> DataFrame:
    """Run the named report and store it as the folder ``<out>/<report>``.

    ``format`` is "parquet" or "xlsx" (workbooks with one sheet, 'Sheet1').
    An export takes the place of the earlier one, which is kept in
    ``<out>/_earlier``.  The stored rows are returned.
    """
    if report not in REPORTS:
        raise KeyError(f"unknown report {report!r}; choose from {sorted(REPORTS)}")
    if format not in ("parquet", "xlsx"):
        raise ValueError("format must be parquet or xlsx")
    folder = f"{out_dir or fresh_dir(spark, 'exports')}/{report}"
    rows = REPORTS[report](spark, base_dir)
    if format == "parquet":
        return write_table(rows, folder)
    workbooks.write_workbooks(rows, folder)
    return workbooks.read_workbooks(spark, folder, rows.schema)


def export_report_workbooks(spark, base_dir, report="order_headers", out_dir=None) -> DataFrame:
    """Run the named report, export it as workbooks and read every row back."""
    return export_report(spark, base_dir, report, out_dir, "xlsx")


def load_raw_extracts(spark, base_dir, out_dir=None) -> DataFrame:
    """Check every raw extract against its schema and store it for the reports."""
    return extracts.load_raw_extracts(spark, base_dir,
                                      out_dir or fresh_dir(spark, "raw_extracts"))


# Approximate statistics, delivery areas and demand forecast

def approx_distinct_customers_monthly(spark, base_dir) -> DataFrame:
    return approx.approx_distinct_customers_monthly(_t(spark, base_dir, ("sales_order",)))


def approx_pack_price_quantiles(spark, base_dir) -> DataFrame:
    return approx.approx_pack_price_quantiles(_t(spark, base_dir, ("sales_order_detail",)))


def approx_gross_total_median_monthly(spark, base_dir) -> DataFrame:
    return approx.approx_gross_total_median_monthly(_t(spark, base_dir, ("sales_order",)))


def approx_top_packs_by_lines(spark, base_dir) -> DataFrame:
    return approx.approx_top_packs_by_lines(_t(spark, base_dir, ("sales_order_detail",)))


def order_location_clusters(spark, base_dir, k=8) -> DataFrame:
    return clusters.order_location_clusters(_t(spark, base_dir, HEADERS), k)


def item_demand_forecast(spark, base_dir, history=12) -> DataFrame:
    return forecast.item_demand_forecast(_t(spark, base_dir, STOCK_OUT), history)


def replenishment_plan(spark, base_dir, history=12) -> DataFrame:
    return forecast.replenishment_plan(_t(spark, base_dir, STOCK_BOTH), history)


# Reports that ``export_report`` can store, by name.
REPORTS = {
    "stock_in_monthly": stock_in_monthly,
    "stock_out_monthly": stock_out_monthly,
    "stock_movement_monthly": stock_movement_monthly,
    "stock_movement_monthly_by_language": stock_movement_monthly_by_language,
    "stock_movement_daily": stock_movement_daily,
    "pack_net_movement_monthly": pack_net_movement_monthly,
    "pack_stock_running_balance": pack_stock_running_balance,
    "warehouse_pack_holdings": warehouse_pack_holdings,
    "customer_payment_totals": customer_payment_totals,
    "customer_order_totals": customer_order_totals,
    "customer_orders_vs_payments": customer_orders_vs_payments,
    "customer_balance": customer_balance,
    "top_customers_by_payment": top_customers_by_payment,
    "collections_monthly": collections_monthly,
    "customer_monthly_activity": customer_monthly_activity,
    "monthly_orders_vs_collections": monthly_orders_vs_collections,
    "payment_dedup": payment_dedup,
    "customer_code_duplicates": customer_code_duplicates,
    "orders_by_employee": orders_by_employee,
    "order_headers": order_headers,
    "order_headers_with_updater": order_headers_with_updater,
    "order_lines": order_lines,
    "order_status_monthly": order_status_monthly,
    "orders_per_employee_monthly": orders_per_employee_monthly,
    "sales_by_order_taker": sales_by_order_taker,
    "monthly_overview": monthly_overview,
    "monthly_sales_by_item": monthly_sales_by_item,
    "order_total_reconciliation": order_total_reconciliation,
    "late_entered_orders": late_entered_orders,
    "product_sales": product_sales,
    "top_products_by_sales": top_products_by_sales,
    "top_products_by_frequency": top_products_by_frequency,
    "orders_per_creator": orders_per_creator,
    "pack_price_histogram": pack_price_histogram,
    "gross_total_histogram": gross_total_histogram,
    "pack_price_density": pack_price_density,
    "gross_total_density": gross_total_density,
    "number_rows": number_rows,
    "profile_columns": profile_columns,
    "preview_rows": preview_rows,
    "reference_integrity_report": reference_integrity_report,
    "localized_product_catalog": localized_product_catalog,
    "approx_distinct_customers_monthly": approx_distinct_customers_monthly,
    "approx_pack_price_quantiles": approx_pack_price_quantiles,
    "approx_gross_total_median_monthly": approx_gross_total_median_monthly,
    "approx_top_packs_by_lines": approx_top_packs_by_lines,
    "order_location_clusters": order_location_clusters,
    "item_demand_forecast": item_demand_forecast,
}


# Reference SQL (DuckDB) of the jobs above whose stored rows equal a report.
EXPORT_REPORT_SQL = orders.ORDER_HEADERS_SQL


# Streaming jobs, run once over the extracts in ``base_dir``

def _stream_once(spark, start, table_dir) -> None:
    query = start(f"{table_dir}/_checkpoint")
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def incremental_order_ingest(spark, base_dir, table_dir=None) -> DataFrame:
    table = table_dir or fresh_dir(spark, "order_ingest")
    _stream_once(spark, lambda ckpt: streaming.incremental_order_ingest(
        spark, base_dir, table, ckpt, "sales_order.parquet"), table)
    return spark.read.schema(SCHEMAS["sales_order"]).parquet(table)


def order_header_upsert_stream(spark, base_dir, table_dir=None) -> DataFrame:
    table = table_dir or fresh_dir(spark, "order_header_upserts")
    _stream_once(spark, lambda ckpt: streaming.order_header_upsert_stream(
        spark, base_dir, table, ckpt, "sales_order.parquet"), table)
    return stream_jobs.current_order_headers(spark, table)


def order_status_monthly_stream(spark, base_dir, table_dir=None) -> DataFrame:
    table = table_dir or fresh_dir(spark, "order_status_monthly")
    _stream_once(spark, lambda ckpt: streaming.order_status_monthly_stream(
        spark, base_dir, table, ckpt, "sales_order.parquet"), table)
    return read_changes(spark, table, ["OrderMonth"], stream_jobs.ORDER_STATUS_SCHEMA)


def stock_out_monthly_stream(spark, base_dir, table_dir=None) -> DataFrame:
    table = table_dir or fresh_dir(spark, "stock_out_monthly")
    static = _t(spark, base_dir, ("stock_transaction", "pack", "item", "language_text"))
    _stream_once(spark, lambda ckpt: streaming.stock_out_monthly_stream(
        spark, base_dir, static, table, ckpt, "stock_history_arc.parquet"), table)
    return read_changes(spark, table, ["Month", "ItemID"], stream_jobs.STOCK_OUT_SCHEMA)


def collections_monthly_stream(spark, base_dir, table_dir=None) -> DataFrame:
    table = table_dir or fresh_dir(spark, "collections_monthly")
    master = _t(spark, base_dir, ("customer_master",))["customer_master"]
    _stream_once(spark, lambda ckpt: streaming.collections_monthly_stream(
        spark, base_dir, master, table, ckpt, "customer_payment.parquet"), table)
    return read_changes(spark, table, ["Month", "CustomerID"], stream_jobs.COLLECTIONS_SCHEMA)


def order_lines_stream_dedup(spark, base_dir, out_dir=None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "order_lines_dedup")
    _stream_once(spark, lambda ckpt: streaming.order_lines_stream_dedup(
        spark, base_dir, out, ckpt, "sales_order_detail.parquet"), out)
    return spark.read.schema(SCHEMAS["sales_order_detail"]).parquet(out)


def daily_order_intake_stream(spark, base_dir, table_dir=None) -> DataFrame:
    table = table_dir or fresh_dir(spark, "daily_order_intake")
    _stream_once(spark, lambda ckpt: streaming.daily_order_intake_stream(
        spark, base_dir, table, ckpt, "sales_order.parquet"), table)
    return read_changes(spark, table, ["Day"], stream_jobs.DAILY_INTAKE_SCHEMA)


def late_order_alerts_stream(spark, base_dir, out_dir=None, days=30) -> DataFrame:
    out = out_dir or fresh_dir(spark, "late_order_alerts")
    _stream_once(spark, lambda ckpt: streaming.late_order_alerts_stream(
        spark, base_dir, out, ckpt, days, "sales_order.parquet"), out)
    return spark.read.schema("OrderID bigint, OrderDate timestamp_ntz, "
                             "CreatedDate timestamp_ntz, DelayDays bigint").parquet(out)


# Operational reports

def order_lead_time_monthly(spark, base_dir) -> DataFrame:
    return operations.order_lead_time_monthly(_t(spark, base_dir, ("sales_order",)))


def pack_sales_vs_stock_out_monthly(spark, base_dir) -> DataFrame:
    return operations.pack_sales_vs_stock_out_monthly(_t(spark, base_dir, (
        "sales_order", "sales_order_detail", "stock_history_arc", "stock_transaction")))


def top_order_takers_monthly(spark, base_dir, k=3) -> DataFrame:
    return operations.top_order_takers_monthly(
        _t(spark, base_dir, ("sales_order", "employee")), k)


# Statements, stock value and age, price checks, and records that belong together

def customer_statements(spark, base_dir, out_dir=None) -> DataFrame:
    """Write every customer's statement to ``<out>/statements`` and return all of them."""
    rows = customers.customer_statements(_t(spark, base_dir, (
        "sales_order", "customer_payment", "customer_master")))
    return write_table(rows, f"{out_dir or fresh_dir(spark, 'customer')}/statements")


def stock_age(spark, base_dir) -> DataFrame:
    return inventory.stock_age(_t(spark, base_dir, (
        "warehouse_stock", "stock_history_arc", "stock_transaction")))


def stock_out_value_monthly(spark, base_dir) -> DataFrame:
    return inventory.stock_out_value_monthly(_t(spark, base_dir, (
        "stock_history_arc", "stock_transaction", "sales_order", "sales_order_detail")))


def item_demand_levels(spark, base_dir) -> DataFrame:
    ship_package(spark)
    return inventory.item_demand_levels(_t(spark, base_dir, (
        "stock_history_arc", "stock_transaction", "pack", "item")))


def similar_customer_names(spark, base_dir, language_id=2, max_edits=2) -> DataFrame:
    return matching.similar_customer_names(
        _t(spark, base_dir, ("account_owner", "language_text")), language_id, max_edits)


def nearest_deliveries(spark, base_dir, k=3) -> DataFrame:
    return matching.nearest_deliveries(_t(spark, base_dir, ("sales_order",)), k)


def sales_subtotals(spark, base_dir) -> DataFrame:
    return orders.sales_subtotals(_t(spark, base_dir, (
        "sales_order", "sales_order_detail", "pack", "item")))


def mispriced_lines(spark, base_dir, factor=2) -> DataFrame:
    return quality.mispriced_lines(_t(spark, base_dir, ("sales_order_detail",)), factor)


def customer_silence_alerts_stream(spark, base_dir, table_dir=None) -> DataFrame:
    table = table_dir or fresh_dir(spark, "customer_silences")
    _stream_once(spark, lambda ckpt: streaming.customer_silence_alerts_stream(
        spark, base_dir, table, ckpt, "sales_order.parquet"), table)
    return streaming.silence_alerts(spark, table)


def payment_order_match_stream(spark, base_dir, table_dir=None, days=30) -> DataFrame:
    table = table_dir or fresh_dir(spark, "payment_matches")
    _stream_once(spark, lambda ckpt: streaming.payment_order_match_stream(
        spark, base_dir, table, ckpt, pattern="sales_order.parquet",
        payment_pattern="customer_payment.parquet"), table)
    return streaming.payment_matches(spark, table, days)


REPORTS.update({
    "customer_statements": customer_statements,
    "stock_age": stock_age,
    "stock_out_value_monthly": stock_out_value_monthly,
    "item_demand_levels": item_demand_levels,
    "similar_customer_names": similar_customer_names,
    "nearest_deliveries": nearest_deliveries,
    "sales_subtotals": sales_subtotals,
    "mispriced_lines": mispriced_lines,
    "customer_silence_alerts_stream": customer_silence_alerts_stream,
    "payment_order_match_stream": payment_order_match_stream,
    "order_lead_time_monthly": order_lead_time_monthly,
    "pack_sales_vs_stock_out_monthly": pack_sales_vs_stock_out_monthly,
    "top_order_takers_monthly": top_order_takers_monthly,
    "customer_retention_cohorts": customer_retention_cohorts,
    "receivables_aging": receivables_aging,
    "items_bought_together": items_bought_together,
    "order_status_history": order_status_history,
    "replenishment_plan": replenishment_plan,
    "order_header_latest": order_header_latest,
    "validate_order_lines": validate_order_lines,
    "clean_order_headers": clean_order_headers,
    "clean_order_lines": clean_order_lines,
    "write_workbooks": write_workbooks,
    "read_workbooks": write_workbooks,
    "clean_exported_workbooks": export_and_clean_workbooks,
    "export_report": export_report,
    "export_report_workbooks": export_report_workbooks,
    "load_raw_extracts": load_raw_extracts,
    "incremental_order_ingest": incremental_order_ingest,
    "order_header_upsert_stream": order_header_upsert_stream,
    "order_status_monthly_stream": order_status_monthly_stream,
    "stock_out_monthly_stream": stock_out_monthly_stream,
    "collections_monthly_stream": collections_monthly_stream,
    "order_lines_stream_dedup": order_lines_stream_dedup,
    "daily_order_intake_stream": daily_order_intake_stream,
    "late_order_alerts_stream": late_order_alerts_stream,
})
