"""Retail jobs: normalise the flat sales extract, run the sales reports, refresh the dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sales as S
from quarry.session import stored, table_path
from quarry.sources.extracts import normalize_columns
from quarry.sources.sinks import export_reports, publish
from quarry.sources.tables import read_table
from quarry.sources.versions import compare_versions, read_current_set

# The published sales tables and their keys.
SALES_TABLES = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "row_id"}


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_columns(read_table(spark, folder, "retail_extract"))


def _valid(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    """Valid lines with only the columns one report reads; the report derives all its
    tables from this one frame, so they share a single scan and de-duplication."""
    return S.valid_lines(_extract(spark, folder), cols)


def _customers(spark, folder, cols=S.CUSTOMER_COLS) -> DataFrame:
    return S.customers(S.valid_lines(_extract(spark, folder), ["customer_id", *cols]), cols)


def _products(spark, folder, cols=S.PRODUCT_COLS) -> DataFrame:
    return S.products(S.valid_lines(_extract(spark, folder), ["product_id", *cols]), cols)


def _orders(spark, folder, cols=S.ORDER_COLS) -> DataFrame:
    # order_date and ship_date are always read: they decide which lines are valid.
    return S.orders(S.valid_lines(_extract(spark, folder), ["order_id", *cols]), cols)


def _items(spark, folder, cols=S.ITEM_COLS) -> DataFrame:
    return S.order_items(S.valid_lines(_extract(spark, folder), cols), cols)


def publish_tables(extract: DataFrame) -> dict[str, tuple[int, str]]:
    """Publish the four sales tables and the rejected lines as one new version; (rows, folder) per table.

    The de-duplicated, date-parsed lines are persisted once and shared by the
    five writes. They are partitioned by order, so that the order table needs no further exchange.
    """
    lines = S.parsed_lines(extract.repartition("order_id")).persist()
    try:
        valid, rejected = S.split_valid(lines)
        tables = {"customers": S.customers(valid), "products": S.products(valid), "orders": S.orders(valid),
                  "order_items": S.order_items(valid), "rejected": rejected}
        return publish(tables, table_path(extract.sparkSession, "retail"))
    finally:
        lines.unpersist()


def republish_tables(extract: DataFrame) -> DataFrame:
    """Replace the published sales tables by those of a corrected extract; report what changed for readers.

    One row per table: its rows before and now, keys that are gone, and keys whose other columns changed.
    """
    spark = extract.sparkSession
    root = table_path(spark, "retail")
    before = read_current_set(spark, root, SALES_TABLES) or {}
    publish_tables(extract)
    now = read_current_set(spark, root, SALES_TABLES)
    changes = [compare_versions(before.get(name), now[name], key)
               .select(F.lit(name).alias("table_name"), "*") for name, key in SALES_TABLES.items()]
    return reduce(DataFrame.unionByName, changes)


def retail_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the customers, products, orders and order_items tables; quarantine rejected lines.

    Returns one (table_name, row_count) row per table written, ``rejected``
    counting distinct rejected row_ids.
    """
    counts = [(name, rows) for name, (rows, _) in publish_tables(_extract(spark, folder)).items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def retail_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines that cannot enter the sales tables, counted (with their sales) by reason."""
    lines = S.parsed_lines(_extract(spark, folder), ["sales"])
    return S.rejected_by_reason(S.split_valid(lines)[1])


def retail_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders arriving after later-dated orders, by lateness bucket, to size restatements of past months."""
    return S.late_orders(_valid(spark, folder, ["order_id", "sales"]))


def retail_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: name and segment from each customer's first valid line."""
    return _customers(spark, folder)


def retail_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: name, category and sub-category from each product's first valid line."""
    return _products(spark, folder)


def retail_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order headers: dates, ship mode, customer and place from each order's first valid line."""
    return _orders(spark, folder)


def retail_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order line facts with their measures, one row per valid line."""
    return _items(spark, folder)


def yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and distinct orders per order year, with growth over the previous year's rounded revenue."""
    v = _valid(spark, folder, ["order_id", "sales", "profit"])
    return S.yearly_growth(S.order_items(v, ["order_id", "sales", "profit"]), S.orders(v, ["order_date"]))


def subcategory_profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most profitable sub-categories, with margin and revenue rank among all of them."""
    v = _valid(spark, folder, ["product_id", "sales", "profit", "category", "sub_category"])
    return S.subcategory_profit_ranking(S.order_items(v, ["product_id", "sales", "profit"]),
                                        S.products(v, ["category", "sub_category"]))


def loss_making_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-categories that lose money, with mean discount and line count, worst first."""
    v = _valid(spark, folder, ["product_id", "discount", "profit", "sub_category"])
    return S.loss_making_subcategories(S.order_items(v, ["product_id", "discount", "profit"]),
                                       S.products(v, ["sub_category"]))


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (customer, months since first order month) pairs over all orders."""
    return S.cohort_activity(_orders(spark, folder, ["customer_id", "order_date"]))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-order year: new customers and the share that ordered again within 12 months."""
    return S.cohort_retention(S.cohort_activity(_orders(spark, folder, ["customer_id", "order_date"])))


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: days since the last order, distinct orders and lifetime sales."""
    v = _valid(spark, folder, ["order_id", "customer_id", "sales"])
    return S.rfm_metrics(S.orders(v, ["customer_id", "order_date"]), S.order_items(v, ["order_id", "sales"]))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 best) from exact equal-count tiles."""
    return S.rfm_scores(rfm_metrics(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, mean sales and mean recency per behavioural segment from the RFM scores."""
    return S.rfm_segments(S.rfm_scores(rfm_metrics(spark, folder), wanted="rf"))


def shipping_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days from order to shipment and order count per ship mode and region."""
    return S.shipping_lag(_orders(spark, folder, ["order_date", "ship_date", "ship_mode", "region"]))


def top_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The five customer names with the most sales in each region."""
    v = _valid(spark, folder, ["order_id", "customer_id", "region", "customer_name", "sales"])
    return S.top_customers(S.order_items(v, ["order_id", "sales"]), S.orders(v, ["customer_id", "region"]),
                           S.customers(v, ["customer_name"]))


def discount_cap_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What each sub-category would have sold and earned had no discount exceeded 15 percent."""
    v = _valid(spark, folder, ["product_id", "sales", "discount", "profit", "sub_category"])
    return S.discount_cap_effect(S.order_items(v, ["product_id", "sales", "discount", "profit"]),
                                 S.products(v, ["sub_category"]))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every pair of products found in one order, how often that happens and how far it exceeds chance."""
    return S.bought_together(_items(spark, folder, ["order_id", "product_id"]))


def previous_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line's list price beside the product's price at its last earlier sale."""
    cols = ["order_id", "product_id", "sales", "quantity", "discount"]
    v = _valid(spark, folder, cols)
    return S.previous_list_prices(S.order_items(v, ["row_id", *cols]), S.orders(v, ["order_date"]))


def retail_record_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer, product and order details that were lost because only the first record per id was kept."""
    cols = ["customer_id", "product_id", "order_id", *S.CUSTOMER_COLS, *S.PRODUCT_COLS, *S.ORDER_COLS]
    return S.record_conflicts(stored(_valid(spark, folder, cols), "sales_lines"))


def winback_list(spark: SparkSession, folder: str) -> DataFrame:
    """Once loyal customers who stopped ordering, with their worth and the sub-category they bought most."""
    cols = ["order_id", "customer_id", "customer_name", "product_id", "sub_category", "sales", "profit"]
    v = stored(_valid(spark, folder, cols), "sales_lines")  # the ranks and the list read it several times
    orders_, items = S.orders(v, ["customer_id", "order_date"]), S.order_items(v, ["order_id", "product_id", "sales", "profit"])
    scores = S.rfm_scores(S.rfm_metrics(orders_, items), wanted="rf")
    return S.winback_list(scores, S.customers(v, ["customer_name"]), orders_, items, S.products(v, ["sub_category"]))


def sales_reports(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven sales reports over the normalised tables, in their fixed column order."""
    items, orders_, products_, customers_ = (t["order_items"], t["orders"], t["products"],
                                             t["customers"])
    scores = S.rfm_scores(S.rfm_metrics(orders_, items))
    return {
        "yearly_growth": S.yearly_growth(items, orders_),
        "subcategory_profit_ranking": S.subcategory_profit_ranking(items, products_),
        "loss_making_subcategories": S.loss_making_subcategories(items, products_),
        "cohort_retention": S.cohort_retention(S.cohort_activity(orders_)),
        "rfm_segments": S.rfm_segments(scores),
        "shipping_lag": S.shipping_lag(orders_),
        "top_customers_by_region": S.top_customers(items, orders_, customers_),
    }


def _export_index(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> DataFrame:
    written = export_reports(reports, root)
    rows = [(name, path, n) for name, (path, n) in written.items()]
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


def retail_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise, persist the four tables, then run and export the seven sales reports.

    The reports read the persisted tables back, so they run on the same
    snapshot that was published.
    """
    published = publish_tables(_extract(spark, folder))
    tables = {name: spark.read.parquet(published[name][1])
              for name in ("customers", "products", "orders", "order_items")}
    return _export_index(spark, sales_reports(tables), table_path(spark, "retail_reports"))


# ----------------------------------------------------------------- dashboard

# Columns the dashboard rollups read from each line.
DASHBOARD_COLS = ["order_id", "segment", "region", "category", "sub_category", "sales", "quantity", "profit"]


def _dashboard_lines(spark: SparkSession, folder: str) -> DataFrame:
    return S.dashboard_lines(_extract(spark, folder), DASHBOARD_COLS)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: sales, profit and distinct orders per calendar month."""
    return S.monthly_sales(_dashboard_lines(spark, folder))


def approx_monthly_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: approximate distinct orders per month from a HyperLogLog sketch."""
    return S.approx_monthly_orders(_dashboard_lines(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: sales and profit per product category."""
    return S.sales_by_category(_dashboard_lines(spark, folder))


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: sales per customer segment."""
    return S.sales_by_segment(_dashboard_lines(spark, folder))


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: sales, profit and margin per region."""
    return S.sales_by_region(_dashboard_lines(spark, folder))


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: six headline KPIs from the rounded monthly figures."""
    return S.kpi_scorecard(S.monthly_sales(_dashboard_lines(spark, folder)))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: sales, profit, quantity and margin per category and sub-category."""
    return S.product_performance(_dashboard_lines(spark, folder))


def dashboard_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The six dashboard source tables over one set of dashboard lines; the KPIs reuse the monthly rollup."""
    monthly = S.monthly_sales(lines)
    return {
        "monthly_sales": monthly,
        "sales_by_category": S.sales_by_category(lines),
        "sales_by_segment": S.sales_by_segment(lines),
        "sales_by_region": S.sales_by_region(lines),
        "kpi_scorecard": S.kpi_scorecard(monthly),
        "product_performance": S.product_performance(lines),
    }


def sales_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every dashboard source table and publish each as headered CSV.

    The de-duplicated lines are persisted once and shared by all six rollups.
    """
    lines = _dashboard_lines(spark, folder).persist()
    try:
        return _export_index(spark, dashboard_tables(lines), table_path(spark, "sales_dashboard"))
    finally:
        lines.unpersist()
