"""Sales and customer analytics over a flat order-line extract.

The extract repeats order, customer and product attributes on every line. It is
split into four tables (customers, products, orders, order items) and the
reports join them back the way a star schema is queried. Dashboard rollups read
the lines directly, each line with its own attributes.

Money is summed exactly (see ``money_sum``); ``round`` sends halves away from
zero (SQL reports), ``bround`` sends them to even (dashboard figures).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_key, parse_date
from quarry.functions.numbers import money_sum
from quarry.operators.dedupe import first_per_key
from quarry.operators.ranking import equal_tiles, global_row_number, running_max_before
from quarry.session import stored

DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

CUSTOMER_COLS = ["customer_name", "segment"]
PRODUCT_COLS = ["product_name", "category", "sub_category"]
ORDER_COLS = ["order_date", "ship_date", "ship_mode", "customer_id", "city", "state", "region",
              "postal_code"]
ITEM_COLS = ["row_id", "order_id", "product_id", "sales", "quantity", "discount", "profit"]


def _project(extract: DataFrame, cols: list[str] | None, base: list[str]) -> DataFrame:
    """Keep ``base + cols`` (all columns when ``cols`` is None) before de-duplicating.

    Catalyst cannot prune columns through a ``distinct``, so each job projects
    what it reads first and the scan only touches those columns.
    """
    return extract if cols is None else extract.select(*dict.fromkeys([*base, *cols]))


def parsed_lines(extract: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per row_id (repeats are identical copies) with parsed dates.

    ``distinct`` over the projected row is a hash aggregate keyed by the row,
    which pre-aggregates before the shuffle; it equals de-duplication by row_id
    because rows sharing a row_id are identical.
    """
    return (_project(extract, cols, ["row_id", "order_date", "ship_date"]).distinct()
            .withColumn("order_date_text", F.col("order_date"))
            .withColumn("ship_date_text", F.col("ship_date"))
            .withColumn("order_date", parse_date("order_date", DATE_FORMATS))
            .withColumn("ship_date", parse_date("ship_date", DATE_FORMATS)))


def split_valid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): valid lines have both an order date and a ship date.

    Rejected lines keep their date text as delivered, with the reason.
    """
    ok = F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    valid = lines.where(ok).drop("order_date_text", "ship_date_text")
    reason = (F.when(F.col("order_date").isNull() & F.col("ship_date").isNull(), "order and ship date")
              .when(F.col("order_date").isNull(), "order date").otherwise("ship date"))
    rejected = (lines.where(~ok)
                .withColumn("reject_reason", reason)
                .withColumn("order_date", F.col("order_date_text"))
                .withColumn("ship_date", F.col("ship_date_text"))
                .drop("order_date_text", "ship_date_text"))
    return valid, rejected


def rejected_by_reason(rejected: DataFrame) -> DataFrame:
    """Rejected lines and their sales per reason."""
    return (rejected.groupBy("reject_reason")
            .agg(F.count(F.lit(1)).alias("lines"), money_sum("sales").alias("sales"))
            .orderBy(F.desc("lines"), "reject_reason"))


def valid_lines(extract: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return split_valid(parsed_lines(extract, cols))[0]


def customers(valid: DataFrame, cols: list[str] = CUSTOMER_COLS) -> DataFrame:
    """Customer dimension: the first valid line (smallest row_id) per customer_id."""
    return first_per_key(valid, "customer_id", "row_id", cols)


def products(valid: DataFrame, cols: list[str] = PRODUCT_COLS) -> DataFrame:
    """Product dimension: the first valid line per product_id."""
    return first_per_key(valid, "product_id", "row_id", cols)


def orders(valid: DataFrame, cols: list[str] = ORDER_COLS) -> DataFrame:
    """Order headers: the first valid line per order_id."""
    return first_per_key(valid, "order_id", "row_id", cols)


def order_items(valid: DataFrame, cols: list[str] = ITEM_COLS) -> DataFrame:
    """Order line facts, one row per valid line."""
    return valid.select(*cols)


def normalize_sales(extract: DataFrame) -> dict[str, DataFrame]:
    """Split the extract into the four tables plus the rejected lines."""
    valid, rejected = split_valid(parsed_lines(extract))
    return {
        "customers": customers(valid),
        "products": products(valid),
        "orders": orders(valid),
        "order_items": order_items(valid),
        "rejected": rejected,
    }


# ---------------------------------------------------------------- SQL reports

def yearly_growth(items: DataFrame, orders_: DataFrame) -> DataFrame:
    """Revenue, profit and distinct orders per order year, with growth on the rounded revenue."""
    yearly = (items.join(orders_.select("order_id", "order_date"), "order_id")
              .groupBy(F.date_format("order_date", "yyyy").alias("year"))
              .agg(F.round(money_sum("sales"), 0).alias("revenue"),
                   F.round(money_sum("profit"), 0).alias("profit"),
                   F.countDistinct("order_id").alias("orders")))
    prev = F.lag("revenue").over(Window.orderBy("year"))  # one row per year
    growth = F.round(F.try_divide(100 * (F.col("revenue") - prev), F.nullif(prev, F.lit(0.0))), 1)
    return yearly.withColumn("yoy_revenue_pct", growth).orderBy("year")


def subcategory_profit_ranking(items: DataFrame, products_: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (category, sub_category) by rounded profit, with margin and revenue rank over all groups."""
    groups = (items.join(products_.select("product_id", "category", "sub_category"), "product_id")
              .groupBy("category", "sub_category")
              .agg(money_sum("sales").alias("_rev"), money_sum("profit").alias("_prof")))
    ranked = groups.select(
        "category", "sub_category",
        F.round("_rev", 0).alias("revenue"), F.round("_prof", 0).alias("profit"),
        F.round(F.try_divide(100 * F.col("_prof"), F.nullif(F.col("_rev"), F.lit(0.0))), 1)
        .alias("margin_pct"),
        F.rank().over(Window.orderBy(F.desc("_rev"))).alias("revenue_rank"))  # one row per group
    return (ranked.orderBy(F.desc("profit"), F.asc_nulls_first("category"),
                           F.asc_nulls_first("sub_category"))
            .limit(k))


def loss_making_subcategories(items: DataFrame, products_: DataFrame) -> DataFrame:
    """Sub-categories whose profit sum is negative, worst first."""
    return (items.join(products_.select("product_id", "sub_category"), "product_id")
            .groupBy("sub_category")
            .agg(F.round(100 * F.avg("discount"), 1).alias("avg_discount_pct"),
                 money_sum("profit").alias("_prof"),
                 F.count(F.lit(1)).alias("line_items"))
            .where(F.col("_prof") < 0)
            .select("sub_category", "avg_discount_pct", F.round("_prof", 0).alias("total_profit"),
                    "line_items")
            .orderBy("total_profit", F.asc_nulls_first("sub_category")))


def cohort_activity(orders_: DataFrame) -> DataFrame:
    """Distinct (customer, cohort month, months since the cohort month) over all orders."""
    monthly = orders_.select("customer_id", (F.year("order_date") * 12 + F.month("order_date") - 1)
                             .alias("_m")).distinct()
    # A customer's distinct months are few, so this window partition stays small.
    first = F.min("_m").over(Window.partitionBy("customer_id"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("_c") / 12).cast("int"),
                             (F.col("_c") % 12 + 1).cast("int"))
    return (monthly.withColumn("_c", first)
            .select("customer_id", cohort.alias("cohort"),
                    (F.col("_m") - F.col("_c")).cast("int").alias("months_since")))


def cohort_retention(activity: DataFrame, months: int = 12) -> DataFrame:
    """Per cohort year: new customers and the share active again in months 1..``months``."""
    year = F.substring("cohort", 1, 4)
    return (activity.groupBy(year.alias("cohort_year"))
            .agg(F.countDistinct(F.when(F.col("months_since") == 0, F.col("customer_id")))
                 .alias("new_customers"),
                 F.countDistinct(F.when(F.col("months_since").between(1, months), F.col("customer_id")))
                 .alias("_kept"))
            .select("cohort_year", "new_customers",
                    F.round(F.try_divide(100.0 * F.col("_kept"),
                                         F.nullif(F.col("new_customers"), F.lit(0))), 1)
                    .alias("retained_12m_pct"))
            .orderBy("cohort_year"))


def rfm_metrics(orders_: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: days since the last order (to the latest order in all orders), orders, sales."""
    asof = orders_.agg(F.max("order_date").alias("_asof"))  # one row
    per = (orders_.select("order_id", "customer_id", "order_date")
           .join(items.select("order_id", "sales"), "order_id")
           .groupBy("customer_id")
           .agg(F.max("order_date").alias("_last"),
                F.countDistinct("order_id").alias("frequency"),
                F.round(money_sum("sales"), 0).alias("monetary")))
    return (per.crossJoin(asof).select("customer_id", F.datediff("_asof", "_last").alias("recency_days"),
                                       "frequency", "monetary"))


def rfm_scores(rfm: DataFrame, tiles: int = 5, wanted: str = "rfm") -> DataFrame:
    """Quintile scores, 5 best: recency descending, frequency and monetary ascending.

    Each score is an exact equal-count tile over a global order computed by
    ``global_row_number`` (no single-task window). Only the ``wanted`` scores are
    computed. The metrics are stored first, as counting and ranking each read them.
    """
    base = stored(rfm, "rfm")
    n = base.count()
    specs = {"r": [F.desc("recency_days"), F.asc("customer_id")],
             "f": [F.asc("frequency"), F.asc("customer_id")],
             "m": [F.asc("monetary"), F.asc("customer_id")]}
    for name in wanted:
        base = global_row_number(base, specs[name], name=f"_{name}")
        base = base.withColumn(name, equal_tiles(F.col(f"_{name}"), F.lit(n), tiles)).drop(f"_{name}")
    return base.select("customer_id", "recency_days", "frequency", "monetary", *wanted)


def rfm_segment(r, f):
    return (F.when((r >= 4) & (f >= 4), "Champions")
            .when((r >= 4) & (f <= 2), "New / Promising")
            .when((r <= 2) & (f >= 4), "At Risk (was loyal)")
            .when((r <= 2) & (f <= 2), "Lost")
            .otherwise("Regular"))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Customers, mean sales and mean recency per behavioural segment, largest first."""
    return (scores.withColumn("segment", rfm_segment(F.col("r"), F.col("f")))
            .groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.round(F.avg("monetary"), 0).alias("avg_lifetime_sales"),
                 F.round(F.avg("recency_days"), 0).alias("avg_days_since_order"))
            .orderBy(F.desc("customers"), "segment"))


def shipping_lag(orders_: DataFrame) -> DataFrame:
    """Mean order-to-ship days and order count per (ship_mode, region), null keys kept."""
    return (orders_.groupBy("ship_mode", "region")
            .agg(F.round(F.avg(F.datediff("ship_date", "order_date")), 1).alias("avg_ship_days"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy(F.asc_nulls_first("ship_mode"), F.asc_nulls_first("region")))


def top_customers(items: DataFrame, orders_: DataFrame, customers_: DataFrame,
                  per: str = "region", n: int = 5) -> DataFrame:
    """Top ``n`` customer names per ``per`` by sales; namesakes with different ids merge."""
    # Summed per customer before the names are joined: an account with a large share of the lines is one row there.
    sales = (items.select("order_id", "sales")
             .join(orders_.select("order_id", "customer_id", per), "order_id")
             .groupBy(per, "customer_id").agg(money_sum("sales").alias("_rev"))
             .join(customers_.select("customer_id", "customer_name"), "customer_id")
             .groupBy(per, "customer_name")
             .agg(money_sum("_rev").alias("_rev")))
    w = Window.partitionBy(per).orderBy(F.desc("_rev"), F.asc_nulls_first("customer_name"))
    return (sales.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
            .select(per, F.col("rn").cast("int").alias("rn"), "customer_name",
                    F.round("_rev", 0).alias("revenue"))
            .orderBy(F.asc_nulls_first(per), "rn"))


def discount_cap_effect(items: DataFrame, products_: DataFrame, cap: float = 0.15) -> DataFrame:
    """Sales and profit per sub-category, as given and had no discount exceeded ``cap``.

    A line with a higher discount is repriced at the cap for the same quantity; its profit grows by
    as much as its sales. Lines given away (discount 1) or without sales or profit keep their values.
    Lines are summed per product before the product table is joined.
    """
    repriced = ((F.col("discount") > cap) & (F.col("discount") < 1)
                & F.col("sales").isNotNull() & F.col("profit").isNotNull())
    gain = F.when(repriced, F.try_divide(F.col("sales") * (1 - cap), 1 - F.col("discount")) - F.col("sales"))
    sums = ["line_items", "repriced_lines", "sales", "profit", "_gain"]
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_items"), F.count(gain).alias("repriced_lines"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name)
          for c, name in (("sales", "sales"), ("profit", "profit"), (gain, "_gain"))])
    return (per_product.join(products_.select("product_id", "sub_category"), "product_id", "left")
            .groupBy("sub_category").agg(*[F.sum(c).alias(c) for c in sums])
            .select("sub_category", "line_items", "repriced_lines", "sales", "profit",
                    (F.col("sales") + F.col("_gain")).alias("capped_sales"),
                    (F.col("profit") + F.col("_gain")).alias("capped_profit"))
            .orderBy(F.asc_nulls_first("sub_category")))


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift: how far that exceeds chance.

    The orders are joined with themselves by order id, so a pair costs one row per order that holds
    it, and adaptive execution can split an order with very many products.
    """
    n = items.agg(F.countDistinct("order_id")).first()[0]
    baskets = items.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    for side in "ab":
        pairs = pairs.join(held.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(n)) / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def previous_list_prices(items: DataFrame, orders_: DataFrame) -> DataFrame:
    """Each line's unit price before discount, beside that of the product's last priced line on an earlier day.

    The last priced line of each product and day is found first. Looking back then runs over a
    product's days, not its lines, and lines find their day by a join.
    """
    usable = (F.col("sales") > 0) & (F.col("quantity") > 0) & (F.col("discount") < 1)
    price = F.when(usable, F.col("sales") / (F.col("quantity") * (1 - F.col("discount"))))
    lines = (items.join(orders_.select("order_id", "order_date"), "order_id")
             .select("row_id", "product_id", "order_date", price.alias("list_price")))
    priced = F.when(F.col("list_price").isNotNull(), F.struct("row_id", "order_date", "list_price"))
    before = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (lines.groupBy("product_id", "order_date").agg(F.max(priced).alias("_day"))
            .withColumn("_last", F.last("_day", ignorenulls=True).over(before)))
    return (lines.join(days, ["product_id", "order_date"], "left")
            .select("row_id", "product_id", "order_date", "list_price", F.col("_last.order_date").alias("previous_date"),
                    F.col("_last.list_price").alias("previous_price")))


def record_conflicts(valid: DataFrame) -> DataFrame:
    """Details of customers, products and orders that differ from the record kept for their id.

    Lines are first reduced to the distinct versions of each record, with their number of lines and
    smallest row_id. Only ids with several versions can conflict, so only theirs are compared with the
    kept one and taken apart by column. Null details of a line don't conflict.
    """
    found = []
    for name, key, cols in (("customers", "customer_id", CUSTOMER_COLS), ("products", "product_id", PRODUCT_COLS),
                            ("orders", "order_id", ORDER_COLS)):
        versions = (valid.groupBy(F.col(key).alias("id"), F.struct(*cols).alias("_other"))
                    .agg(F.count(F.lit(1)).alias("_lines"), F.min("row_id").alias("_first")))
        kept = (versions.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"), F.min_by("_other", "_first").alias("_kept"))
                .where(F.col("_versions") > 1).drop("_versions"))
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_kept.{c}").cast("string").alias("kept_value"),
                                   F.col(f"_other.{c}").cast("string").alias("other_value")) for c in cols])
        found.append(versions.join(kept, "id").select("id", "_lines", F.inline(cells))
                     .where(F.col("other_value").isNotNull() & ~F.col("other_value").eqNullSafe(F.col("kept_value")))
                     .groupBy(F.lit(name).alias("table_name"), "id", "column_name", "kept_value", "other_value")
                     .agg(F.sum("_lines").alias("line_items")))
    return reduce(DataFrame.unionByName, found)


def winback_list(scores: DataFrame, customers_: DataFrame, orders_: DataFrame, items: DataFrame, products_: DataFrame) -> DataFrame:
    """Once loyal customers who stopped ordering, with what they were worth and mostly bought."""
    lost = scores.where(rfm_segment(F.col("r"), F.col("f")) == "At Risk (was loyal)").select("customer_id")
    lines = (orders_.select("order_id", "customer_id", "order_date").join(lost, "customer_id", "left_semi")
             .join(items.select("order_id", "product_id", "sales", "profit"), "order_id"))
    worth = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.countDistinct("order_id").alias("orders"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("sales", "profit")])
    groups = (lines.join(products_.select("product_id", "sub_category"), "product_id").where(F.col("sub_category").isNotNull())
              .groupBy("customer_id", "sub_category").agg(F.coalesce(money_sum("sales"), F.lit(0.0)).alias("_sales")))
    top = groups.groupBy("customer_id").agg(F.min(F.struct(-F.col("_sales"), "sub_category"))["sub_category"].alias("top_sub_category"))
    return (worth.join(customers_.select("customer_id", "customer_name"), "customer_id").join(top, "customer_id", "left")
            .select("customer_id", "customer_name", "last_order_date", "orders", "sales", "profit", "top_sub_category"))


# Lateness buckets in days for orders that arrive after later-dated orders.
LATENESS_BUCKETS = ((1, 30, "1-30 days"), (31, 90, "31-90 days"), (91, 365, "91-365 days"),
                    (366, None, "over a year"))


def late_orders(valid: DataFrame) -> DataFrame:
    """Orders that arrive after a later-dated order, by how many days they trail it.

    An order arrives with its first line; its lateness is the latest order date
    among orders that arrived before it minus its own order date. Orders and
    sales per lateness bucket, on time included.
    """
    first = valid.groupBy("order_id").agg(F.min("row_id").alias("_first"),
                                          F.min_by("order_date", "row_id").alias("order_date"),
                                          F.sum(F.round(F.col("sales") * 10_000).cast("long")).alias("_cents"))
    arrived = running_max_before(first, "_first", "order_date", "_seen")
    days = F.greatest(F.coalesce(F.datediff("_seen", "order_date"), F.lit(0)), F.lit(0))
    bucket = F.when(days == 0, F.lit("on time"))
    for lo, hi, label in LATENESS_BUCKETS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        bucket = bucket.when(cond, F.lit(label))
    return (arrived.withColumn("lateness", bucket).withColumn("_days", days)
            .groupBy("lateness")
            .agg(F.count(F.lit(1)).alias("orders"), (F.sum("_cents") / 10_000.0).alias("sales"),
                 F.max("_days").alias("max_days_late"), F.min("_days").alias("_lo"))
            .orderBy("_lo").drop("_lo"))


# ------------------------------------------------------------ dashboard rollups

def dashboard_lines(extract: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per row_id whose order date parses; the ship date is not checked."""
    return (_project(extract, cols, ["row_id", "order_date"]).distinct()
            .withColumn("order_date", parse_date("order_date", DATE_FORMATS))
            .where(F.col("order_date").isNotNull())
            .withColumn("month", month_key("order_date")))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales, profit (halves to even) and distinct orders per ``yyyy-MM`` month present."""
    return (lines.groupBy("month")
            .agg(F.bround(money_sum("sales"), 0).alias("sales"),
                 F.bround(money_sum("profit"), 0).alias("profit"),
                 F.countDistinct("order_id").alias("orders"))
            .orderBy("month"))


def approx_monthly_orders(lines: DataFrame, lg_size: int = 16) -> DataFrame:
    """Sketch estimate of distinct orders per month; the error is about 0.8 / sqrt(2 ** ``lg_size``)."""
    return (lines.groupBy("month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_size)).alias("approx_orders"))
            .orderBy("month"))


def _rollup(lines: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    present = [F.col(k).isNotNull() for k in keys]
    grouped = lines.where(reduce(lambda a, b: a & b, present))
    aggs = [F.bround(money_sum(m), 0).alias(m) for m in measures]
    return grouped.groupBy(*keys).agg(*aggs)


def _margin() -> F.Column:
    return F.try_divide(F.col("profit"), F.nullif(F.col("sales"), F.lit(0.0)))


def sales_by_category(lines: DataFrame) -> DataFrame:
    return _rollup(lines, ["category"], ["sales", "profit"]).orderBy("category")


def sales_by_segment(lines: DataFrame) -> DataFrame:
    return _rollup(lines, ["segment"], ["sales"]).orderBy("segment")


def sales_by_region(lines: DataFrame) -> DataFrame:
    return (_rollup(lines, ["region"], ["sales", "profit"])
            .withColumn("margin", _margin()).orderBy("region"))


def kpi_scorecard(monthly: DataFrame) -> DataFrame:
    """Six headline KPIs from the rounded monthly figures."""
    totals = monthly.agg(F.sum("sales").alias("total_revenue"),
                         F.sum("profit").alias("total_profit"),
                         F.sum("orders").cast("long").alias("total_orders"),
                         F.max("sales").alias("best_month_revenue"))
    return totals.select(
        "total_revenue", "total_profit",
        F.try_divide(F.col("total_profit"), F.nullif("total_revenue", F.lit(0.0))).alias("profit_margin"),
        "total_orders",
        F.try_divide(F.col("total_revenue"), F.nullif("total_orders", F.lit(0))).alias("avg_order_value"),
        "best_month_revenue")


def product_performance(lines: DataFrame) -> DataFrame:
    """Sales, profit, quantity and margin per (category, sub_category), by sales descending."""
    keyed = lines.where(F.col("category").isNotNull() & F.col("sub_category").isNotNull())
    return (keyed.groupBy("category", "sub_category")
            .agg(F.bround(money_sum("sales"), 0).alias("sales"),
                 F.bround(money_sum("profit"), 0).alias("profit"),
                 F.sum("quantity").cast("long").alias("quantity"))
            .withColumn("margin", _margin())
            .orderBy(F.desc("sales"), "category", "sub_category"))
