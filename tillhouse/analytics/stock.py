"""Inventory analytics. The cubes sum counts over dates; here each count is a snapshot, valid until the next one."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_number, month_number_parts
from tillhouse.functions.money import compute_line_amount, total_or_zero
from tillhouse.model.dimensional import DIM_PRODUCT, DIM_STORE
from tillhouse.operators.frames import sum_by
from tillhouse.operators.joins import broadcast_if_small, prepare_for_skew_join
from tillhouse.runtime import materialize
from tillhouse.star.tables import build_start_month_filter
from tillhouse.star.view import StarSchema

STORE_PRODUCT_KEYS = ("store_key", "product_key")
STORES_PER_BLOCK = 1_000
GRID_CELLS_PER_TASK = 20_000_000
COVER_WINDOW_DAYS = 90


def get_latest_stock_counts(star: StarSchema, *period_cols: Column) -> DataFrame:
    """Return the latest `on_hand` and its date for each store and product, optionally per period."""
    return star.stock.groupBy(*STORE_PRODUCT_KEYS, *period_cols).agg(
        F.max_by("on_hand", "counted_on").alias("on_hand"),
        F.max("counted_on").alias("counted_on"),
    )


def assortment_grid(
    star: StarSchema, stores_per_block: int = STORES_PER_BLOCK
) -> DataFrame:
    """Return every store-product pair with its status: 'in_stock', 'sold_out' or 'not_carried'.

    The output is far larger than the inputs, so it is never joined or shuffled. Stores are hashed into
    blocks, each product is joined to a block and a map of its counts there, and the block is exploded
    only in the last step. Partitions are sized by output rows rather than by the much smaller input.
    """
    stores = star.table(DIM_STORE)
    products = star.table(DIM_PRODUCT)
    store_count = stores.count()
    task_count = math.ceil(store_count * products.count() / GRID_CELLS_PER_TASK)
    block_count = max(1, math.ceil(store_count / stores_per_block))
    block_id = F.pmod(F.hash("store_code"), F.lit(block_count)).alias("block")
    store_blocks = stores.groupBy(block_id).agg(
        F.collect_list("store_code").alias("stores")
    )
    map_entry = F.struct("store_code", F.struct("on_hand", "counted_on"))
    block_stock = star.describe(get_latest_stock_counts(star), "store_code").groupBy(
        "product_key", block_id
    )
    block_stock = block_stock.agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("counts")
    )

    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))).alias(
        "block"
    )
    grid = (
        products.select("product_key", "product_code", all_block_ids)
        .join(block_stock, ["product_key", "block"], "left")
        .repartition(
            max(task_count, stores.sparkSession.sparkContext.defaultParallelism),
            "product_code",
            "block",
        )
        .join(broadcast_if_small(store_blocks, store_count), "block")
        .select(F.explode("stores").alias("store_code"), "product_code", "counts")
    )
    snapshot = F.try_element_at("counts", F.col("store_code"))
    status = (
        F.when(snapshot.isNull(), "not_carried")
        .when(snapshot["on_hand"] > 0, "in_stock")
        .otherwise("sold_out")
    )
    return grid.select(
        "store_code",
        "product_code",
        F.coalesce(snapshot["on_hand"], F.lit(0)).alias("on_hand"),
        snapshot["counted_on"].alias("counted_on"),
        status.alias("status"),
    )


def stock_value(star: StarSchema) -> DataFrame:
    """Return each store's inventory totals and their value at list price, based on the latest counts."""
    store_totals = (
        star.describe(get_latest_stock_counts(star), "list_price")
        .groupBy("store_key")
        .agg(
            F.count("*").alias("products_carried"),
            F.count_if(F.col("on_hand") == 0).alias("products_sold_out"),
            F.sum("on_hand").alias("units"),
            F.sum(compute_line_amount("on_hand", "list_price")).alias("stock_value"),
        )
    )
    count_cols = ["products_carried", "products_sold_out", "units"]
    stores = (
        star.describe(star.table(DIM_STORE), "city")
        .join(store_totals, "store_key", "left")
        .fillna(0, count_cols)
    )
    return stores.select(
        "store_code",
        "city",
        *count_cols,
        total_or_zero("stock_value").alias("stock_value"),
    )


def month_end_levels(star: StarSchema) -> DataFrame:
    """Return each city's month-end stock for every month between the earliest and latest count overall.

    Forward-filling every store and product through every month would multiply the fact rows. Instead,
    counts are converted to deltas, aggregated by city and month, and accumulated with a running sum.
    """
    state_exprs = {
        "closing_units": F.col("on_hand").cast("bigint"),
        "pairs_counted": F.col("on_hand").isNotNull().cast("bigint"),
        "pairs_sold_out": (F.col("on_hand") == 0).cast("bigint"),
    }
    month_no = month_number(F.col("year"), F.col("month")).alias("month_no")
    deltas = _compute_state_deltas(
        get_latest_stock_counts(star, month_no), "month_no", state_exprs
    )
    city_deltas = materialize(
        sum_by(
            star.describe(deltas, "city_code"),
            ["city_code", "month_no"],
            list(state_exprs),
        )
    )

    first_month, last_month = city_deltas.agg(
        F.min("month_no"), F.max("month_no")
    ).first()
    all_months = F.explode(
        F.sequence(F.lit(first_month or 0), F.lit(last_month or 0))
    ).alias("month_no")
    month_spine = (
        city_deltas.select("city_code").distinct().select("city_code", all_months)
    )
    running_window = Window.partitionBy("city_code").orderBy("month_no")
    running_totals = [
        F.coalesce(F.sum(name).over(running_window), F.lit(0)).alias(name)
        for name in state_exprs
    ]
    city_months = month_spine.join(city_deltas, ["city_code", "month_no"], "left")
    return city_months.withColumns(month_number_parts(F.col("month_no"))).select(
        "city_code", "year", "month", *running_totals
    )


def stock_cover(
    star: StarSchema, as_of: datetime.date, window_days: int = COVER_WINDOW_DAYS
) -> DataFrame:
    """Return days of cover per city and product: latest stock over mean daily sales in the window ending on `as_of`."""
    window_start = datetime.date.fromordinal(
        max(1, as_of.toordinal() - window_days + 1)
    )
    is_recent = build_start_month_filter(window_start) & F.col("order_date").between(
        window_start, as_of
    )
    recent_sales = star.sales.filter(is_recent).selectExpr(
        *STORE_PRODUCT_KEYS, "0 AS current_units", "quantity AS recent_quantity"
    )
    current_stock = get_latest_stock_counts(star).selectExpr(
        *STORE_PRODUCT_KEYS, "on_hand AS current_units", "0 AS recent_quantity"
    )
    measures = ["current_units", "recent_quantity"]
    totals = sum_by(
        star.describe(current_stock.unionByName(recent_sales), "city_key"),
        ["city_key", "product_key"],
        measures,
    )
    cover_days = F.try_divide(F.col("current_units") * window_days, "recent_quantity")
    return star.select(totals, "city_code", "product_code", *measures).withColumn(
        "cover_days", cover_days
    )


def local_availability(star: StarSchema) -> DataFrame:
    """Count, per city and month, the order lines that the city's own stores could have filled on the order date.

    The as-of join is implemented as a union of stock deltas and demand, with a running sum per city and
    product. Both sides are pre-aggregated by day, so window partitions stay small even for best sellers.
    """
    daily_keys = ["city_key", "product_key", "date_key"]
    deltas = _compute_state_deltas(
        star.stock, "date_key", {"change": F.col("on_hand").cast("bigint")}
    )
    supply = sum_by(star.describe(deltas, "city_key"), daily_keys, ["change"])
    demand = (
        star.describe(star.sales, "city_key")
        .groupBy(*daily_keys, "quantity")
        .agg(F.count("*").alias("lines"))
    )

    # The default range frame includes all rows of the same day. The sum is null before the first stock count.
    local_stock = F.sum("change").over(
        Window.partitionBy("city_key", "product_key").orderBy("date_key")
    )
    events = supply.unionByName(demand, allowMissingColumns=True).withColumn(
        "local_stock", local_stock
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    year = (F.col("date_key") / 10_000).cast("int")
    month = (F.col("date_key") / 100).cast("int") % 100
    agg_exprs = {
        "line_count": F.sum("lines"),
        "covered_lines": count_lines_where(F.col("local_stock") >= F.col("quantity")),
        "short_lines": count_lines_where(F.col("local_stock") < F.col("quantity")),
        "uncounted_lines": count_lines_where(F.col("local_stock").isNull()),
    }
    by_city_month = events.filter(F.col("lines").isNotNull()).groupBy(
        "city_key", year.alias("year"), month.alias("month")
    )
    totals = by_city_month.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    return star.select(totals, "city_code", "year", "month", *agg_exprs)


def stockouts(star: StarSchema) -> DataFrame:
    """Return each stockout interval, from a zero count to the next positive count. The end is null if it is ongoing."""
    history_window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy("counted_on")
    is_sold_out = F.col("on_hand") == 0
    stock_counts = star.stock.withColumn(
        "was_out", F.lag(is_sold_out, default=False).over(history_window)
    )
    transitions = stock_counts.filter(is_sold_out != F.col("was_out")).withColumn(
        "restocked_on", F.lead("counted_on").over(history_window)
    )
    return star.describe(
        transitions.filter(is_sold_out), "store_code", "product_code"
    ).select(
        "store_code",
        "product_code",
        F.col("counted_on").alias("sold_out_on"),
        "restocked_on",
        F.datediff("restocked_on", "counted_on").alias("days_sold_out"),
    )


def whole_order_stores(star: StarSchema) -> DataFrame:
    """Return, for each order, the stores whose latest stock counts cover all of its lines.

    Candidates are pruned to the stores that cover the order's most selective line, then checked against the rest.
    """
    store_stock_list = F.collect_list(F.struct("store_key", "on_hand")).alias("shelves")
    stock_by_product = (
        get_latest_stock_counts(star).groupBy("product_key").agg(store_stock_list)
    )
    eligible_stores = F.filter(
        "shelves", lambda stock: stock["on_hand"] >= F.col("quantity")
    )["store_key"]
    order_lines = star.sales.join(
        prepare_for_skew_join(stock_by_product), "product_key", "left"
    )
    order_lines = materialize(
        order_lines.select(
            "order_code", F.coalesce(eligible_stores, F.array()).alias("stores")
        )
    )

    candidate_stores = F.min_by("stores", F.size("stores")).alias("candidates")
    orders = (
        order_lines.groupBy("order_code")
        .agg(F.count("*").alias("line_count"), candidate_stores)
        .filter("size(candidates) > 0")
    )
    store_key = F.explode(F.array_intersect("candidates", "stores")).alias("store_key")
    covered_lines = order_lines.join(
        prepare_for_skew_join(orders), "order_code"
    ).select("order_code", "line_count", store_key)
    covered_orders = (
        covered_lines.groupBy(*covered_lines.columns)
        .count()
        .filter("count = line_count")
    )
    return star.select(
        covered_orders, "order_code", "store_code", "city", "phone", "line_count"
    )


def _compute_state_deltas(
    stock_counts: DataFrame, time_col: str, state_exprs: dict[str, Column]
) -> DataFrame:
    """Return each state's change since the previous count of the same store and product. States start at 0."""
    history_window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy(time_col)
    return stock_counts.select(
        *STORE_PRODUCT_KEYS,
        time_col,
        *[
            (expr - F.lag(expr, default=0).over(history_window)).alias(name)
            for name, expr in state_exprs.items()
        ],
    )
