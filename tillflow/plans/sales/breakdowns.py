"""Aggregate live sales by payment method, product, region and local trading day.

The store and product dimension tables are joined without a hint: Spark uses a broadcast join when
their files are below its broadcast threshold and a shuffle join otherwise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.events import is_live, is_void, payment_group
from tillflow.functions.money import amount_or_zero, round_to_cents
from tillflow.functions.time import local_day, utc_day, valid_time_zone
from tillflow.operators.metrics import combined_totals, sales_totals
from tillflow.operators.resolve import get_latest_events, get_live_sales, top_per_key
from tillflow.operators.validation import accepted
from tillflow.sources.tables import read_feed, read_table


def aggregate_by_local_day(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate by store and local date, using UTC if the time zone is missing or invalid."""
    zones = stores.select("store_id", valid_time_zone(F.col("time_zone")).alias("zone"))
    live_amount = F.when(is_live(), amount_or_zero()).otherwise(0.0)
    cash_amount = F.when(F.col("payment_type") == "cash", live_amount).otherwise(0.0)
    sale_time = F.when(is_live(), F.col("event_ts"))
    return (
        get_latest_events(accepted(feed))
        .join(zones, "store_id", "left")
        .withColumn(
            "local_day", local_day("event_ts", F.coalesce("zone", F.lit("UTC")))
        )
        .groupBy("store_id", "local_day")
        .agg(
            F.count_if(is_live()).alias("sale_count"),
            F.count_if(is_void()).alias("void_count"),
            round_to_cents(F.sum(live_amount)).alias("revenue"),
            round_to_cents(F.sum(cash_amount)).alias("cash_revenue"),
            F.min(sale_time).alias("first_sale_at"),
            F.max(sale_time).alias("last_sale_at"),
        )
    )


def local_day_store_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, voids, revenue and cash revenue per store and local trading day."""
    return aggregate_by_local_day(
        read_feed(spark, data_dir), read_table(spark, data_dir, "stores")
    )


def payment_mix(sales: DataFrame) -> DataFrame:
    """Compute the sale count, revenue and share of store sales per store and payment method."""
    store_sale_count = F.sum("transaction_count").over(Window.partitionBy("store_id"))
    return (
        sales.groupBy("store_id", "payment_type")
        .agg(F.count("*").alias("sales"), F.sum(amount_or_zero()).alias("amounts"))
        .groupBy("store_id", payment_group().alias("payment_group"))
        .agg(
            F.sum("sales").alias("transaction_count"),
            round_to_cents(F.sum("amounts")).alias("revenue"),
        )
        .withColumn("sale_share", F.col("transaction_count") / store_sale_count)
    )


def payment_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's live sales by payment method."""
    return payment_mix(get_live_sales(read_feed(spark, data_dir)))


def top_products_by_revenue(sales: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by revenue per store and UTC day."""
    daily = (
        sales.filter(F.isnotnull("product_id"))
        .groupBy("store_id", utc_day("event_ts").alias("sale_day"), "product_id")
        .agg(
            round_to_cents(F.sum(amount_or_zero())).alias("revenue"),
            F.sum(F.zeroifnull("quantity")).alias("units"),
        )
    )
    ranked = top_per_key(
        daily, ["store_id", "sale_day"], [F.desc("revenue"), "product_id"], n
    )
    return ranked.select(
        "store_id", "sale_day", "rank_no", "product_id", "revenue", "units"
    )


def top_products_per_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per store and UTC day."""
    return top_products_by_revenue(get_live_sales(read_feed(spark, data_dir)))


def total_by_region_and_category(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by region, category, both and overall, grouping unmatched IDs under null."""
    grains = F.array(*map(F.lit, ("region_category", "region", "category", "total")))
    base_totals = (
        sales.join(stores.select("store_id", "sales_region"), "store_id", "left")
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("sales_region", "category")
        .agg(*sales_totals())
    )
    cube = base_totals.cube("sales_region", "category").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"), *combined_totals()
    )
    return cube.select("grain", *base_totals.columns)


def region_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live sales by store region and product category, with subtotals and a grand total."""
    return total_by_region_and_category(
        get_live_sales(read_feed(spark, data_dir)),
        read_table(spark, data_dir, "stores"),
        read_table(spark, data_dir, "products"),
    )
