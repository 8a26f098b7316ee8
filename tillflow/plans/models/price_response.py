"""Estimate the price elasticity of units per sale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import is_finite
from tillflow.operators.resolve import get_live_sales
from tillflow.sources.tables import read_feed, read_table

# Minimum range of log prices within a category for the regression slope to be meaningful.
MIN_PRICE_SPREAD = 0.01


def fit_price_response(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log(units) on log(price / list price) per category.

    Prices below half or above twice the list price are excluded as data entry errors.
    """
    list_price = F.col("list_price")
    priced_products = products.filter(is_finite(list_price) & (list_price > 0))
    is_plausible_price = F.col("unit_price").between(list_price / 2, list_price * 2)

    def if_prices_vary(estimate: Column) -> Column:
        return F.when(F.max("x") - F.min("x") >= MIN_PRICE_SPREAD, F.round(estimate, 9))

    return (
        sales.join(priced_products, "product_id")
        .filter(is_plausible_price & (F.col("quantity") >= 1))
        .withColumns(
            {"x": F.log(F.col("unit_price") / list_price), "y": F.log("quantity")}
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("sale_count"),
            if_prices_vary(F.regr_slope("y", "x")).alias("elasticity"),
            if_prices_vary(F.regr_intercept("y", "x")).alias("intercept"),
        )
    )


def category_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of units per sale for each product category."""
    sales = get_live_sales(read_feed(spark, data_dir))
    return fit_price_response(sales, read_table(spark, data_dir, "products"))
