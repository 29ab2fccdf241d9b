"""Repeat-order predictions and demand forecasts, reported alongside actuals."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import alias_columns, all_not_null
from gleanmill.models.classification import fit_classifier
from gleanmill.models.forecasting import forecast_daily
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.operators.summaries import summarize
from gleanmill.operators.union import union_by_name
from gleanmill.plans.orders.documents import read_distinct_lines, read_distinct_orders
from gleanmill.scratch import materialize
from gleanmill.sources import read_table

RECENT_DAYS = 30


def _aggregate_order_features(cutoff: Column) -> Column:
    """Aggregate an account's orders before ``cutoff``, with a reorder label for the month after."""
    day = F.to_date("placed_at")
    age_days = F.when(day < cutoff, F.datediff(cutoff, day))
    return F.struct(
        F.count(age_days).alias("n_orders"),
        F.count_if(age_days <= RECENT_DAYS).alias("n_recent"),
        F.min(age_days).alias("days_idle"),
        F.max(age_days).alias("days_known"),
        F.max(F.when(day < cutoff, F.col("placed_at"))).alias("last_order_at"),
        F.bool_or((day >= cutoff) & (day < F.add_months(cutoff, 1))).alias(
            "ordered_again"
        ),
    )


def predict_repeat_orders(
    spark: SparkSession, data_dir: str, as_of: str = "2024-06-01"
) -> DataFrame:
    """Predict each customer's probability of ordering in the month starting at ``as_of``.

    The model is trained on the previous month, with features as of that month's first day. It uses
    rates and recency rather than totals, which would drift upward as history accumulates.
    """
    cutoff = F.lit(date.fromisoformat(as_of))
    orders = read_distinct_orders(spark, data_dir, "account_id", "placed_at")
    snapshots = {
        "past": _aggregate_order_features(F.add_months(cutoff, -1)),
        "present": _aggregate_order_features(cutoff),
    }
    accounts = materialize(
        summarize(orders.filter(all_not_null("account_id")), ["account_id"], snapshots)
    )
    features = {
        "rate": F.log(F.col("n_orders") / (F.col("days_known") + RECENT_DAYS)),
        "recent": F.log1p("n_recent"),
        "idle": F.log("days_idle"),
        "has_returned": (F.col("n_orders") > 1).cast("double"),
    }

    def build_examples(snapshot: str) -> DataFrame:
        customers = accounts.select("account_id", f"{snapshot}.*").filter(
            F.col("n_orders") > 0
        )
        return customers.select("*", *alias_columns(features))

    score = fit_classifier(build_examples("past"), list(features), "ordered_again")
    return build_examples("present").select(
        "account_id", "n_orders", "last_order_at", score.alias("score"), "ordered_again"
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, start: str = "2024-06-17", days: int = 14
) -> DataFrame:
    """Forecast the units ordered per category and day from ``start``, using only earlier orders."""
    first_day = date.fromisoformat(start)
    last_day = first_day + timedelta(days=days - 1)
    products = read_table(spark, data_dir, "products").filter(all_not_null("category"))
    lines = read_distinct_lines(
        spark, data_dir, F.to_date("placed_at").alias("day"), "sku", "quantity"
    )
    product_units = summarize(
        lines.filter(F.col("quantity") > 0),
        ["sku", "day"],
        {"units": F.sum("quantity")},
    )
    sales = enrich(product_units, [Lookup(products, "sku", ["category"])]).dropna()
    daily_units = materialize(
        summarize(sales, ["category", "day"], {"units": F.sum("units")})
    )

    date_spine = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    report_parts = [
        products.select("category").distinct().withColumn("day", date_spine),
        daily_units.filter(F.col("day").between(first_day, last_day)),
        forecast_daily(daily_units, ["category"], "day", "units", first_day, days),
    ]
    aggregates = {
        "actual_units": F.zeroifnull(F.sum("units")),
        "forecast_units": F.zeroifnull(F.sum("forecast")),
    }
    report = union_by_name(report_parts).withColumnRenamed("day", "forecast_date")
    return summarize(report, ["category", "forecast_date"], aggregates)
