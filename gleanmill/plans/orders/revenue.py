"""Revenue variance analysis against the overall month-over-month trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.times import period_number, period_start
from gleanmill.operators.contrasts import explain_changes
from gleanmill.operators.joins import Lookup, enrich, join_groups
from gleanmill.plans.orders.documents import read_distinct_lines
from gleanmill.plans.orders.point_in_time import get_daily_rates
from gleanmill.scratch import temporary_steps
from gleanmill.sources import read_table

DIMENSIONS = ("territory", "segment", "category")


def _read_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of non-cancelled orders, with their ``amount`` in the home currency."""
    day = F.to_date("placed_at").alias("day")
    order_cols = "account_id", "status", "currency", day, "delivery.address.territory"
    lines = read_distinct_lines(
        spark, data_dir, *order_cols, "sku", "quantity", "unit_price"
    )
    active_lines = lines.filter(~F.col("status").eqNullSafe("cancelled"))
    with_rates = join_groups(
        active_lines, get_daily_rates(spark, data_dir), ["currency", "day"]
    )
    lookups = [
        Lookup(read_table(spark, data_dir, "products"), "sku", ["category"]),
        Lookup(read_table(spark, data_dir, "accounts"), "account_id", ["segment"]),
    ]
    amount = F.round(F.col("quantity") * F.col("unit_price") * F.col("rate"), 2)
    return enrich(with_rates.withColumn("amount", amount), lookups)


def explain_revenue_change(
    spark: SparkSession,
    data_dir: str,
    min_share_permille: int = 5,
    min_departure_percent: int = 25,
) -> DataFrame:
    """Find the coarsest territory, segment and category slices that deviate from a month's trend.

    ``expected_revenue`` assumes a slice grew at the overall month-over-month rate. A slice is
    reported if its deviation reaches both ``min_departure_percent`` of that value and
    ``min_share_permille`` of the month's revenue, and no coarser slice qualifies in the same
    direction. ``explained_by`` lists the dimensions that define the slice. Revenue is in the home
    currency and excludes cancelled orders and lines missing a time, quantity, price or exchange
    rate.
    """
    thresholds = min_share_permille / 1000, min_departure_percent / 100
    with temporary_steps() as keep:
        lines = _read_revenue_lines(spark, data_dir).withColumn(
            "month", period_number("day", "month")
        )
        return keep(
            explain_changes(lines, "month", DIMENSIONS, "amount", *thresholds).select(
                F.to_date(period_start("month", "month")).alias("order_month"),
                F.array_join("fixed", ",").alias("explained_by"),
                *DIMENSIONS,
                F.col("before").alias("previous_revenue"),
                F.col("after").alias("revenue"),
                F.col("expected").alias("expected_revenue"),
                "excess",
            )
        )
