"""Reconcile payments with their orders. No currency conversion is applied."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName, all_not_null
from gleanmill.operators.joins import join_groups
from gleanmill.operators.ordered import OrderedGroups, lag
from gleanmill.operators.summaries import summarize
from gleanmill.operators.sweeps import allocate_in_order
from gleanmill.plans.orders.documents import read_distinct_orders, order_total
from gleanmill.plans.payments.loading import read_payment_records
from gleanmill.plans.payments.records import get_latest_payments
from gleanmill.scratch import materialize

# Maps each aging report column to its minimum order age in days.
AGING_BUCKETS = {
    "days_0_to_30": 0,
    "days_31_to_60": 31,
    "days_61_to_90": 61,
    "days_over_90": 91,
}


def _read_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each payment, dropping those with a null ``order_id``."""
    fields = ["payment_id", "order_id", "paid_at", "amount", "currency"]
    records = read_payment_records(spark, data_dir)
    payments = get_latest_payments(
        records.select(*fields, "received_at", "record_id", "route")
    )
    return payments.filter(all_not_null("order_id"))


def _compute_amounts_due(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Return each order with its ``currency`` and amount ``due`` (zero if cancelled)."""
    due = F.zeroifnull(F.when(~F.col("status").eqNullSafe("cancelled"), order_total()))
    return read_distinct_orders(spark, data_dir, "currency", due.alias("due"), *columns)


def reconcile_payments_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amounts due and paid per order to find unpaid, underpaid and overpaid orders.

    Currency mismatches are reported as ``wrong_currency``, and payments for unknown orders as
    ``no_order``.
    """
    # Wrap the currency in a struct to make comparisons null-safe.
    currency = F.struct("currency")
    measures = {
        "n_payments": F.count("*"),
        "paid": F.sum("amount"),
        "first_currency": F.min(currency),
        "last_currency": F.max(currency),
    }
    payments = summarize(_read_order_payments(spark, data_dir), ["order_id"], measures)

    due, paid = F.col("due"), F.col("paid")
    currency_mismatch = (F.col("first_currency") != currency) | (
        F.col("last_currency") != currency
    )
    outcome = (
        F.when(due.isNull(), "no_order")
        .when(currency_mismatch, "wrong_currency")
        .when(paid == due, "settled")
        .when(F.col("n_payments") == 0, "unpaid")
        .when(paid < due, "underpaid")
        .otherwise("overpaid")
    )
    return (
        _compute_amounts_due(spark, data_dir)
        .join(payments, "order_id", "full")
        .withColumns({name: F.zeroifnull(name) for name in ("paid", "n_payments")})
        .withColumn("outcome", outcome)
        .select(
            "order_id", due.cast("double"), paid.cast("double"), "n_payments", "outcome"
        )
    )


def age_receivables(
    spark: SparkSession, data_dir: str, as_of: str = "2024-06-30"
) -> DataFrame:
    """Report outstanding balances at the end of ``as_of`` by account, currency and aging bucket.

    Only payments in the order's currency are applied, and an overpayment on one order does not
    offset another.
    """
    as_of_date = F.lit(date.fromisoformat(as_of))
    age, balance = F.col("age"), F.col("balance")
    orders = _compute_amounts_due(
        spark, data_dir, "account_id", F.datediff(as_of_date, "placed_at").alias("age")
    )
    payments = summarize(
        _read_order_payments(spark, data_dir).filter(
            F.to_date("paid_at") <= as_of_date
        ),
        ["order_id", "currency"],
        {"paid": F.sum("amount")},
    )
    open_orders = (
        join_groups(orders.filter(age >= 0), payments, ["order_id", "currency"])
        .withColumn("balance", F.col("due") - F.zeroifnull("paid"))
        .filter(balance > 0)
    )
    bucket = F.coalesce(
        *[
            F.when(age >= min_age, name)
            for name, min_age in reversed(AGING_BUCKETS.items())
        ]
    )
    amounts = {
        name: F.when(bucket == name, balance).otherwise(0) for name in AGING_BUCKETS
    }
    measures = {"n_orders": F.count("*"), "open_amount": F.sum(balance).cast("double")}
    measures |= {name: F.sum(amount).cast("double") for name, amount in amounts.items()}
    return summarize(open_orders, ["account_id", "currency"], measures)


def settle_oldest_orders_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each account's payments to its open orders, oldest first (FIFO).

    A payment's ``order_id`` is only used to look up its account. Each row allocates part of a
    payment to an order in the same currency. Outstanding balances have no payment, and credits have
    no order. Null timestamps sort first. Guest orders and refunds are excluded.
    """
    orders = _compute_amounts_due(spark, data_dir, "account_id", "placed_at").filter(
        all_not_null("account_id")
    )
    orders = materialize(orders)
    group_cols = ["account_id", "currency"]
    payments = _read_order_payments(spark, data_dir).join(
        orders["order_id", "account_id"], "order_id"
    )
    allocations = allocate_in_order(
        orders.select(
            *group_cols, "order_id", "placed_at", F.col("due").alias("amount")
        ),
        payments.select(*group_cols, "payment_id", "paid_at", "amount"),
        group_cols,
        (["placed_at", "order_id"], ["paid_at", "payment_id"]),
        "amount",
    )
    days = F.datediff("paid_at", "placed_at")
    return allocations.withColumns(
        {"amount": F.col("amount").cast("double"), "days_to_pay": days}
    )


def find_double_payments(
    spark: SparkSession, data_dir: str, within_days: int = 7
) -> DataFrame:
    """Find duplicate payments: same order, amount and currency, at most ``within_days`` apart.

    Each row references the previous matching payment, with timestamp ties broken by ascending ID.
    Only the latest version of a payment is used, so redelivered records are not reported. Refunds
    and payments without a timestamp are excluded. Currency matching is null-safe.
    """
    is_receipt = all_not_null("paid_at") & (F.col("amount") > 0)
    payments = materialize(_read_order_payments(spark, data_dir).filter(is_receipt))
    groups = OrderedGroups(
        payments, ["order_id", "currency", "amount"], ["paid_at", "payment_id"]
    )
    lag_cols = {f"earlier_{name}": lag(name) for name in ("payment_id", "paid_at")}
    amount = F.col("amount").cast("double")
    return (
        groups.scan(payments, **lag_cols)
        .filter(
            F.col("paid_at") <= F.col("earlier_paid_at") + timedelta(days=within_days)
        )
        .select("payment_id", "order_id", "paid_at", amount, "currency", *lag_cols)
    )
