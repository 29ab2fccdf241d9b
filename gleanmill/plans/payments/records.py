"""Schema, validation and deduplication of payment records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.functions import forms
from gleanmill.operators.dedup import deduplicate
from gleanmill.operators.parsing import parse_records
from gleanmill.operators.validation import build_null_checks, format_violations

PAYMENT_FIELDS = {
    "payment_id": forms.identifier,
    "order_id": forms.identifier,
    "paid_at": forms.iso_timestamp,
    "amount": forms.money,
    "currency": forms.text,
    "memo": forms.text,
}
REQUIRED_FIELDS = ("payment_id", "paid_at", "amount")

ACCEPTED = "accepted"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"


def parse_payments(raw_records: DataFrame) -> DataFrame:
    """Parse the payment fields and add each record's ``route`` and rejection ``reason``."""
    parsed = parse_records(
        raw_records, "raw", F.col("fmt"), PAYMENT_FIELDS, xml_root="payment"
    )
    route = (
        F.when(F.col("is_malformed"), MALFORMED)
        .when(F.col("reason").isNotNull(), INCOMPLETE)
        .otherwise(ACCEPTED)
    )
    return (
        parsed.withColumn(
            "reason",
            F.coalesce("fault", format_violations(build_null_checks(*REQUIRED_FIELDS))),
        )
        .withColumn("route", route)
        .drop("fault")
    )


def get_latest_payments(records: DataFrame) -> DataFrame:
    """Return the latest accepted record per payment across all feeds, with ``n_versions``."""
    return deduplicate(
        records.filter(F.col("route") == ACCEPTED).drop("route"),
        ["payment_id"],
        ["received_at", "record_id"],
        keep="last",
        count_col="n_versions",
    )
