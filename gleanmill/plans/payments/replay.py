"""Reprocess quarantined payment records by replaying their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.times import instant
from gleanmill.operators.dedup import deduplicate
from gleanmill.operators.union import union_by_name
from gleanmill.operators.validation import require_key
from gleanmill.plans.payments.loading import split_payment_records
from gleanmill.plans.payments.records import ACCEPTED, PAYMENT_FIELDS, parse_payments
from gleanmill.scratch import materialize, release, create_scratch_folder
from gleanmill.sources import TableSet, read_table, spread

# Ingestion metadata that a corrected record retains from the original record.
_DELIVERY_COLUMNS = ["record_id", "feed", "received_at"]


def _publish(ledger: TableSet, payments: DataFrame, quarantine: DataFrame) -> None:
    require_key(ledger.replace("payments", payments), ["payment_id"], "payments")
    ledger.replace("quarantine", quarantine)
    ledger.publish()


def open_ledger(spark: SparkSession, data_dir: str, output_dir: str) -> TableSet:
    """Open ``payments`` and ``quarantine``, initializing them from raw records on first use."""
    ledger = TableSet(spark, output_dir, n_versions=2)
    if "payments" not in ledger:
        payments, quarantine = split_payment_records(spark, data_dir)
        _publish(
            ledger,
            payments.withColumn("correction_id", F.lit(None).cast("long")),
            quarantine,
        )
    return ledger


def replay_corrections(ledger: TableSet, corrections: DataFrame) -> None:
    """Apply the earliest valid correction to each quarantined record, ignoring any others.

    Corrected records are upserted into ``payments``, using their original arrival time to pick the
    latest version. The upsert and the removal from ``quarantine`` are atomic, so a replay cannot
    count a record twice. Nothing is written if no records are corrected.
    """
    payments = ledger.read("payments")
    quarantine = ledger.read("quarantine")
    valid = parse_payments(corrections).filter(F.col("route") == ACCEPTED)
    earliest = deduplicate(
        valid.select("record_id", "submitted_at", "correction_id", *PAYMENT_FIELDS),
        ["record_id"],
        ["submitted_at", "correction_id"],
    )
    corrected = materialize(
        earliest.join(quarantine.select(*_DELIVERY_COLUMNS), "record_id")
        .withColumn("n_versions", F.lit(1))
        .select(*payments.columns)
    )

    value_cols = [
        name for name in payments.columns if name not in ("payment_id", "n_versions")
    ]
    merged = (
        union_by_name([payments.join(corrected, "payment_id", "semi"), corrected])
        .groupBy("payment_id")
        .agg(
            F.max_by(F.struct(*value_cols), F.struct("received_at", "record_id")).alias(
                "latest"
            ),
            F.sum("n_versions").alias("n_versions"),
        )
        .select("payment_id", "latest.*", "n_versions")
    )
    unchanged = payments.join(corrected, "payment_id", "anti")
    if not corrected.isEmpty():
        _publish(
            ledger,
            union_by_name([unchanged, merged]),
            quarantine.join(corrected, "record_id", "anti"),
        )
    release(corrected)


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-04-01",
) -> DataFrame:
    """Replay the corrections submitted before ``cutoff``, then the rest, into the stored payments.

    Returns the latest version of every payment, with its ``correction_id`` if it was corrected,
    and a row for each record that is still quarantined.
    """
    ledger = open_ledger(
        spark, data_dir, output_dir or create_scratch_folder(spark, "payments")
    )
    corrections = spread(read_table(spark, data_dir, "record_corrections"))
    is_before_cutoff = F.col("submitted_at") < instant(cutoff)
    replay_corrections(ledger, corrections.filter(is_before_cutoff))
    replay_corrections(ledger, corrections.filter(~is_before_cutoff))

    quarantined = ledger.read("quarantine").select(
        *_DELIVERY_COLUMNS, F.lit(True).alias("is_quarantined")
    )
    return union_by_name(
        [
            ledger.read("payments").withColumn("is_quarantined", F.lit(False)),
            quarantined,
        ]
    ).select(
        "record_id",
        "feed",
        "is_quarantined",
        "correction_id",
        *PAYMENT_FIELDS,
        "n_versions"
    )
