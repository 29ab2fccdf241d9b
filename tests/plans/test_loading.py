"""Test that load jobs account for every input row and are idempotent."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gleanmill.errors import DataQualityError
from gleanmill.filesystem import Location
from gleanmill.plans.accounts.changes import compare_account_snapshots
from gleanmill.plans.accounts.master import consolidate_accounts
from gleanmill.plans.activity.daily import update_daily_activity
from gleanmill.plans.activity.events import read_event_exports
from gleanmill.plans.orders.documents import read_distinct_lines, load_order_lines
from gleanmill.plans.pages.content import read_successful_fetches
from gleanmill.plans.pages.offers import consolidate_price_sources, extract_offers
from gleanmill.plans.payments.loading import load_payment_feeds, read_landed_records
from gleanmill.plans.sales.archive import (
    archive_orders,
    read_archive,
    read_order_exports,
)
from gleanmill.plans.sales.reports import revenue_by_region_year
from gleanmill.sources import read_published, read_table, write_table
from tests.support import (
    assert_same_rows,
    parse_time,
    collect_rows,
    make_source_df,
    write_tables,
)


def account_rows(spark, data_dir):
    return sum(
        read_table(spark, data_dir, name).count()
        for name in ("accounts", "account_extracts")
    )


def payment_records(spark, data_dir):
    return read_table(spark, data_dir, "raw_records").count()


def order_lines(spark, data_dir):
    orders = read_table(spark, data_dir, "order_docs").distinct()
    return orders.select(F.explode("order_lines")).count()


def price_observations(spark, data_dir):
    return (
        extract_offers(read_successful_fetches(spark, data_dir)).count()
        + read_distinct_lines(spark, data_dir, "currency")
        .filter("currency = 'QOR'")
        .count()
        + read_table(spark, data_dir, "products").count()
    )


@pytest.mark.parametrize(
    ("job", "rows_merged", "count_input"),
    [
        (consolidate_accounts, "n_rows", account_rows),
        (load_payment_feeds, "n_versions", payment_records),
        (load_order_lines, "1", order_lines),
        (consolidate_price_sources, "n_observations", price_observations),
    ],
)
def test_each_row_is_loaded_or_quarantined_once(
    spark, tmp_path, rough_dir, job, rows_merged, count_input
):
    table = job(spark, rough_dir, str(tmp_path))
    quarantine = read_published(spark, f"{tmp_path}/quarantine")
    n_loaded = table.selectExpr(f"sum({rows_merged})").first()[0]
    n_quarantined = quarantine.filter(F.length("reason") > 0).count()
    assert n_quarantined > 0
    assert n_loaded + n_quarantined == count_input(spark, rough_dir)

    assert_same_rows(job(spark, rough_dir, str(tmp_path)), table)
    assert_same_rows(read_published(spark, f"{tmp_path}/quarantine"), quarantine)


def test_quarantined_extracts_preserve_raw_values(spark, tmp_path):
    extracts = [
        {"row_id": 1, "id": " n/a ", "name": " A "},
        {"row_id": 2, "id": "x", "balance": "1.234"},
    ]
    data_dir = write_tables(spark, tmp_path, accounts=[], account_extracts=extracts)
    assert consolidate_accounts(spark, data_dir, f"{tmp_path}/out").isEmpty()
    assert_same_rows(
        read_published(spark, f"{tmp_path}/out/quarantine").select(
            "id", "name", "reason"
        ),
        [
            (" n/a ", " A ", "missing account_id"),
            ("x", None, "invalid account_id; invalid balance"),
        ],
    )


def test_revenue_report_rejects_duplicate_customer_keys(spark, tmp_path):
    duplicates = [{"c_custkey": 1}, {"c_custkey": 1}]
    data_dir = write_tables(
        spark,
        tmp_path,
        lineitem=[],
        orders=[],
        customer=duplicates,
        nation=[],
        region=[],
    )
    with pytest.raises(DataQualityError, match="c_custkey"):
        revenue_by_region_year(spark, data_dir)


def test_late_events_rewrite_only_affected_partitions(spark, tmp_path, monkeypatch):
    def make_event(event_id, event_day, received_day, account_id):
        timestamps = {
            "ts": event_day and parse_time(f"2024-03-{event_day}"),
            "received_at": parse_time(f"2024-03-{received_day}"),
        }
        return {
            "event_id": event_id,
            "account_id": account_id,
            "value": Decimal(1),
            **timestamps,
        }

    def interrupt(*_):
        raise InterruptedError

    events = [
        make_event(1, 10, 10, 7),
        make_event(2, 11, 11, 7),
        make_event(3, 11, 20, 7),
        make_event(4, 20, 20, None),
    ]
    data_dir = write_tables(
        spark, tmp_path, activity_log=[*events, events[2], make_event(5, None, 21, 7)]
    )
    output_dir = f"{tmp_path}/out"
    update_daily_activity(spark, data_dir, output_dir, received_before="2024-03-15")
    files_before = set(tmp_path.glob("out/summary/event_date=2024-03-10/*"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_text", interrupt)
        update_daily_activity(spark, data_dir, output_dir)
    expected = [
        (date(2024, 3, 10), None, 1, 1, 1.0, 1),
        (date(2024, 3, 11), None, 2, 1, 2.0, 2),
        (date(2024, 3, 20), None, 1, 0, 1.0, 2),
    ]
    for _ in range(2):
        assert_same_rows(update_daily_activity(spark, data_dir, output_dir), expected)
    assert (
        files_before
        and set(tmp_path.glob("out/summary/event_date=2024-03-10/*")) == files_before
    )


def test_archive_correction_overwrites_affected_year_partitions(spark, tmp_path):
    days = [
        None,
        parse_time("1996-01-01"),
        parse_time("1997-01-01"),
        parse_time("1997-12-31"),
    ]
    orders = make_source_df(
        spark,
        "orders",
        [{"o_orderkey": i, "o_orderdate": day} for i, day in enumerate(days)],
    )
    path = f"{tmp_path}/archive"
    archive_orders(orders, path, revision=1)
    archive_orders(orders.filter("o_orderkey = 3"), path, revision=2, overwrite=True)
    assert_same_rows(
        read_archive(spark, path).select("o_orderkey", "order_year", "revision"),
        [(0, None, 1), (1, 1996, 1), (3, 1997, 2)],
    )


def test_reads_order_exports_across_schema_versions(spark, tmp_path):
    for version in "123":
        (tmp_path / version).mkdir()
    (tmp_path / "1" / "a.csv").write_text(
        "o_orderkey,o_custkey,o_orderdate,total\n1,,,2.5\n"
    )
    (tmp_path / "2" / "b.json").write_text('{"o_orderkey": 2, "o_orderstatus": "F"}\n')
    assert_same_rows(
        read_order_exports(spark, str(tmp_path)),
        [(1, 1, None, None, 2.5, None, None), (2, 2, None, None, None, "F", None)],
    )


def test_reads_event_exports_in_available_formats(spark, tmp_path):
    events = make_source_df(spark, "events", [{"event_id": 1, "props": ""}])
    for fmt in ("csv", "orc"):
        write_table(events, f"{tmp_path}/{fmt}", fmt)
    (tmp_path / "notes.txt").write_text("not an export")
    exported = read_event_exports(spark, str(tmp_path))
    assert_same_rows(
        exported.select("fmt", "event_id", "props"), [("csv", 1, ""), ("orc", 1, "")]
    )


def test_landed_records_include_source_file_and_partition(spark, tmp_path):
    source_file = tmp_path / "folder_month=2024-03" / "a.json"
    source_file.parent.mkdir()
    source_file.write_text('{"record_id": 1}\n')
    record = read_landed_records(spark, str(tmp_path)).first()
    assert (record.record_id, record.folder_month) == (1, "2024-03")
    assert record.source_file.endswith(str(source_file))


def test_snapshot_diff_compares_only_change_log_columns(spark):
    old = make_source_df(
        spark, "accounts", [{"account_id": 1, "name": "A", "postcode": "1"}]
    )
    new = make_source_df(
        spark, "accounts", [{"account_id": 1, "balance": Decimal(2), "postcode": "2"}]
    )
    assert collect_rows(compare_account_snapshots(old, new)) == [
        (1, "changed", ["name", "balance"], None, 2)
    ]
