"""Tests for jobs that persist tables: business rules, restartability and idempotency."""

import json
from datetime import date
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gleanmill import scratch
from gleanmill.errors import DataQualityError
from gleanmill.operators import find_inclusions
from gleanmill.plans import get_sql_statement
from gleanmill.plans.accounts.exports import export_account_documents
from gleanmill.plans.activity.compaction import compact_events, look_up_account_events
from gleanmill.plans.contacts.entities import refresh_contact_entities
from gleanmill.plans.contacts.linking import resolve_contact_entities
from gleanmill.plans.payments.replay import replay_quarantine
from gleanmill.plans.warehouse import erasure, star
from gleanmill.sources import TableSet, read_table
from tests.plans.rows import with_sequential_ids, order, make_payment_record
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_time,
    collect_rows,
    write_tables,
)


def test_replay_releases_record_once_using_earliest_valid_correction(
    spark, output, run_with_a_stop
):
    def correction(record_id, day, **fields):
        return make_payment_record(record_id, **fields) | {
            "submitted_at": parse_time(f"2024-{day}")
        }

    records = [
        make_payment_record(1, amount="x", memo="old"),
        make_payment_record(2),
        *[make_payment_record(i, amount="") for i in (3, 4)],
    ]
    corrections = [
        correction(3, "05-01", amount="9"),
        correction(3, "03-20", amount="still wrong"),
        correction(3, "04-01", payment_id=2, amount="3"),
        correction(3, "04-01", amount="8"),
        correction(1, "03-31", payment_id=2, amount="7"),
        correction(1, "04-02", amount="6"),
        correction(2, "03-20", amount="5"),
        correction(99, "03-20"),
    ]
    result_df = run_with_a_stop(
        replay_quarantine,
        3,
        raw_records=records,
        record_corrections=with_sequential_ids("correction_id", corrections),
    )
    assert_same_rows(
        result_df.select(
            "record_id", "is_quarantined", "correction_id", "amount", "n_versions"
        ),
        [(3, False, 2, Decimal(3), 3), (4, True, None, None, None)],
    )
    quarantine_df = TableSet(spark, output).read("quarantine")
    assert collect_rows(quarantine_df, "raw", "reason") == [
        (records[3]["raw"], "missing amount")
    ]
    assert len(list(Path(output).glob("*/_PUBLISHED"))) == 3


def test_merged_entities_keep_oldest_id(spark, output, run_with_a_stop):
    def card(record_id, day, email=None, phone=None):
        contact = {
            "email": email and f"{email}@example.org",
            "phone": phone and phone * 7,
        }
        return {
            "record_id": record_id,
            "captured_on": day and date(2024, 5, day),
        } | contact

    cards = [
        card(50, None, "a"),
        card(60, None, "A"),
        card(70, None, "b"),
        card(80, None),
    ]
    cards += [
        card(10, 1, "a"),
        card(20, 1, phone="1"),
        card(30, 2, "b", "1"),
        card(5, 9, "a", "1"),
    ]
    assert_same_rows(
        run_with_a_stop(refresh_contact_entities, 3, contact_cards=cards),
        [(50, 1, 50, 50, 7), (60, 1, 50, 50, 7), (70, 1, 70, 50, 7), (80, 1, 80, 80, 1)]
        + [
            (10, 2, 50, 50, 7),
            (20, 2, 20, 50, 7),
            (30, 3, 70, 50, 7),
            (5, 4, 50, 50, 7),
        ],
    )
    assert_same_rows(
        TableSet(spark, output).read("retired"), [(20, 3, 70, 50), (70, 4, 50, 50)]
    )


def test_entity_refresh_cleans_up_scratch_files(spark, tmp_path, output, monkeypatch):
    data_dir = write_tables(
        spark, tmp_path, contact_cards=[{"record_id": 1, "email": "a@x"}]
    )
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")
    assert refresh_contact_entities(spark, data_dir, output, days=0).count() == 1
    assert list((tmp_path / "shared").iterdir()) == []


@pytest.mark.usefixtures("as_if_large")
def test_incremental_refresh_matches_full_entity_resolution(spark, rough_dir):
    def get_entity_clusters(job):
        record_ids = F.sort_array(F.collect_list("record_id"))
        grouped_by_entity = job(spark, rough_dir).groupBy("entity_id", "entity_size")
        return grouped_by_entity.agg(record_ids).drop("entity_id")

    assert_same_rows(
        get_entity_clusters(refresh_contact_entities),
        get_entity_clusters(resolve_contact_entities),
    )


def test_late_master_data_updates_inferred_members_and_preserves_keys(
    spark, output, run_with_a_stop
):
    early_order = order(
        1,
        quantity=3,
        sku="x",
        account_id=7,
        placed_at=parse_time("2024-03-31 23:59:59"),
    )
    late_orders = [
        order(2, account_id=5, placed_at=parse_time("2024-04-01")),
        order(3, order_lines=[None]),
    ]
    members_df = run_with_a_stop(
        star.build_star_schema,
        2,
        order_docs=[
            early_order,
            early_order,
            *late_orders,
            order(4, account_id=9, order_lines=[]),
        ],
        accounts=[{"account_id": 7, "name": "late"}, {"account_id": 6}],
        products=[{"sku": "A", "name": "nut"}],
    )
    assert_same_rows(
        members_df,
        [
            ("account", None, 0, "unknown", None, 1, 1, 0),
            ("account", "7", 1, "master", "late", 1, 1, 3),
            ("account", "5", 2, "inferred", None, 2, 1, 1),
            ("account", "6", 3, "master", None, 2, 0, 0),
            ("product", None, 0, "unknown", None, 1, 1, 0),
            ("product", "A", 1, "master", "nut", 1, 1, 1),
            ("product", "x", 2, "inferred", None, 1, 1, 3),
        ],
    )
    facts_df = TableSet(spark, output).read(star.FACT_TABLE)
    assert not {"account_id", "sku"} & set(facts_df.columns)
    assert (
        "/v000001/"
        in facts_df.filter("order_id = 1").select("_metadata.file_path").first()[0]
    )


@pytest.mark.usefixtures("as_if_large")
def test_star_schema_matches_reference_sql(spark, rough_dir):
    members_df = star.build_star_schema(spark, rough_dir).drop("member_key")
    assert_matches_sql(members_df, get_sql_statement(star.summarize_members), rough_dir)


def test_erasure_preserves_other_data_and_validates_before_publishing(
    spark, tmp_path, output, monkeypatch
):
    home_delivery = {"method": "post", "address": {"territory": "t", "postcode": "p"}}
    change_log = [(1, "U"), (1, "D"), (2, "D"), (2, "I"), (3, "D")]
    data_dir = write_tables(
        spark,
        tmp_path,
        accounts=[
            {"account_id": 1, "email": " A@x "},
            {"account_id": 2, "parent_id": 1},
        ],
        account_changes=with_sequential_ids(
            "seq", [{"account_id": key, "op": op} for key, op in change_log]
        ),
        activity_log=with_sequential_ids("event_id", [{"account_id": 3}, {}]) * 2,
        order_docs=[
            order(i, account_id=i, delivery=home_delivery if i < 3 else None)
            for i in (1, 2, 3)
        ],
        contact_cards=with_sequential_ids(
            "record_id", [{"email": "a@X"}, {"postcode": "q"}]
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="no_erased_id"
    ):
        patch.setattr(erasure, "_cleaned", lambda sources, erased: sources)
        erasure.erase_deleted_accounts(spark, data_dir, output)
    assert "accounts" not in TableSet(spark, output)

    assert_same_rows(
        erasure.erase_deleted_accounts(spark, data_dir, output),
        [("accounts", 2, None, None), ("contact_cards", 1, None, "q")]
        + [("account_changes", seq, 2, None) for seq in (2, 3)]
        + [("activity_log", 1, None, None)] * 2
        + [
            ("order_docs", 1, None, None),
            ("order_docs", 2, 2, "p"),
            ("order_docs", 3, None, None),
        ],
    )
    output_tables = TableSet(spark, output)
    for table_name in erasure.REFERENCES:
        assert (
            output_tables.read(table_name).dtypes
            == read_table(spark, data_dir, table_name).dtypes
        )
    assert_same_rows(
        output_tables.read("order_docs").select("order_id", "delivery"),
        [(1, ("post", None)), (2, ("post", ("t", "p"))), (3, None)],
    )


def test_exports_documents_as_paginated_json_lines(spark, output, run_with_a_stop):
    orders = [
        order(i, account_id=1, placed_at=parse_time(f"02:30:00.{999 - i:06}"))
        for i in range(1, 101)
    ]
    orders += [
        order(0, account_id=1, order_lines=[None, {}]),
        order(200, order_lines=[]),
    ] * 2
    accounts = [{"account_id": 1, "name": " Zoë\n"}, {"account_id": 2}]
    pages_df = run_with_a_stop(
        export_account_documents, 1, order_docs=orders, accounts=accounts
    )
    assert_same_rows(
        pages_df.select("account_id", "page_no", "n_pages", "name", "orders.order_id"),
        [(1, 1, 2, " Zoë\n", list(range(100, 0, -1))), (1, 2, 2, " Zoë\n", [0])]
        + [(2, 1, 1, None, []), (None, 1, 1, None, [200])],
    )
    assert pages_df.filter("page_no = 2").first().orders[0].order_lines == [
        None,
        (None, None, None),
    ]
    lines = spark.read.text(pages_df.inputFiles()).collect()
    assert sorted(len(json.loads(line.value)["orders"]) for line in lines) == [
        0,
        1,
        1,
        100,
    ]


def test_compacted_files_are_globally_sorted_and_support_data_skipping(
    spark, rough_dir, output
):
    source_df = read_table(spark, rough_dir, "activity_log")
    for _ in range(2):
        compacted_df = compact_events(
            spark, f"{rough_dir}/activity_log.parquet", output, rows_per_file=200
        )
    assert_same_rows(compacted_df.drop("data_file"), source_df)

    def read_sort_keys(path):
        rows = pq.read_table(path, columns=["account_id", "ts", "event_id"]).to_pylist()
        return [[(value is not None, value) for value in row.values()] for row in rows]

    file_index = TableSet(spark, output).read("index").collect()
    keys_per_file = [read_sort_keys(entry.data_file) for entry in file_index]
    assert [len(keys) for keys in keys_per_file] == [
        entry.n_rows for entry in file_index
    ]
    assert (
        len(keys_per_file) <= 2 * -(-source_df.count() // 200)
        and max(map(len, keys_per_file)) <= 200
    )
    assert all(
        a <= b
        for a, b in pairwise(key for keys in sorted(keys_per_file) for key in keys)
    )

    hot_account_id = source_df.agg(F.mode("account_id")).first()[0]
    account_events_df = look_up_account_events(spark, output, hot_account_id)
    assert 1 < len(account_events_df.inputFiles()) < len(keys_per_file)
    assert_same_rows(
        account_events_df, source_df.filter(F.col("account_id") == hot_account_id)
    )
    assert look_up_account_events(spark, output, -1).collect() == []


def test_find_inclusions_compares_full_values_across_tables(spark):
    long_value = "x" * 100
    nested_rows = [
        (1, [(["1", long_value],), None]),
        (1, [([" 2", long_value + "y", None],)]),
        (2, None),
        (3, []),
    ]
    tables = {
        "a": spark.createDataFrame(
            nested_rows, "id long, boxes array<struct<tags: array<string>>>"
        ),
        "b": spark.createDataFrame(
            [("1", None), (long_value, None)], "code string, unused string"
        ),
    }
    assert_same_rows(
        find_inclusions(tables),
        [
            ("b.code", "a.id", 2, 3, 1, 0.5, 1, False),
            ("b.code", "a.boxes.tags", 2, 4, 2, 1.0, 0, True),
            ("a.boxes.tags", "b.code", 4, 2, 2, 0.5, 2, True),
        ],
    )
