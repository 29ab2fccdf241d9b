from decimal import Decimal

from gleanmill.streaming.accounts import follow_account_changes
from gleanmill.streaming.payments import route_payments
from tests.support import assert_same_rows, parse_time, write_tables


def test_each_record_is_routed_exactly_once(spark, landing):
    # The payment messages are synthetic test data.
    def make_record(record_id, raw):
        return {
            "record_id": record_id,
            "feed": "f",
            "fmt": "csv",
            "received_at": parse_time("12:00"),
            "raw": raw,
        }

    assert landing.run(route_payments).isEmpty()
    valid_csv = "5,6,2024-03-10T02:30:00,1.50,QOR,"
    landing.deliver(
        "raw_records",
        [make_record(1, valid_csv)],
        [make_record(2, valid_csv), make_record(3, "5,,,,QOR,")],
    )
    landing.run(route_payments)
    landing.forget_last_commit()
    landing.deliver("raw_records", [make_record(4, "5,6")])
    payment = ("f", "accepted", 5, 6, parse_time("02:30"), Decimal("1.50"), "QOR")
    assert_same_rows(
        landing.run(route_payments),
        [
            (1, *payment),
            (2, *payment),
            (3, "f", "incomplete", 5, None, None, None, "QOR"),
            (4, "f", "malformed", None, None, None, None, None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{landing.output}/quarantine").select("raw", "reason"),
        [("5,,,,QOR,", "missing paid_at; missing amount"), ("5,6", "broken csv")],
    )


def test_tombstones_persist_across_batches_and_restarts(spark, tmp_path, landing):
    def make_change(seq, account_id, op, name=None):
        return {
            "seq": seq,
            "account_id": account_id,
            "op": op,
            "changed_at": parse_time("12:00"),
            "name": name,
        }

    def run():
        accounts = landing.run(follow_account_changes, data_dir=data_dir)
        return accounts.select("account_id", "name", "last_seq")

    data_dir = write_tables(
        spark, tmp_path, accounts=[{"account_id": i, "name": "base"} for i in (1, 2, 3)]
    )
    assert_same_rows(run(), [(i, "base", None) for i in (1, 2, 3)])
    landing.deliver(
        "account_changes",
        [
            make_change(20, 1, "D"),
            make_change(21, 2, "U", "new"),
            make_change(22, 4, "D"),
        ],
    )
    run()
    landing.forget_last_commit()
    landing.deliver(
        "account_changes",
        [
            make_change(10, 1, "U", "stale"),
            make_change(11, 2, "D"),
            make_change(23, 4, "I"),
        ],
    )
    assert_same_rows(run(), [(2, "new", 21), (3, "base", None), (4, None, 23)])


def test_snapshot_compaction_is_deferred_until_changes_accumulate(
    spark, tmp_path, landing
):
    def deliver_changes(base_seq, op, account_ids):
        rows = [{"seq": base_seq + i, "account_id": i, "op": op} for i in account_ids]
        landing.deliver("account_changes", rows)

    def run():
        accounts = landing.run(follow_account_changes, data_dir=data_dir)
        deleted_ids = set(range(50)) - {row.account_id for row in accounts.collect()}
        return deleted_ids, len(list(landing.output.glob("snapshot/v*")))

    data_dir = write_tables(
        spark, tmp_path, accounts=[{"account_id": i} for i in range(50)]
    )
    deliver_changes(200, "D", [1, 2])
    deliver_changes(100, "U", [1])
    assert run() == ({1, 2}, 1)
    deliver_changes(300, "I", [2, 3, 4, 5])
    deliver_changes(0, "U", [1])
    assert run() == ({1}, 2)


def test_old_versions_expire_and_batch_replay_is_idempotent(spark, tmp_path, landing):
    data_dir = write_tables(
        spark, tmp_path, accounts=[{"account_id": i} for i in range(40)]
    )
    landing.deliver(
        "account_changes",
        *[[{"seq": i, "account_id": i, "op": "D"}] for i in range(30)],
    )
    before = landing.run(follow_account_changes, data_dir=data_dir)
    for table in ("snapshot", "recent"):
        assert len(list(landing.output.glob(f"{table}/v*"))) == 3

    landing.forget_last_commit()
    after = landing.run(follow_account_changes, data_dir=data_dir)
    assert_same_rows(after.select("account_id"), [(i,) for i in range(30, 40)])
    assert_same_rows(before, after)
