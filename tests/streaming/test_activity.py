import json
from decimal import Decimal

from gleanmill.streaming import activity
from tests.support import (
    assert_same_rows,
    parse_time,
    collect_rows,
    make_source_df,
    write_tables,
)


def make_event(event_id, ts, received_at=None, **fields):
    times = {"ts": ts and parse_time(ts), "received_at": parse_time(received_at or ts)}
    return {
        "event_id": event_id,
        "account_id": 1,
        "value": Decimal(event_id),
        **times,
        **fields,
    }


def count_state_rows(spark, landing, query_name, **options):
    """Return the number of rows in a query's state store."""
    checkpoint = f"{landing.output}/checkpoints/{query_name}"
    return spark.read.load(checkpoint, "statestore", **options).count()


def test_events_are_ingested_exactly_once_regardless_of_event_time(spark, landing):
    first_batch = [
        make_event(1, "02:00", "02:10"),
        make_event(2, None, "02:10"),
        make_event(3, "2030-01-01", "02:10"),
    ]
    landing.deliver("activity_log", [*first_batch, first_batch[0]])
    landing.run(activity.ingest_events)
    landing.forget_last_commit()
    landing.deliver(
        "activity_log", [first_batch[1], make_event(4, "2024-01-01", "02:21")]
    )
    expected = [(1, False), (2, False), (3, False), (4, True)]
    for _ in range(2):
        assert_same_rows(
            landing.run(activity.ingest_events).select("event_id", "is_late"), expected
        )
    assert count_state_rows(spark, landing, "events") == 1


def test_rows_dropped_from_out_of_order_file_are_logged(landing, caplog):
    landing.deliver(
        "activity_log",
        [make_event(1, "12:00")],
        [make_event(2, "12:01")],
        [make_event(3, "09:00")],
    )
    assert landing.run(activity.ingest_events).count() == 2
    assert "1 rows came too far out of order" in caplog.text


def test_hourly_windows_close_exactly_at_watermark(spark, landing):
    invalid_time_events = [
        make_event(7, None, "03:05"),
        make_event(8, "02:54:59.999999", "03:05"),
        make_event(9, "09:00", "03:05"),
    ]
    event_at_watermark = make_event(3, "02:55", "03:05")
    landing.deliver(
        "activity_log",
        [make_event(1, "02:00"), make_event(2, "03:05"), *invalid_time_events],
    )
    assert landing.run(activity.track_hourly_activity).isEmpty()
    landing.deliver(
        "activity_log",
        [event_at_watermark],
        [event_at_watermark, make_event(4, "03:09:59.999999")],
    )
    assert landing.run(activity.track_hourly_activity).isEmpty()

    landing.deliver("activity_log", [make_event(5, "03:10")])
    expected = [(parse_time("02:00"), parse_time("03:00"), None, 2, 4.0)]
    assert collect_rows(landing.run(activity.track_hourly_activity)) == expected
    landing.forget_last_commit()
    assert collect_rows(landing.run(activity.track_hourly_activity)) == expected
    quarantined_df = spark.read.parquet(f"{landing.output}/routed").filter(
        "route = 'set_aside'"
    )
    assert_same_rows(
        quarantined_df.drop("route"),
        make_source_df(spark, "activity_log", invalid_time_events),
    )

    source_logs = [
        path.read_text()
        for path in landing.output.glob("checkpoints/*/sources/*/[0-9]*")
    ]
    for file in landing.folder.iterdir():
        assert sum(log.count(file.name) for log in source_logs) == 1
    assert count_state_rows(spark, landing, "hourly") == 1


def test_purchase_counts_in_four_sliding_windows(spark, tmp_path, landing):
    def make_purchase(event_id, ts, account_id):
        return make_event(event_id, ts, account_id=account_id, event_type="purchase")

    data_dir = write_tables(
        spark, tmp_path, accounts=[{"account_id": 1, "territory": "north"}]
    )
    landing.deliver(
        "activity_log", [make_purchase(1, "02:00", 1), make_purchase(2, "02:45", None)]
    )
    landing.run(activity.track_territory_sales, data_dir=data_dir)
    landing.deliver(
        "activity_log",
        [
            make_purchase(4, "02:50", 99),
            make_purchase(8, "03:10", 1),
            make_event(9, "09:00"),
        ],
    )
    windows = [
        (parse_time(f"01:{minute}"), parse_time(f"02:{minute}"))
        for minute in (15, 30, 45)
    ]
    windows.append((parse_time("02:00"), parse_time("03:00")))
    assert_same_rows(
        landing.run(activity.track_territory_sales, data_dir=data_dir),
        [(*window, "north", 1, 1.0) for window in windows]
        + [(*windows[-1], None, 2, 6.0)],
    )


def test_open_sessions_survive_restarts_and_merge_on_late_event(spark, landing):
    landing.deliver(
        "activity_log",
        [
            make_event(1, "02:00"),
            make_event(2, "02:40"),
            make_event(3, "02:40", account_id=None),
        ],
    )
    assert landing.run(activity.track_sessions).isEmpty()
    event_in_gap = make_event(4, "02:30", "02:40")
    landing.deliver(
        "activity_log",
        [
            event_in_gap,
            event_in_gap,
            make_event(5, "03:10:00.000001"),
            make_event(6, "05:00"),
        ],
    )
    assert_same_rows(
        landing.run(activity.track_sessions),
        [
            (1, parse_time("02:00"), parse_time("02:40"), 3),
            (1, parse_time("03:10:00.000001"), parse_time("03:10:00.000001"), 1),
        ],
    )
    assert count_state_rows(spark, landing, "sessions") == 1


def test_session_closes_within_a_millisecond_of_timeout(landing):
    end_times = ["09:59:59.999100", "10:00:00.000900", "10:40:00.000900"]
    landing.deliver(
        "activity_log",
        [make_event(i, end, account_id=i) for i, end in enumerate(end_times)],
    )
    assert collect_rows(landing.run(activity.track_sessions), "account_id") == [(0,)]


def test_clicks_join_purchases_regardless_of_arrival_order(spark, landing):
    def make_sku_event(event_id, event_type, ts, received_at=None, sku="A", **fields):
        return make_event(
            event_id,
            ts,
            received_at,
            event_type=event_type,
            props=json.dumps({"sku": sku}),
            **fields,
        )

    unmatched_events = [
        make_sku_event(20, "click", "02:20", sku="a"),
        make_sku_event(21, "click", "02:20", sku=None),
        make_sku_event(22, "purchase", "02:21", sku=None),
        make_sku_event(23, "click", "02:22", account_id=2),
    ]
    landing.deliver(
        "activity_log",
        [
            make_sku_event(1, "click", "02:00"),
            *unmatched_events,
            make_sku_event(2, "purchase", "02:40"),
        ],
    )
    assert landing.run(activity.pair_clicks_with_purchases).isEmpty()
    late_events = [
        make_sku_event(3, "purchase", "02:30", "02:40"),
        make_sku_event(4, "purchase", "02:30:00.000001", "02:40"),
        make_sku_event(5, "click", "02:30:00.000001", "02:40"),
    ]
    landing.deliver(
        "activity_log",
        [
            *late_events,
            *late_events,
            make_sku_event(6, "purchase", "08:00"),
            make_sku_event(7, "click", "08:01"),
        ],
    )
    pairs = landing.run(activity.pair_clicks_with_purchases)
    assert_same_rows(pairs.select("click_id", "purchase_id"), [(1, 3), (5, 4), (5, 2)])
    for side in ("left", "right"):
        assert count_state_rows(spark, landing, "pairs", joinSide=side) <= 2
