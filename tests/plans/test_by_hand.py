"""Check jobs against hand-computed results on small synthetic datasets of boundary cases."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from gleanmill.plans.accounts import inspection, master
from gleanmill.plans.activity import events, journeys, trends
from gleanmill.plans.orders import point_in_time
from gleanmill.plans.pages import content, offers
from gleanmill.plans.payments import monitoring, settlement
from gleanmill.plans.readings import meters
from gleanmill.plans.sales import reports
from gleanmill.session import temporary_settings
from tests.plans.rows import with_sequential_ids, order, make_payment_record
from tests.support import assert_same_rows, parse_time, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(spark, tmp_path, **tables))


def test_extract_patterns(run):
    extracts = [
        {"id": " 007", "name": "Zoë  Ли", "balance": "-1,50", "updated": "01.02.2023"},
        {"id": " 12", "name": "Al Bo", "balance": "N/A", "updated": ""},
    ]
    assert_same_rows(
        run(
            inspection.profile_extract_patterns,
            account_extracts=with_sequential_ids("row_id", extracts),
        ),
        [
            ("id", " 9", 2, " 007"),
            ("name", "a a", 2, "Al Bo"),
            ("segment", None, 2, None),
            ("balance", "-9,9", 1, "-1,50"),
            ("balance", "a/a", 1, "N/A"),
            ("updated", "9.9.9", 1, "01.02.2023"),
            ("updated", "", 1, ""),
        ],
    )


def test_account_id_overlap(run):
    overlap_df = run(
        inspection.account_id_overlap,
        accounts=[{"account_id": i} for i in (1, 2, 3)],
        account_extracts=with_sequential_ids(
            "row_id", [{"id": " 01"}, {"id": "1"}, {"id": "x"}]
        ),
        account_changes=[],
        activity_log=with_sequential_ids("event_id", [{"account_id": 9}, {}]),
        order_docs=[order(1, account_id=9)] * 2,
    )
    assert_same_rows(
        overlap_df,
        [
            (["account_extracts", "accounts"], 1, 3),
            (["accounts"], 2, 2),
            (["activity_log", "order_docs"], 1, 3),
        ],
    )


def test_receivables_change_aging_bucket_after_30_60_and_90_days(run):
    cutoff = parse_time("2024-06-30 23:59:59")
    ages = [0, 30, 31, 60, 61, 90, 91, -1]
    orders = [
        order(i, 2**i, placed_at=cutoff - timedelta(age)) for i, age in enumerate(ages)
    ]
    orders += [order(i, 10, account_id=2, placed_at=cutoff) for i in (20, 21, 22)]
    orders += [order(23, 10, account_id=2, placed_at=cutoff, status="cancelled")]
    records = [
        make_payment_record(
            1, order_id=20, amount="9.99", paid_at="2024-06-30T23:59:59"
        ),
        make_payment_record(2, order_id=21, amount="50"),
        make_payment_record(3, order_id=22, amount="10", paid_at="2024-07-01T00:00:00"),
        make_payment_record(4, order_id=22, amount="10", currency="QVL"),
    ]
    assert_same_rows(
        run(settlement.age_receivables, order_docs=orders, raw_records=records),
        [
            (None, "QOR", 7, 127.0, 3.0, 12.0, 48.0, 64.0),
            (2, "QOR", 2, 10.01, 10.01, 0.0, 0.0, 0.0),
        ],
    )


def test_payment_reconciliation_covers_all_outcomes(run):
    orders = [order(i, 10) for i in (1, 1, 2, 3, 4, 5)] + [
        order(6, 10, status="cancelled")
    ]
    records = [
        make_payment_record(1, order_id=1, amount="4"),
        make_payment_record(2, order_id=1, amount="6"),
        make_payment_record(3, order_id=2, amount="9.99"),
        make_payment_record(4, order_id=3, amount="10.01"),
        make_payment_record(5, order_id=4, amount="10", currency=""),
        make_payment_record(6, order_id=5, amount="10"),
        make_payment_record(7, payment_id=6, order_id=99, amount="1"),
    ]
    assert_same_rows(
        run(
            settlement.reconcile_payments_with_orders,
            order_docs=orders,
            raw_records=records,
        ),
        [
            (1, 10.0, 10.0, 2, "settled"),
            (2, 10.0, 9.99, 1, "underpaid"),
            (3, 10.0, 10.01, 1, "overpaid"),
            (4, 10.0, 10.0, 1, "wrong_currency"),
            (5, 10.0, 0.0, 0, "unpaid"),
            (6, 0.0, 0.0, 0, "settled"),
            (99, None, 1.0, 1, "no_order"),
        ],
    )


def test_duplicate_payment_window_is_seven_days_inclusive(run):
    records = [
        make_payment_record(1, order_id=1, paid_at="2024-03-01T10:00:00"),
        make_payment_record(
            2, order_id=1, paid_at="2024-03-08T10:00:00", amount="1.00"
        ),
        make_payment_record(3, order_id=1, paid_at="2024-03-15T10:00:01"),
        make_payment_record(4, order_id=1, amount="1.01"),
        make_payment_record(5, order_id=1, currency="QVL"),
        *(make_payment_record(i, order_id=2, currency="") for i in (6, 7, 8)),
        *(make_payment_record(i, order_id=3, payment_id=9) for i in (9, 10)),
        *(make_payment_record(i, order_id=4, amount="-1") for i in (11, 12)),
        *(make_payment_record(i) for i in (13, 14)),
    ]
    assert_same_rows(
        run(settlement.find_double_payments, raw_records=records),
        [
            (
                2,
                1,
                parse_time("2024-03-08 10:00"),
                1.0,
                "QOR",
                1,
                parse_time("2024-03-01 10:00"),
            ),
            (7, 2, parse_time("11:00"), 1.0, None, 6, parse_time("11:00")),
            (8, 2, parse_time("11:00"), 1.0, None, 7, parse_time("11:00")),
        ],
    )


def test_time_to_next_order_censors_open_intervals_at_last_date(run):
    order_days = [(1, 1), (1, 1), (1, 3), (1, 9), (2, 1), (2, 7), (9, 4), (None, 10)]
    orders = [
        {"o_custkey": key, "o_orderdate": parse_time(f"2024-03-{day:02d}")}
        for key, day in order_days
    ]
    survival_df = run(
        reports.time_to_next_order,
        orders=with_sequential_ids("o_orderkey", [*orders, {"o_custkey": 1}]),
        customer=[{"c_custkey": key, "c_mktsegment": "A"} for key in (1, 2, 3)],
    )
    assert_same_rows(
        survival_df,
        [
            ("A", 1, 0, 1, 5, 1.0),
            ("A", 2, 1, 0, 4, 0.75),
            ("A", 3, 0, 1, 3, 0.75),
            ("A", 6, 2, 0, 2, 0.0),
            (None, 6, 0, 1, 1, 1.0),
        ],
    )


def test_feed_quality_counts_a_payment_as_new_only_once(run):
    records = [
        make_payment_record(1, amount=""),
        make_payment_record(2, payment_id=1, amount="1,5"),
        make_payment_record(3, payment_id=1)
        | {"received_at": parse_time("23:59:59.999999")},
        make_payment_record(4, payment_id=1)
        | {"received_at": parse_time("23:59:59.999999")},
        make_payment_record(0, payment_id=1)
        | {"received_at": parse_time("2024-03-11"), "feed": "other"},
    ]
    assert_same_rows(
        run(monitoring.feed_quality_by_day, raw_records=records),
        [
            ("f", date(2024, 3, 10), 4, 1, 1, 1, 1, 0.5),
            ("other", date(2024, 3, 11), 1, 0, 0, 1, 0, 0.0),
        ],
    )


def test_revenue_bridge(run):
    sales = [
        (1, 1, 10),
        (1, 2, 15),
        (1, 3, 12),
        (2, 1, 100),
        (2, 3, 70),
        (3, 3, 0.5),
        (3, 3, 0.5),
    ]
    orders = [
        {
            "o_custkey": key,
            "o_orderdate": parse_time(f"2024-0{month}-01"),
            "o_totalprice": float(price),
        }
        for key, month, price in sales
    ]
    assert_same_rows(
        run(
            reports.monthly_revenue_bridge,
            orders=with_sequential_ids("o_orderkey", orders),
        ),
        [
            (date(2024, 1, 1), 110.0, 0.0, 0.0, 0.0, 0.0, 110.0),
            (date(2024, 2, 1), 0.0, 0.0, 5.0, 0.0, -100.0, 15.0),
            (date(2024, 3, 1), 1.0, 70.0, 0.0, -3.0, 0.0, 83.0),
        ],
    )


def test_event_transition_spans_at_most_30_minutes(run):
    steps = [
        ("10:00", "view"),
        ("10:00", "click"),
        ("10:10", "view"),
        ("10:40", "click"),
    ]
    steps += [("11:10:00.000001", "view"), (None, "view")]
    event_rows = [
        {"account_id": 1, "ts": time and parse_time(time), "event_type": event_type}
        for time, event_type in steps
    ]
    assert_same_rows(
        run(
            journeys.event_transitions,
            activity_log=with_sequential_ids("event_id", event_rows) * 2,
        ),
        [
            ("view", "click", False, 2, 900.0, 2 / 3),
            ("view", None, True, 1, None, 1 / 3),
            ("click", "view", False, 1, 600.0, 0.5),
            ("click", None, True, 1, None, 0.5),
        ],
    )


def test_failed_fetch_does_not_count_as_page_change(run):
    history = [
        (1, 200, "a"),
        (2, 500, "oops"),
        (3, 200, "a"),
        (4, 200, "b"),
        (6, 200, "a"),
    ]
    fetches = [
        {
            "url": "u",
            "fetched_at": parse_time(f"2024-01-0{day}"),
            "status": status,
            "html": html,
        }
        for day, status, html in [*history, (9, 200, None)]
    ]
    fetches.append(
        {"url": "still", "fetched_at": parse_time("12:00"), "status": 200, "html": "a"}
    )
    assert_same_rows(
        run(
            content.page_change_rates,
            page_fetches=with_sequential_ids("fetch_id", fetches),
        ),
        [("u", 6, 2, 2, 2.5), ("still", 1, 0, 0, None)],
    )


def test_value_drift(run):
    values_by_month = {
        1: [1, 2],
        2: [1, 1, 2, 2, None],
        3: [1, 2, 2, 2],
        4: [3],
        6: [3],
    }
    event_rows = [
        {"ts": parse_time(f"2024-0{month}-01"), "value": value and Decimal(value)}
        for month, amounts in values_by_month.items()
        for value in amounts
    ]
    expected = {
        1: (2, 0, None),
        2: (4, 2, 0.0),
        3: (4, 4, 0.25),
        4: (1, 4, 1.0),
        6: (1, 0, None),
    }
    assert_same_rows(
        run(
            trends.monthly_value_drift,
            activity_log=with_sequential_ids("event_id", event_rows),
        ),
        [(None, date(2024, month, 1), *metrics) for month, metrics in expected.items()],
    )


def test_reading_on_iqr_boundary_is_not_an_outlier(run):
    values = [
        -5.00001,
        -5.0,
        10.0,
        12.0,
        15.0,
        18.0,
        20.0,
        35.0000005,
        35.00001,
        float("inf"),
        None,
    ]
    readings = with_sequential_ids(
        "reading_id", [{"y": y} for y in values] + [{"series": "s", "y": 9e9}]
    )
    assert_same_rows(
        run(meters.reading_outliers, readings=readings),
        [
            (0, None, -5.00001, 10.0, 20.0, "low"),
            (8, None, 35.00001, 10.0, 20.0, "high"),
        ],
    )


def test_currency_conversion_uses_as_of_rate_and_rounds_half_away_from_zero(run):
    quotes = [(8, "9"), (8, "0.5"), (10, None), (11, "2")]
    rates = [
        {
            "currency": "QOR",
            "rate_date": date(2024, 3, day),
            "rate": rate and Decimal(rate),
        }
        for day, rate in quotes
    ]
    times = ["2024-03-07 23:59:59", "2024-03-08", "2024-03-10 23:59:59", "2024-03-11"]
    orders = [
        order(i, "0.05", (-1) ** i, placed_at=parse_time(time))
        for i, time in enumerate(times)
    ]
    converted_df = run(
        point_in_time.convert_order_currency,
        order_docs=orders,
        fx_rates=with_sequential_ids("rate_id", rates),
    )
    assert_same_rows(
        converted_df,
        [
            (0, "QOR", 0.05, None, None, None),
            (1, "QOR", -0.05, date(2024, 3, 8), Decimal("0.5"), -0.03),
            (2, "QOR", 0.05, date(2024, 3, 8), Decimal("0.5"), 0.03),
            (3, "QOR", -0.05, date(2024, 3, 11), Decimal(2), -0.1),
        ],
    )


def test_account_change_takes_effect_at_its_timestamp(run):
    change_log = [
        (7, "10:00", "U", "final"),
        (6, "10:00", "U", "draft"),
        (1, "11:00", "D", "gone"),
    ]
    changes = [
        {
            "seq": seq,
            "account_id": 1,
            "op": op,
            "changed_at": parse_time(time),
            "segment": segment,
        }
        for seq, time, op, segment in change_log
    ]
    order_times = [
        (1, parse_time("09:59:59.999999")),
        (1, parse_time("10:00")),
        (1, parse_time("11:00")),
        (1, None),
        (2, parse_time("12:00")),
    ]
    segments_df = run(
        point_in_time.segment_at_order_time,
        accounts=[{"account_id": 1, "segment": "first"}],
        account_changes=changes * 2,
        order_docs=[
            order(i, account_id=key, placed_at=time)
            for i, (key, time) in enumerate(order_times)
        ],
    )
    assert_same_rows(
        segments_df.select("order_id", "basis", "segment"),
        [(0, "base", "first"), (1, "change", "final"), (2, "deleted", None)]
        + [(3, "none", None), (4, "none", None)],
    )


def test_account_overview_avoids_join_fan_out(run):
    event_rows = [
        {"account_id": 1, "event_type": event_type, "value": Decimal(value), "ts": time}
        for event_type, value, time in [
            ("purchase", "0.1", None),
            ("purchase", "0.2", parse_time("09:00")),
        ]
    ]
    event_rows.append({"account_id": 1, "event_type": "PURCHASE", "value": Decimal(5)})
    overview_df = run(
        master.account_overview,
        accounts=[{"account_id": 1, "segment": "s"}, {"account_id": 2}],
        order_docs=[
            order(1, account_id=1, placed_at=parse_time("08:00")),
            order(2, account_id=1),
        ]
        * 2,
        activity_log=with_sequential_ids("event_id", event_rows) * 2,
        account_changes=[{"seq": 1, "account_id": 3, "op": "D"}] * 2,
    )
    assert_same_rows(
        overview_df,
        [
            (1, True, "s", 2, parse_time("08:00"), 3, parse_time("09:00"), 0.3, 0),
            (2, True, None, 0, None, 0, None, 0.0, 0),
            (3, False, None, 0, None, 0, None, 0.0, 1),
        ],
    )


def test_compare_offers_with_catalog(run):
    def make_fetch(url, time, *prices):
        rows = "".join(f"<tr><td>{sku}<td>name<td>{price}" for sku, price in prices)
        return {
            "url": url,
            "fetched_at": parse_time(time),
            "status": 200,
            "html": f"<table class=offers>{rows}",
        }

    fetches = [
        make_fetch("b", "08:00", ("A", "0.01")),
        make_fetch("b", "09:00", ("a", "1,00"), ("A", "9"), ("A", "ask"), ("Z", "0")),
        make_fetch("B", "09:00", ("A", "1"), ("A", "1.01"), ("unknown", "1")),
    ]
    products = [{"sku": sku, "list_price": Decimal("2.01")} for sku in "ANZ"]
    comparison_df = run(
        offers.compare_offers_with_catalog,
        page_fetches=with_sequential_ids("fetch_id", fetches),
        products=products,
    )
    assert_same_rows(
        comparison_df.drop("list_price"),
        [
            ("A", 4, 1, 1.005, "B", 2.0),
            ("N", 0, None, None, None, None),
            ("Z", 1, 0, 0.0, "b", None),
        ],
    )


def test_malformed_property_does_not_affect_others_in_default_session(spark, run):
    deeply_nested = "[" * 5000 + "]" * 5000
    null_tag = (None, None)
    cases = {
        '"app":{"version":"1","z":1,"z":2}': (null_tag, "1", None),
        '"_end":"x","app":"old","tags":{"a":1,"a":2}': (null_tag, None, None),
        '"device":{"a":1,"a":2},"app":{"beta":true},"tags":["t"]': (
            (0, "t"),
            None,
            True,
        ),
        f'"app":{{"version":{deeply_nested},"beta":false}},"tags":[{deeply_nested}]': (
            (0, None),
            None,
            False,
        ),
        '"app":[{"version":"1"}],"tags":""': (null_tag, None, None),
    }
    event_rows = with_sequential_ids(
        "event_id", [{"props": f'{{"k":1,{case},"sku":"A"}}'} for case in cases]
    )
    with temporary_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert_same_rows(
            run(events.flatten_event_props, activity_log=event_rows),
            [
                (i, *tag, 1, None, "A", *app)
                for i, (tag, *app) in enumerate(cases.values())
            ],
        )
