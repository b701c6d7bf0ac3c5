"""Test audit and reconciliation queries against hand-computed results."""

import json

import pytest

from tests.support import (
    DAY,
    TODAY,
    app_log,
    at,
    epoch_ms_at,
    money,
    order,
    collect_sorted_rows,
)
from tillflow.queries import devices, feeds

MIDNIGHT = DAY / 2
TOMORROW = at(DAY).date()


def make_cdc_event(
    table: str, arrival_seconds: float, change_type: str = "insert", **data
) -> dict:
    return {
        "arrived_at": at(arrival_seconds),
        "body": json.dumps({"table": table, "type": change_type, "data": data}),
    }


def test_status_funnel(spark, inbox):
    def make_status_event(order_id, status, arrival_seconds, change_type="update"):
        data = {
            "id": order_id,
            "order_status": status,
            "create_time": "2024-01-15 12:00:00",
        }
        return make_cdc_event("order_info", arrival_seconds, change_type, **data)

    inserts = [
        make_status_event(1, "new", 1, "insert"),
        make_status_event(2, "new", 2, "insert"),
        make_status_event(3, "new", 900, "insert"),
    ]
    inbox.deliver(
        "cdc_event",
        *inserts,
        make_status_event(1, "paid", 60),
        make_status_event(1, "paid", 500),
        make_status_event(2, "paid", 9, "delete"),
    )
    expected = [
        (TODAY, "new", 3, 2, 301, 1),
        (TODAY, "paid", 1, 60, 60, pytest.approx(1 / 3)),
    ]
    assert collect_sorted_rows(feeds.order_status_funnel(spark, inbox.path)) == expected


def test_delivery_audit(spark, inbox):
    deliveries = [(1, 0), (2, 9), (2, 9), (3, 5), (4, 10)]
    inbox.deliver(
        "order_info",
        *[order(1, arrival_seconds, seq=seq) for seq, arrival_seconds in deliveries],
    )
    assert collect_sorted_rows(feeds.topic_delivery_audit(spark, inbox.path)) == [
        ("order_info", TODAY, 4, 1, 4000, 9000)
    ]


def test_clock_audit(spark, inbox):
    clock_offsets = [
        ("a", 600),
        ("a", 601),
        ("a", -601),
        ("a", -DAY),
        ("a", None),
        ("", 0),
    ]
    inbox.deliver(
        "app_log",
        *[app_log(mid, seconds, vc="v1") for mid, seconds in clock_offsets],
        app_log("a", 0, vc="v2"),
    )
    audit = collect_sorted_rows(devices.device_clock_audit(spark, inbox.path))
    assert audit == [(TODAY, "v1", 6, 1, 1, 1, 2), (TODAY, "v2", 1, 0, 0, 0, 0)]


def test_payment_statuses(spark, inbox):
    timestamps = {
        "create_time": "2024-01-15 12:00:00",
        "expire_time": "2024-01-15 12:15:00",
    }
    amounts_due = {1: 10, 2: 10, 3: 10, 4: 10, 5: None}
    payments = [
        (1, 4, 10),
        (1, "6.00", 900),
        (1, "4.0", 5000),
        (2, 10, 901),
        (3, 9.99, 1),
        (5, None, 1),
        (6, 3, 1),
    ]
    inbox.deliver(
        "cdc_event",
        *[
            make_cdc_event(
                "order_info", 0, id=order_id, final_total_amount=amount, **timestamps
            )
            for order_id, amount in amounts_due.items()
        ],
        *[
            make_cdc_event(
                "payment_info", arrival_seconds, id=4, order_id=order_id, price=price
            )
            for order_id, price, arrival_seconds in payments
        ],
        make_cdc_event("order_info", 1, id=1, final_total_amount=99, **timestamps),
        make_cdc_event("payment_info", 1, "update", order_id=4, price=10),
        make_cdc_event("payment_info", 1, id=4, price=10, **timestamps),
    )
    assert collect_sorted_rows(feeds.payment_reconciliation(spark, inbox.path)) == [
        (1, "paid", 10, 10, at(900)),
        (2, "late", 10, 10, at(901)),
        (3, "mismatch", 10, money(9.99), at(1)),
        (4, "unpaid", 10, 0, None),
        (5, "mismatch", None, 0, at(1)),
        (6, "no_order", None, 3, at(1)),
    ]


def test_page_traffic_deduplicates_views_and_devices_across_batches(spark, inbox):
    def make_page_view(mid, seconds, dwell_seconds, page_id="home", **fields):
        log = {
            "common": {"mid": mid},
            "ts": epoch_ms_at(seconds),
            "page": {"page_id": page_id, "stay_s": dwell_seconds},
        }
        return {"body": json.dumps(log | fields)}

    inbox.deliver(
        "log_request",
        make_page_view("a", 0, 5),
        make_page_view("a", 0, 50),
        make_page_view("b", 0, "7"),
        make_page_view("c", 0, 9, start={}),
    )
    feeds.page_traffic_job(spark, inbox.path, inbox.run())
    inbox.deliver(
        "log_request",
        make_page_view("a", 0, 500),
        make_page_view("a", 1, -1),
        make_page_view("a", -DAY, None),
        make_page_view("d", 0, 1, 1.5),
    )
    traffic = collect_sorted_rows(
        feeds.page_traffic_job(spark, inbox.path, inbox.run())
    )
    assert traffic == [(at(-DAY).date(), "home", 1, 1, 0), (TODAY, "home", 3, 2, 12)]
