"""Builders for synthetic source table rows used in tests."""

from decimal import Decimal

from tests.support import parse_time


def with_sequential_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id} | row for row_id, row in enumerate(rows)]


def order(
    order_id: int, price: int | str = 1, quantity: int = 1, sku: str = "A", **fields
) -> dict:
    line = {"sku": sku, "quantity": quantity, "unit_price": Decimal(price)}
    return {"order_id": order_id, "currency": "QOR", "order_lines": [line]} | fields


def make_payment_record(record_id: int, **fields) -> dict:
    """Build a raw CSV payment record. `payment_id` defaults to `record_id`."""
    values = {"payment_id": record_id, "order_id": "", "paid_at": "2024-03-10T11:00:00"}
    values |= {"amount": "1", "currency": "QOR", "memo": ""} | fields
    raw = ",".join(map(str, values.values()))
    return {
        "record_id": record_id,
        "feed": "f",
        "fmt": "csv",
        "received_at": parse_time("12:00"),
        "raw": raw,
    }
