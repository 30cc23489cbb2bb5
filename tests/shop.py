"""A small synthetic shop dataset with one example of each data quality issue and edge case."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.sources.schemas import EXPORTS, MONEY, TIME

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    MONEY: pa.decimal128(18, 2),
    TIME: pa.timestamp("us"),
}
_PARSERS = {
    "date": date.fromisoformat,
    MONEY: lambda amount: Decimal(str(amount)),
    TIME: datetime.fromisoformat,
}


def _to_records(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def order(order_id, customer_id, status, purchased_at, delivered_at=None):
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": purchased_at,
        "order_delivered_customer_date": delivered_at,
    }


def update(update_id, updated_at, received_at, *order_fields):
    metadata = {
        "update_id": update_id,
        "updated_at": updated_at,
        "received_at": received_at,
    }
    return metadata | order(*order_fields)


TABLES = {
    "customers": _to_records(
        "customer_id customer_unique_id customer_state customer_city customer_zip_code_prefix",
        ("c1", "u1", "AA", "Port, Upper", "00123"),
        ("c2", "u1", "BB", " padded ", "10000"),
        ("c3", "u2", "BB", 'the "old" town', None),
        ("c4", "u3", "CC", "two\nlines", None),
        ("c5", "u4", "AA", None, None),
        ("c6", "u5", "bb", "São João", None),
        ("c7", "u6", None, None, None),
        ("c8", "never-ordered", "AA", None, None),
    ),
    "market_orders": [
        order("o1", "c1", "delivered", "2018-01-01 23:00", "2018-01-02 01:00"),
        order("o2", "c2", "delivered", "2018-02-10", "2018-02-15"),
        order("o3", "c3", "delivered", "2018-01-15", "2018-01-25"),
        order("o4", "c4", "delivered", "2018-03-04", "2018-03-24"),
        order("o5", "c5", "delivered", "2018-05-20"),
        order("o6", "c6", "delivered", "2018-08-31 12:00", "2018-08-31 10:00"),
        order("o7", "c3", "shipped", "2018-08-01"),
        order("o8", "c4", "canceled", "2018-04-01", "2018-04-05"),
        order("o9", "c9", "delivered", "2018-04-02", "2018-04-09"),
        order("o10", "c1", "Delivered ", "2018-06-01"),
        order("o11", "c7", "delivered", "2017-10-15 00:30", "2017-10-16 00:45"),
        order("o12", "c7", "delivered", "2018-08-31"),
        order("o13", "c3", "delivered", "2015-01-31 23:59:59.999999", "2015-02-01"),
        order("o14", "c3", "delivered", "2017-01-01"),
    ],
    "order_items": _to_records(
        "order_id order_item_id product_id seller_id price freight_value",
        ("o1", 2, "p2", "s2", 50, 5),
        ("o1", 1, "p1", "s1", 100, 10),
        ("o2", 1, "p1", "s1", 200, 20),
        ("o3", 1, "p2", "s2", 100, 55),
        ("o4", 1, "p3", "s3", 100, 80),
        ("o6", 1, "p9", "s9", 40, 4),
        ("o6", 1, "p9", "s9", 40, 4),
        ("o7", 1, "p1", "s1", 0, 5),
        ("o8", 1, "p2", "s2", 150, 15),
        ("o9", 1, "p5", "s1", 7.25, 0),
        ("o11", 1, None, None, None, None),
        ("o11", 2, "p4", "s4", 0, 0),
        ("o11", 3, "p4", "s1", 0, None),
        ("o13", 1, "p5", "s5", -3, 1),
        ("o13", 2, "p5", "s4", 10, 200),
        ("unknown", 1, "p5", "s1", 1.01, 0.5),
    ),
    "order_payments": _to_records(
        "order_id payment_sequential payment_type payment_installments payment_value",
        ("o1", 2, "credit_card", 3, 100),
        ("o1", 1, "voucher", 1, 65),
        ("o2", 1, "bank_slip", 1, 220.01),
        ("o3", 1, "credit_card", 2, 155),
        ("o4", 1, None, None, 180),
        ("o6", 1, "debit_card", 1, 44),
        ("o7", 1, "voucher", 1, 5),
        ("o8", 1, "bank_slip", 1, 165),
        ("o11", 1, None, 0, 30),
        ("o11", 1, None, 0, 30),
        ("o11", 2, "wallet", 2, None),
        ("o13", 1, "refund", 1, -12.5),
        ("o14", 1, "wallet", 1, None),
        ("late", 1, "wallet", 1, 19.99),
    ),
    "order_reviews": _to_records(
        "review_id order_id review_score review_comment_title review_comment_message"
        " review_answer_timestamp",
        (
            "r1",
            "o1",
            5,
            "",
            'said "fine", twice\r\nreally\\',
            "2017-10-15 00:30:00.000001",
        ),
        ("r2", "o1", 4, " ", "\ttabs\nand 🙂 ", None),
        ("r2", "o2", 3, "NA", "null", None),
        ("r3", "o4", 10, None, "\r", None),
        ("r3", "o4", 10, None, "\r", None),
        ("r4", "o3", None, "#", '"', None),
        ("r5", "unknown", 0, "\\N", '""', None),
    ),
    "products": _to_records(
        "product_id product_category_name",
        ("p1", "toys"),
        ("p2", "auto"),
        ("p3", None),
        ("p4", "giveaways"),
        ("p5", " Toys"),
    ),
    "sellers": _to_records(
        "seller_id seller_state", ("s1", "AA"), ("s2", "BB"), ("s3", "CC"), ("s4", None)
    ),
    "order_updates": [
        update(1, "2018-09-02", "2018-09-02", "o2", "c2", "canceled", "2018-02-10"),
        update(1, "2018-09-02", "2018-09-02", "o2", "c2", "canceled", "2018-02-10"),
        update(2, "2018-09-02", "2018-09-02", "o4", "c4", "delivered", "2018-07-04"),
        update(3, "2018-09-03", "2018-09-03", "late", "c8", "shipped", "2018-01-20"),
        update(4, "2018-09-03", "2018-09-04", "o3", "c9", "delivered", "2018-01-15"),
        update(5, "2018-09-01", "2018-09-08", "o2", "c2", "delivered", "2018-02-10"),
        update(6, "2018-09-03", "2018-09-09", "late", "c8", "delivered", "2018-01-20"),
        update(
            7,
            "2018-09-09",
            "2018-09-09",
            "o7",
            "c1",
            "delivered",
            "2018-08-01",
            "2018-09-09",
        ),
    ],
    "order_csv_lines": [],
    "partner_sales": _to_records(
        "report_id customer_state sales_date gmv",
        (1, "KV-1", "2018-01-05", 10),
        (1, "KV-1", "2018-01-05", 10),
        (2, "KV-1", "2018-01-31", -2.5),
        (3, "KV-1", "2018-03-01", None),
        (4, None, "2018-03-01", 5),
    ),
    "holidays": _to_records(
        "holiday_date holiday_name",
        ("2018-01-01", "New Year"),
        ("2019-01-01", "New Year"),
        ("2018-01-01", "Fair"),
        ("2018-01-02", "Fair"),
        ("2010-07-07", "Abolished"),
    ),
}


def to_arrow_table(table_name, records):
    """Convert records to an Arrow table with the declared schema; missing columns are null."""
    columns = {}
    for column, dtype in EXPORTS[table_name].items():
        parse = _PARSERS.get(dtype, lambda value: value)
        values = [
            None if row.get(column) is None else parse(row[column]) for row in records
        ]
        columns[column] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def write(folder, tables):
    """Write tables of records as a folder of Parquet exports, and return its path."""
    Path(folder).mkdir(exist_ok=True)
    for name, records in tables.items():
        pq.write_table(to_arrow_table(name, records), Path(folder) / f"{name}.parquet")
    return str(folder)
