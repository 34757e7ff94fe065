"""Building small raw order-line tables for tests.

Every record here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from retailhouse.schemas import BRONZE_SCHEMA, RAW_FIELDS

# A made-up order line; tests override the fields they exercise.
BASE = {
    "row_id": "1", "order_id": "O-1", "order_date": "1/3/2016", "ship_date": "1/5/2016",
    "ship_mode": "Ground", "customer_id": "C-1", "customer_name": "Sam Lee",
    "segment": "Retail", "country": "US", "city": "Alton", "state": "Ohio",
    "postal_code": "04301", "region": "North", "product_id": "P-1", "category": "Home",
    "sub_category": "Desks", "product_name": 'Desk, 48" oak', "sales": "100.00",
    "quantity": "2", "discount": "0.20", "profit": "10.00",
}


def record(load_id: int, line_no: int, **fields) -> tuple:
    values = dict(BASE, **fields)
    loaded_at = dt.datetime(2016, 1, 1) + dt.timedelta(days=load_id)
    return tuple(values[f] for f in RAW_FIELDS) + (load_id, line_no, loaded_at)


def order_lines(spark, records: list[tuple]):
    return spark.createDataFrame(records, BRONZE_SCHEMA)
