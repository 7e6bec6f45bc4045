"""A small hand-made warehouse whose reports are worked out by hand.

Every row below is made up for the tests.  It covers broken place chains,
dangling and null keys, duplicate and null barcodes, ties in time, a row
without a time, and band edges.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from depotflow.sources.schemas import TABLE_SCHEMAS
from depotflow.sources.tables import WarehouseTables

T = dt.datetime


def _rows(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def fixture_tables(spark) -> WarehouseTables:
    frames = {
        "warehouses": _rows(spark, "warehouses", [(1, "Main")]),
        "locations": _rows(spark, "locations", [(10, "A-01", 1), (11, "B-02", 99)]),
        "boxes": _rows(spark, "boxes", [(100, "Box-1", 10), (101, "Box-2", 11)]),
        "stocks": _rows(spark, "stocks", [
            (500, "SKU-A", "Bolt", "M8", dt.date(2023, 5, 1), Decimal("0.250"), Decimal("0.010")),
            (501, "SKU-B", "Çelik somun", None, None, Decimal("1.500"), None)]),
        "current_stocks": _rows(spark, "current_stocks", [(1, 500, 100), (2, 501, 101), (3, 500, None)]),
        "barcodes": _rows(spark, "barcodes", [(1, "Z9"), (1, "007"), (1, None), (1, "007"),
                                              (2, "K5"), (99, "ORPHAN")]),
        "customers": _rows(spark, "customers", [(20, "Acme", "01000", "555-0100", "ops@example.com")]),
        "users": _rows(spark, "users", [(30, "picker-1"), (31, "picker-2")]),
        "order_items": _rows(spark, "order_items", [
            (1, 7, 1, 1, 20, 10, 8, 6, None, None), (2, 7, 2, 2, 20, 5, 5, 0, None, None),
            (3, 7, 3, 3, None, 2, 0, 0, None, None), (4, 7, 4, 99, 98, 1, 0, 0, None, None),
            (5, 8, 1, 1, 20, 3, 3, 3, None, None)]),
        "orders_logs": _rows(spark, "orders_logs", [
            (i, None, None, None, pos, cust, code, None, None, None, None, None, act, ts, by)
            for i, pos, cust, code, act, ts, by in [
                (1, 1, 20, "Z9", "pick", T(2024, 1, 1, 5, 59, 59), 30),
                (2, 1, 20, "Z9", "pick", T(2024, 1, 1, 6, 0, 0), 30),
                (3, 2, 20, "K5", "pick", T(2024, 1, 1, 6, 0, 4), 31),
                (4, 1, 20, "007", "pick", T(2024, 1, 1, 6, 0, 18), 30),
                (5, 3, None, None, "putaway", T(2024, 1, 1, 6, 0, 9), 30),
                (6, 99, 98, None, "pick", T(2024, 1, 1, 6, 0, 28), 99),
                (7, 2, 20, "K5", "putaway", T(2024, 1, 1, 6, 0, 28), 31),
                (8, 1, 20, "Z9", "pick", T(2024, 1, 1, 7, 1, 0), 30),
                (9, 1, 20, "Z9", "pick", T(2024, 1, 1, 7, 1, 1), 30),
                (10, 1, 20, "Z9", "pick", None, 30)]]),
        "export_jobs": _rows(spark, "export_jobs", [
            (i, kind, status, 0, payload, f"job_{i}.xlsx", None) for i, kind, status, payload in [
                (1, "orders", "done", '{"order_id": 8}'),
                (2, "stocks", "pending", "{}"),
                (3, "orders", "pending", '{"order_id": 7}'),
                (4, "orders", "pending", "{'order_id': '8', 'local_host': True}"),
                (5, "orders", "pending", '{"order_id": 0}'),
                (6, "orders", "pending", '{"order_id": -1, "local_host": "0"}'),
                (7, "orders_logs", "pending", '{"min": "2024-01-01T09:00", "max": "2024-01-01T10:01", "action": ""}'),
                (8, "orders_logs", "pending", '{"min": "2024-01-01T09:00", "max": "2024-01-01T10:01", "action": "pick"}'),
                (9, "orders_logs", "pending", '{"min": "2024-01-02T03:00", "max": "2024-01-29T03:00"}'),
                (10, "orders_logs", "pending", '{"min": "2024-01-05T03:00", "max": "2024-01-12T03:00", "action": "purchase"}'),
                (11, "orders_logs", "pending", '{"min": "2024-01-01T09:00"}'),
                (12, "orders_logs", "pending", '{"min": "2024-01-01T09:00:00", "max": "2024-01-01T10:01"}'),
                (13, "orders_logs", "pending", '{"min": "2024-01-03T09:00", "max": "2024-01-01T09:00"}'),
                (14, "orders", "pending", "oops"),
                (15, "orders", "pending", "[]"),
                (16, "orders", "pending", '{"order_id": 7, "local_host": false}'),
                (17, "orders", "pending", '{"order_id": "7abc"}')]]),
    }
    return WarehouseTables.of(spark, **frames)
